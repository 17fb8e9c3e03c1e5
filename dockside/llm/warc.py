"""Read and write WARC 1.1 archives of web pages, deduplicating payloads with revisit records.

Archives are ``.warc.gz`` files with one gzip member per record, so an index can address individual records.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockside.llm import files
from dockside.llm.frames import iter_blocks
from dockside.operators.skew import lookup
from dockside.session import SizeThreshold, create_scratch_folder
from dockside.sources.folder import Folder

ARCHIVE_BYTES = SizeThreshold("spark.dockside.llm.archiveBytes", 64 << 20)

RECORD_FIELDS = (
    "file string, offset bigint, length bigint, record_id string, record_type string, url string, date string, "
    "page_id bigint, refers_to bigint, status int, payload_bytes bigint, payload_digest string"
)

_MANIFEST = "_archives"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BLANK_LINE = b"\r\n\r\n"
_READ_SIZE = 1 << 14
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    crawled_at: datetime = _EPOCH,
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row; return a manifest of ``file``, ``records``, ``bytes``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is stored as a
    response and the others as revisits of it. The record date is the timestamp column ``fetched_at``, falling back to
    ``crawled_at``. ``folder`` must not exist; if omitted, the archives go to a scratch folder that lasts until the
    application ends.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and control characters
    in URLs are percent-encoded. Duplicate rows each get a record, and rows tied for the lowest id are all responses.
    Null ids sort last. Other columns are ignored, and empty input produces no archives.

    The aggregation uses digests rather than payloads, and skewed digests are salted. The manifest is also stored in
    the folder. It lists only files from successful tasks, so task retries never duplicate records.
    """
    spark = pages.sparkSession
    output_folder = Folder(spark, folder or f"{create_scratch_folder(spark)}/archives")
    if output_folder.exists(""):
        raise FileExistsError(output_folder.path)
    output_uri = output_folder.address
    target_bytes = ARCHIVE_BYTES.of(pages)
    fetched_seconds = (
        F.unix_seconds("fetched_at")
        if ("fetched_at", "timestamp") in pages.dtypes
        else F.lit(None)
    )
    url = F.make_valid_utf8(F.col("url").cast("string"))
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        F.when(url != "", url).otherwise("about:blank").alias("url"),
        F.coalesce(fetched_seconds, F.lit(int(crawled_at.timestamp()))).alias("second"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    eligible_df = captures_df.where(F.octet_length("payload") >= least_revisit_bytes)
    original = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url", "second"))
    ).alias("original")
    originals_df = (
        eligible_df.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_capture_record(**row)
            for block in iter_blocks(batches, column="payload")
            for row in block.to_pylist()
        )
        for archive in _batch_by_size(members, target_bytes):
            name = f"{uuid.uuid4().hex}.warc.gz"
            content = b"".join(
                [_encode_warcinfo_record(name, int(crawled_at.timestamp())), *archive]
            )
            files.publish(f"{output_uri}/{name}", content)
            yield pa.record_batch(
                {"name": [name], "records": [len(archive)], "bytes": [len(content)]}
            )

    manifest_df = lookup(captures_df, originals_df, ["digest"], "left").mapInArrow(
        write_partition, "name string, records long, bytes long"
    )
    manifest_df.write.parquet(f"{output_uri}/{_MANIFEST}/list")
    return list_archives(spark, output_uri)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``file`` and ``bytes`` from the folder's manifest, falling back to all ``.warc.gz`` files."""
    source = Folder(spark, folder)
    if source.exists(_MANIFEST):
        manifest_df = spark.read.parquet(f"{source.address}/{_MANIFEST}/list")
        return manifest_df.select(
            F.concat(F.lit(f"{source.address}/"), "name").alias("file"),
            "records",
            "bytes",
        )
    files_df = spark.read.load(
        source.address,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files_df.select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def read_records(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the :data:`RECORD_FIELDS`, and optionally the ``payload``, of every response and revisit in ``archives``.

    A response's digest is recomputed from its payload. A revisit has no payload; its digest and size describe the
    original payload, and ``refers_to`` is the original page's id. Files are streamed; a corrupt file raises an error.
    """
    schema = StructType.fromDDL(RECORD_FIELDS + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file"].to_pylist())
        records = (record for path in paths for record in _iter_records(path))
        for chunk in _batch_by_size(
            records,
            _BATCH_BYTES,
            lambda record: record["length"] + len(record["payload"] or b""),
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("file")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def _batch_by_size(values: Iterable, target_size: int, size_of=len) -> Iterator[list]:
    """Group ``values`` into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, size = [], 0
    for value in values:
        batch.append(value)
        size += size_of(value)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _encode_capture_record(
    digest: bytes,
    page_id: int | None,
    url: str,
    second: int,
    payload: bytes,
    original: dict | None,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, second, digest),
        "WARC-Date": _format_warc_date(second),
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return _encode_gzip_member(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original.values(), digest),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["second"]),
        "Refers-To-Page-ID": original["page_id"],
    }
    return _encode_gzip_member(headers, http_headers.encode())


def _encode_warcinfo_record(filename: str, epoch_seconds: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": _format_warc_date(epoch_seconds),
    }
    headers |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _encode_gzip_member(
        headers, b"software: dockside\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_gzip_member(headers: dict, block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record_header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return gzip.compress(
        record_header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), url)


def _iter_records(path: str) -> Iterator[dict]:
    for offset, length, member in _iter_gzip_members(path):
        stream = io.BytesIO(member)
        while version := stream.readline():
            headers = _read_headers(stream)
            block = stream.read(int(headers.get("content-length", 0)))
            if (
                not version.startswith(b"WARC/")
                or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            ):
                raise ValueError(f"{path} has a malformed record at byte {offset}")
            if headers.get("warc-type") in ("response", "revisit"):
                yield {
                    "file": path,
                    "offset": offset,
                    "length": length,
                } | _parse_record_fields(headers, block)


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    with io.BufferedReader(files.open_stream(path), _BATCH_BYTES) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_SIZE):
            decompressor, chunks, length = zlib.decompressobj(wbits=31), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_SIZE)):
                    raise ValueError(
                        f"{path} is cut off in the record at byte {offset}"
                    )
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length


def _read_headers(stream: io.BytesIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        headers[name.decode(errors="replace").lower()] = value.strip().decode(
            errors="replace"
        )
    return headers


def _parse_record_fields(headers: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", block)
    http_headers = _read_headers(message) if status_match else {}
    if headers["warc-type"] == "response":
        payload = message.read()
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri", "").strip("<>"),
        "date": headers.get("warc-date"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "status": status_match and int(status_match[1]),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None
