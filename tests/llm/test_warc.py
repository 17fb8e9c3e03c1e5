"""Tests for WARC round trips and the capture index, checked against an in-memory sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dockside.llm.capture_index import (
    CAPTURES_PER_TASK,
    build_capture_histories,
    merge_runs,
    url_key,
)
from dockside.llm.warc import ARCHIVE_BYTES, list_archives, read_records, write_archives
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, settings, collect_tuples

EDGE_CASE_PAYLOAD = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def make_pages_df(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows).coalesce(2)


def test_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, any_limits, tmp_path
):
    bodies = [
        None,
        "",
        EDGE_CASE_PAYLOAD,
        make_prose(0, 20_000),
        EDGE_CASE_PAYLOAD,
        *["<p>same</p>"] * 30,
        *(make_prose(n, 3) for n in range(40)),
    ]
    rows = [
        (page_id, f"http://site.example/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    with settings(spark, {ARCHIVE_BYTES.setting: 4_000}):
        archives_df = write_archives(
            make_pages_df(spark, rows[::-1]), str(tmp_path / "with space")
        )
    records = collect_by_id(read_records(archives_df, with_payloads=True), "page_id")
    payloads = [(body or "").encode() for body in bodies]
    assert archives_df.count() > 4 and len(records) == len(rows)
    for page_id, payload in enumerate(payloads):
        row = records[page_id]
        original_id = payloads.index(payload)
        expected = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert (row.url, row.status, row.payload_bytes) == (
            rows[page_id][1],
            200,
            len(payload),
        )
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        member = gzip.decompress(
            Path(row.file.removeprefix("file:")).read_bytes()[row.offset :][
                : row.length
            ]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        assert (
            f"WARC-Refers-To: {records[original_id].record_id}".encode() in member
        ) == (original_id != page_id)


def test_handles_edge_case_rows_dates_and_minimum_revisit_size(spark):
    rows = [
        (1, None, "ab"),
        (2, "a b\r\nX: y", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "", "abc"),
    ]
    fetched_at = F.when(F.col("page_id") == 1, F.timestamp_seconds(F.lit(86_400)))
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "digest", "payload", "original"
    ).withColumn("fetched_at", fetched_at)
    archives_df = write_archives(
        pages_df, crawled_at=datetime(2024, 3, 1, tzinfo=UTC), least_revisit_bytes=3
    )
    assert_same_rows(
        read_records(archives_df).select(
            "page_id", "url", F.left("date", F.lit(13)), "refers_to"
        ),
        [
            (1, "about:blank", "1970-01-02T00", None),
            (2, "a%20b%0D%0AX:%20y", "2024-03-01T00", None),
            *[(3, "u", "2024-03-01T00", None)] * 2,
            (None, "about:blank", "2024-03-01T00", 3),
        ],
    )


def test_ignores_files_from_failed_attempts_and_rejects_existing_output_dir(spark, out):
    (archive,) = write_archives(make_pages_df(spark, [(1, "u", "x")]), out).collect()
    Path(out, "stray.warc.gz").write_bytes(
        Path(archive.file.removeprefix("file:")).read_bytes()
    )
    assert read_records(list_archives(spark, out)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), out)


def test_reads_third_party_archives_and_raises_on_truncated_files(spark, tmp_path):
    block = b"HTTP/1.0 404 Not Found\r\nServer: x\r\n\r\ngone"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <http://a.example/>\r\nContent-Length: %d"
        % len(block)
    )
    content = gzip.compress((header + b"\r\n\r\n" + block + b"\r\n\r\n") * 2)
    (tmp_path / "whole.warc.gz").write_bytes(content)
    records_df = read_records(list_archives(spark, str(tmp_path)), with_payloads=True)
    assert (
        collect_tuples(records_df, "url", "status", "payload", "page_id")
        == [("http://a.example/", 404, b"gone", None)] * 2
    )
    # Deliberately truncate the archive.
    (tmp_path / "cut.warc.gz").write_bytes(content[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_records(list_archives(spark, str(tmp_path))).collect()


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "http://www.Example.org:80/A/?b=1&a=2#c": "org,example)/a?a=2&b=1",
        "https://user:secret@blog.example.org:8443": "org,example,blog:8443)/",
        "https://example.org:443?x": "org,example)/?x",
        "About:Blank": "about:blank",
        None: "",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@pytest.mark.parametrize("per_task", [15, 10_000])
def test_capture_numbering_continues_across_tasks(spark, per_task):
    rng = random.Random(0)
    hosts = rng.choices("abcdefgh", [1, 1, 1, 6, 1, 1, 1, 1], k=300)
    rows = [
        (n, f"http://{host}.example/", f"2024-03-{rng.randint(10, 20)}T08:00:00Z")
        for n, host in enumerate(hosts)
    ]
    records_df = make_df(
        spark, "page_id bigint, url string, date string", rows
    ).repartition(5)
    with settings(spark, {CAPTURES_PER_TASK.setting: per_task}):
        actual = collect_tuples(
            build_capture_histories(records_df).orderBy("position"),
            "position",
            "page_id",
            "capture_number",
        )
    capture_counts, expected = Counter(), []
    for position, (page_id, url, _) in enumerate(
        sorted(rows, key=lambda row: (*row[1:], row[0]))
    ):
        capture_counts[url] += 1
        expected.append((position, page_id, capture_counts[url]))
    assert actual == expected


def test_handles_identical_sort_keys_nulls_conflicting_columns_and_empty_input(spark):
    rows = [(None, None, None)] * 9 + [(1, "u", "2024-03-01T08:09:10.5Z")]
    records_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, date string", rows),
        "run",
        "tie",
        "position",
    )
    with settings(spark, {CAPTURES_PER_TASK.setting: 2}):
        assert_columns_preserved(
            histories_df := build_capture_histories(records_df), "run", "tie"
        )
    expected = [("", "", position + 1, position) for position in range(9)] + [
        ("u", "20240301080910", 1, 9)
    ]
    assert_same_rows(
        histories_df.select("url_key", "timestamp", "capture_number", "position"),
        expected,
    )
    assert build_capture_histories(
        read_records(write_archives(make_pages_df(spark, [])))
    ).isEmpty()
