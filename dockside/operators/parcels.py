"""Co-locate the rows of each key by shuffling them as compressed Arrow chunks.

A row-based shuffle of a log's narrow rows is several times the size of its Parquet files. In compressed columnar
chunks, the shuffle is about the same size as those files.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockside.session import RECORDS_PER_TASK

_SAMPLES_PER_RANGE = 32


def apply_to_ranges(
    rows: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Range-partition by the integer column ``key`` in one shuffle and apply ``func`` to each range's distinct rows.

    A range has about ``spark.dockside.recordsPerTask`` rows, but a key is never split across ranges. The input
    need not be sorted, but the closer it is to key order, the larger the chunks and the better they compress.
    """
    rows_per_range = RECORDS_PER_TASK.of(rows)
    bounds = _sample_range_bounds(rows, key, rows_per_range)

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(_drop_duplicates, _rebatch(batches, rows_per_range)):
            range_ids = np.searchsorted(
                bounds, table[key].fill_null(0).to_numpy(), side="right"
            )
            sorted_table = table.take(
                np.argsort(range_ids, kind="stable")
            ).combine_chunks()
            unique_ids, counts = np.unique(range_ids, return_counts=True)
            chunks = [
                _serialize_table(sorted_table[end - count : end])
                for end, count in zip(np.cumsum(counts), counts)
            ]
            yield pa.record_batch(
                {"range": unique_ids.astype(np.int32), "parcel": chunks}
            )

    def deserialize_and_apply(chunks: pa.Table) -> pa.Table:
        tables = [
            pa.ipc.open_stream(chunk.as_buffer()).read_all()
            for chunk in chunks["parcel"]
        ]
        return func(_drop_duplicates(pa.concat_tables(tables)))

    # Use one partition per range. Based on their compressed size, Spark would coalesce dozens into one task.
    partitioned = rows.mapInArrow(
        serialize_chunks, "range int, parcel binary"
    ).repartitionById(len(bounds) + 1, "range")
    return partitioned.groupBy("range").applyInArrow(deserialize_and_apply, schema)


def _sample_range_bounds(rows: DataFrame, key: str, rows_per_range: int) -> np.ndarray:
    """Estimate the keys at which new ranges start. Sampling affects partition balance but never the result."""
    samples_per_range = min(rows_per_range, _SAMPLES_PER_RANGE)
    sampled_keys = sorted(
        row[key]
        for row in rows.select(key)
        .dropna()
        .sample(samples_per_range / rows_per_range, seed=0)
        .collect()
    )
    return np.unique(
        np.array(sampled_keys[samples_per_range::samples_per_range], np.int64)
    )


def _rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
