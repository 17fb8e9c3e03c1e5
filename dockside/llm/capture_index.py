"""Build a globally sorted capture index with an external merge sort.

Each input partition is sorted into a run. Keys sampled from all runs define evenly sized range partitions, and one
task per range does a k-way merge of the runs with a loser tree (Knuth, "The Art of Computer Programming", 5.4.1).
"""

import bisect
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.arrays import offsets_to_group_ids, run_offsets
from dockside.llm.frames import apply_with_passthrough
from dockside.operators.skew import lookup
from dockside.session import SizeThreshold, materialize_as_parquet

CAPTURES_PER_TASK = SizeThreshold("spark.dockside.llm.capturesPerTask", 250_000)

_INPUT_COLUMNS = ("url", "date", "page_id")
_SORT_KEY = ("url_key", "timestamp", "tie", "run", "rank")
_URL_PATTERN = r"(?s)^([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
_SAMPLES_PER_RANGE = 40
_MIN_CAPTURES_PER_TASK = 1_000
_KEY_BATCH_SIZE = 1_024


def url_key(url: Column) -> Column:
    """The sort-friendly form of an address: ``http://www.Example.org:80/A?b=1&a=2#c`` is ``org,example)/a?a=2&b=1``.

    Anything without a host is just lower-cased, and null is the empty key.
    """
    url = F.lower(F.trim(F.coalesce(url.cast("string"), F.lit(""))))
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(F.concat(scheme, port).isin("http:80", "https:443"), "").otherwise(port),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )
    return F.when(host == "", url).otherwise(key)


def build_capture_histories(records: DataFrame) -> DataFrame:
    """Build the capture history of each URL from records with ``url``, an ISO ``date`` in UTC and ``page_id``.

    Adds ``url_key``, a 14-digit ``timestamp``, a 0-based global ``position`` ordered by those two columns, and a
    1-based ``capture_number`` within each key. Ties are broken by ``page_id``, nulls last, and remaining ties are
    numbered consecutively. A null URL or date becomes an empty key or timestamp, which sorts first.

    Range partitioning uses the full sort key, so a heavily skewed URL is spread across many tasks. The driver collects
    only a few keys per range, so the amount collected scales with the number of tasks.
    """
    return apply_with_passthrough(records, _INPUT_COLUMNS, _build_histories)


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Perform a k-way merge of sorted runs using a loser tree, with one comparison per tree level.

    The merge is stable: equal values are yielded in run order.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple:
        value = next(iterators[run], None)
        return value is None, value, run

    losers = [None] * len(iterators)
    winners = [None] * len(iterators) + [
        next_entry(run) for run in range(len(iterators))
    ]
    for node in reversed(range(1, len(iterators))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if iterators else (True, None, None)
    while not winner[0]:
        _, value, run = winner
        yield value
        winner = next_entry(run)
        node = (len(iterators) + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_histories(records: DataFrame) -> DataFrame:
    timestamp = F.substring(
        F.regexp_replace(
            F.coalesce(F.col("date").cast("string"), F.lit("")), r"\D", ""
        ),
        1,
        14,
    )
    tiebreaker = F.coalesce(
        F.col("page_id").cast("long"), F.lit(np.iinfo(np.int64).max)
    )
    keyed_df = records.withColumns(
        {"url_key": url_key(F.col("url")), "timestamp": timestamp, "tie": tiebreaker}
    )
    run_columns = {
        "run": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    runs_df = materialize_as_parquet(
        keyed_df.sortWithinPartitions(*_SORT_KEY[:3]).withColumns(run_columns)
    )
    boundaries = _sample_range_boundaries(runs_df)

    def assign_key_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_ranges = [bisect.bisect(boundaries, key) for key in _keys(batch)]
            yield batch.append_column("key_range", pa.array(key_ranges, pa.int32()))

    ranged_df = runs_df.mapInArrow(
        assign_key_ranges, runs_df.schema.toNullable().add("key_range", "integer")
    )
    schema = (
        ranged_df.schema.toNullable()
        .add("position", "long")
        .add("capture_number", "long")
    )
    merged_df = materialize_as_parquet(
        ranged_df.groupBy("key_range")
        .applyInArrow(_merge_range, schema)
        .drop(*_SORT_KEY[2:])
    )
    is_first_key = F.col("capture_number") == F.col("position") + 1
    global_numbering = {
        "capture_number": F.col("capture_number")
        + F.when(is_first_key, F.col("captures_before")).otherwise(0),
        "position": F.col("position") + F.col("rows_before"),
    }
    numbered_df = lookup(
        merged_df, _compute_range_offsets(merged_df), ["key_range"]
    ).withColumns(global_numbering)
    return numbered_df.drop("key_range", "rows_before", "captures_before")


def _sample_range_boundaries(runs_df: DataFrame) -> list[tuple]:
    num_captures = runs_df.count()
    parallelism = min(
        runs_df.sparkSession.sparkContext.defaultParallelism,
        num_captures // _MIN_CAPTURES_PER_TASK,
    )
    num_ranges = max(
        1, parallelism, math.ceil(num_captures / CAPTURES_PER_TASK.of(runs_df))
    )
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_captures, 1))
    sample = sorted(
        _keys(runs_df.select(*_SORT_KEY).sample(fraction, seed=0).toArrow())
    )
    return [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]


def _keys(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Yield the sort keys as tuples, converting one batch at a time to limit memory use."""
    for start in range(0, len(rows), _KEY_BATCH_SIZE):
        yield from zip(
            *(
                rows[column][start : start + _KEY_BATCH_SIZE].to_pylist()
                for column in _SORT_KEY
            )
        )


def _merge_range(rows: pa.Table) -> pa.Table:
    """Merge and number the rows of one key range. A shuffle may reorder rows, so ``rank`` first restores each run."""
    rows = rows.sort_by("rank")
    offsets = run_offsets(rows["run"].to_numpy()).tolist()
    runs = [
        zip(_keys(rows[start:end]), range(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]
    rows = rows.take([row_index for _, row_index in merge_runs(runs)])
    url_offsets = run_offsets(rows["url_key"].to_numpy())
    positions = np.arange(len(rows))
    capture_numbers = positions - url_offsets[offsets_to_group_ids(url_offsets)] + 1
    return rows.append_column("position", pa.array(positions)).append_column(
        "capture_number", pa.array(capture_numbers)
    )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """For each key range, count the rows in preceding ranges and how many of them share its first ``url_key``."""
    range_stats_df = merged_df.groupBy("key_range").agg(
        F.count("*"),
        F.min("url_key"),
        F.max("url_key"),
        F.max_by("capture_number", "position"),
    )
    offsets = []
    rows_before = 0
    prev_key = None
    prev_key_count = 0
    for key_range, num_rows, first_key, last_key, last_key_count in sorted(
        range_stats_df.collect()
    ):
        captures_before = prev_key_count if first_key == prev_key else 0
        offsets.append(
            {
                "key_range": key_range,
                "rows_before": rows_before,
                "captures_before": captures_before,
            }
        )
        rows_before = rows_before + num_rows
        prev_key = last_key
        prev_key_count = last_key_count + (
            captures_before if first_key == last_key else 0
        )
    schema = pa.schema(
        {
            "key_range": pa.int32(),
            "rows_before": pa.int64(),
            "captures_before": pa.int64(),
        }
    )
    return merged_df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
