"""Per-key throttling that simulates a cache with a fixed TTL.

Whether a row is kept depends on the last row *kept*, not on the previous row, so no window function can
express it: of 100, 299, 350, 400, 699 and 700, a TTL of 300 keeps 100, 400 and 700.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.rules import CACHE_TTL_SECONDS
from dockside.operators.batches import run_numbers
from dockside.operators.keyed import first_per_key
from dockside.operators.skew import HotKeys, find_hot_keys
from dockside.operators.timeline import as_of_join
from dockside.session import materialize

# Hot keys are processed hierarchically: first-level blocks span this many TTLs, and each further level merges this many blocks.
_FAN_IN = 8


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ttl: float = CACHE_TTL_SECONDS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep each key's first row, and then every row at least ``ttl`` after the last one kept.

    ``order_by`` is the time column, which must be finite, followed by its tie-breakers. Pass ``hot_keys`` if they
    are already known.
    """
    if ttl <= 0:
        raise ValueError("lifetime must be positive")
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return _throttle_by_key(df, keys, order_by, ttl)
    regular_df = _throttle_by_key(df.where(~hot_keys.matches), keys, order_by, ttl)
    return regular_df.unionByName(
        _throttle_in_blocks(df.where(hot_keys.matches), keys, order_by, ttl)
    )


def serve_from_cache(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    value_col: str,
    ttl: float = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Replace ``value_col`` with a ``cached`` struct: the ``order_by`` columns and value of the row's cache entry.

    The cache is keyed by ``hot_keys.keys`` and populated by applying :func:`throttle` to rows with a non-null value.
    ``cached`` is null if there is no unexpired entry. Non-hot keys take one sorted pass, which also deduplicates.
    """
    keys = list(hot_keys.keys)
    entry_cols = [*order_by, value_col]
    time_col = order_by[0]
    schema = (
        df.withColumn("cached", F.struct(*entry_cols))
        .drop(value_col)
        .schema.toNullable()
    )

    def attach_cache_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, entry_indices, new_rows in _iter_cache_lookups(
            batches, keys, time_col, ttl, value_col
        ):
            entries = (
                batch.select(entry_cols)
                .to_struct_array()
                .take(pa.array(entry_indices, mask=entry_indices < 0))
            )
            yield batch.drop_columns(value_col).append_column("cached", entries)[
                new_rows
            ]

    regular_df = (
        (df.where(~hot_keys.matches) if hot_keys else df)
        .repartition(*keys)
        .dropDuplicates([*keys, *order_by])
    )
    regular_result = regular_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        attach_cache_entries, schema
    )
    if not hot_keys:
        return regular_result
    hot_df = materialize(df.where(hot_keys.matches))
    cache_writes = materialize(
        _throttle_in_blocks(
            hot_df.where(F.col(value_col).isNotNull()), keys, order_by, ttl
        )
    )
    joined = as_of_join(
        hot_df.drop(value_col),
        cache_writes.select(*keys, *entry_cols),
        keys,
        order_by,
        order_by,
        "cached",
    )
    entry_sort_key = F.struct(*(F.col("cached")[name].alias(name) for name in order_by))
    is_valid_entry = (entry_sort_key <= F.struct(*order_by)) & (
        F.col(time_col) < F.col("cached")[time_col] + ttl
    )
    return regular_result.unionByName(
        joined.withColumn("cached", F.when(is_valid_entry, F.col("cached")))
    )


def _throttle_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ttl: float
) -> DataFrame:
    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, entry_indices, new_rows in _iter_cache_lookups(
            batches, keys, order_by[0], ttl, order_by[0]
        ):
            yield batch[new_rows].filter(
                (entry_indices == np.arange(len(batch)))[new_rows]
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(throttle_partition, df.schema)
    )


def _iter_cache_lookups(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    time_col: str,
    ttl: float,
    value_col: str,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, slice]]:
    """Yield each sorted batch, the row index of each row's cache entry (-1 if none), and a slice of its new rows.

    The only state carried between batches is the last row written to the cache, which is prepended to the next batch.
    """
    carryover = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, input_batch])
        key_ids = run_numbers(batch, keys)
        timestamps = batch[time_col].to_numpy()
        # NumPy orders complex numbers by real and then imaginary part, giving a composite (key, time) sort key.
        non_null_indices = np.flatnonzero(batch[value_col].is_valid())
        sort_keys = key_ids[non_null_indices] + 1j * timestamps[non_null_indices]
        write_indices = non_null_indices[
            _follow_successors(np.searchsorted(sort_keys, sort_keys + 1j * ttl))
        ]
        entry_indices = np.full(len(batch), -1)
        entry_indices[write_indices] = write_indices
        entry_indices = np.maximum.accumulate(entry_indices)
        is_valid_entry = (key_ids[entry_indices] == key_ids) & (
            timestamps < timestamps[entry_indices] + ttl
        )
        yield batch, np.where(is_valid_entry, entry_indices, -1), slice(
            len(batch) - len(input_batch), None
        )
        carryover = [batch.take(write_indices[-1:])]


def _follow_successors(successors: np.ndarray) -> np.ndarray:
    """Return the indices reachable from index 0 by following ``successors``, using pointer doubling."""
    end = len(successors)
    jumps = np.append(np.maximum(successors, np.arange(end) + 1), end)
    visited = np.zeros(1, np.int64)
    while visited[-1] < end:
        visited = np.append(visited, jumps[visited])
        jumps = jumps[jumps]
    return visited[visited < end]


def _throttle_in_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ttl: float
) -> DataFrame:
    """Throttle hot keys on their distinct timestamps, with at most ``_FAN_IN`` TTLs' worth in each block."""
    time_col = order_by[0]
    candidates = materialize(first_per_key(df, [*keys, time_col], order_by))
    key = F.struct(*keys)
    timestamp = F.col(time_col).cast("double")
    hops = candidates.select(
        key.alias("_key"), timestamp.alias("_first"), timestamp.alias("_last")
    )
    time_span = hops.agg(F.max("_first") - F.min("_first")).first()[0] or 0
    reachable_hops = _find_reachable_hops(hops, ttl, ttl * _FAN_IN, time_span)
    return candidates.join(
        reachable_hops.hint("merge"),
        (key == F.col("_key")) & (timestamp == F.col("_first")),
        "left_semi",
    )


def _find_reachable_hops(
    hops: DataFrame, ttl: float, block_width: float, time_span: float
) -> DataFrame:
    """Return the hops on each key's chain of kept timestamps.

    A hop means that if ``_first`` is kept, the chain continues to ``_last``. A chain can enter a block only within
    one TTL of its start, so each block is compressed to one hop per candidate entry point. Recursing on the
    compressed hops gives the actual entry point of every block.
    """

    def find_successors(block: pa.Table) -> np.ndarray:
        return np.searchsorted(
            block["_first"].to_numpy(), block["_last"].to_numpy() + ttl
        )

    def compress_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("_first")
        start_times = block["_first"].to_numpy()
        successors = find_successors(block)
        exit_indices = np.where(
            successors < len(start_times), successors, np.arange(len(start_times))
        )
        while not np.array_equal(exit_indices, exit_indices[exit_indices]):
            exit_indices = exit_indices[exit_indices]
        num_entry_points = np.searchsorted(start_times, start_times[0] + ttl) + 1
        return block.select(["_key", "_first"]).append_column(
            "_last", block["_last"].take(exit_indices)
        )[:num_entry_points]

    def traverse_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("_first")
        return block.select(["_key", "_first", "_last"]).take(
            _follow_successors(find_successors(block))
        )

    schema = hops.schema.toNullable()
    if time_span <= block_width:
        return hops.groupBy("_key").applyInArrow(traverse_block, schema)
    block_id = F.floor(F.col("_first") / block_width).alias("_block")
    blocks = hops.select("*", block_id)
    compressed_hops = materialize(
        blocks.groupBy("_key", "_block").applyInArrow(compress_block, schema)
    )
    coarse_hops = _find_reachable_hops(
        compressed_hops, ttl, block_width * _FAN_IN, time_span
    )
    entry_points = materialize(
        coarse_hops.select("_key", block_id, F.col("_first").alias("_entry"))
    )
    candidate_hops = blocks.join(entry_points.hint("merge"), ["_key", "_block"]).where(
        F.col("_first") >= F.col("_entry")
    )
    return candidate_hops.groupBy("_key", "_block").applyInArrow(traverse_block, schema)
