"""Hot key detection and skew-aware joins and deduplication."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dockside.session import HOT_KEY_ROWS, RECORDS_PER_TASK, materialize

_WORD_BYTES = 8
_SAMPLES_PER_HOT_KEY = 500
_TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and the number of ``tasks`` to spread their rows across.

    Keys are stored as hashes; a collision only causes a non-skewed key to be treated as hot.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    tasks: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key; never null."""
        return F.xxhash64(*self.keys).isin(list(self.hashes))

    @property
    def salts(self) -> Column:
        """The number of salt buckets for a row's key."""
        return F.when(self.matches, self.tasks).otherwise(1)

    @property
    def salted_keys(self) -> list[str]:
        """The key columns, plus the salt column if any key is hot."""
        return [*self.keys, "_salt"] if self else list(self.keys)


@dataclass(frozen=True)
class MaterializedRows:
    """Materialized ``rows`` with their ``count`` and a conservative ``size``: 8 bytes per value plus its text size."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within Spark's broadcast threshold."""
        threshold = (
            self.rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            .strip()
            .lower()
        )
        number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
        return self.size <= int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(
            unit
        )


def measure(df: DataFrame) -> MaterializedRows:
    """Materialize ``df`` and compute its row count and estimated size in the same pass."""
    row_bytes = _WORD_BYTES * len(df.columns) + F.octet_length(
        F.struct(*df.columns).cast("string")
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.count(F.lit(1)).alias("count"),
            F.sum(row_bytes).alias("size"),
        )
    )
    return MaterializedRows(
        materialized_df, *(observation.get.get(name) or 0 for name in ("count", "size"))
    )


def materialize_with_metrics(
    df: DataFrame, condition: Column, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize the rows matching ``condition`` and aggregate ``metrics`` over all rows in the same pass."""
    observation = Observation()
    names = [f"total_{index}" for index in range(len(metrics))]
    filtered_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        ).where(condition)
    )
    return filtered_df, [observation.get[name] for name in names]


def sample_filter(df: DataFrame) -> Column:
    """Return a predicate that selects a ``sample`` for :func:`find_hot_keys`."""
    return F.rand(seed=0) < _sample_rate(df)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    at_most: float = math.inf,
    sample: DataFrame | None = None,
) -> HotKeys:
    """The keys that have more rows than both ``spark.dockside.hotKeyRows`` and an even shuffle partition.

    There are fewer such keys than shuffle partitions, which bounds what is collected. Rows are counted in a
    sample of the key columns, unless they are known to be ``at_most`` too few. This chooses a plan, never a result.
    Given a ``sample`` that was drawn with :func:`in_sample`, the rows themselves are not read.
    """
    min_rows = HOT_KEY_ROWS.of(df)
    if at_most <= min_rows:
        return HotKeys(keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_rate = _sample_rate(df)
    key_hash = F.xxhash64(*keys).alias("key")
    sampled_df = (
        df.select(key_hash).sample(sample_rate, seed=0)
        if sample is None
        else sample.select(key_hash)
    )
    key_counts = dict(
        sampled_df.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(num_partitions + 1)
        .collect()
    )
    threshold = max(key_counts.pop(None, 0) / num_partitions, min_rows * sample_rate)
    skew_factors = {
        key: count / threshold for key, count in key_counts.items() if count > threshold
    }
    return HotKeys(
        keys,
        tuple(skew_factors),
        tasks=math.ceil(_TASKS_PER_PARTITION * sum(skew_factors.values())),
    )


def is_single_file(df: DataFrame) -> bool:
    """Return whether ``df`` comes from a single file, which may be read by just one task."""
    return len(df._jdf.inputFiles()) == 1


def repartition_if_single_file(df: DataFrame) -> DataFrame:
    """Repartition single-file input ahead of work that costs far more than the read. Other input is unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_single_file(df)
        else df
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicate rows, co-locating the rows of each non-skewed key in one partition.

    A plain ``distinct`` spreads a key across all partitions, so aggregating by it would need another full shuffle.
    """
    return _salted_distinct(df, find_hot_keys(df, keys, sample=sample), sample).drop(
        "_salt"
    )


def deduplicate_log(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct rows of a log, dealt out by their ``keys`` in shares of about ``spark.dockside.recordsPerTask``.

    A plain ``distinct`` first holds all the rows that a task reads, which in a well-compressed file are millions,
    only to find few copies. Here only a row with very many copies is collapsed before the shuffle.
    """
    row_count = log_df.count()
    num_partitions = max(
        math.ceil(row_count / RECORDS_PER_TASK.of(log_df)),
        log_df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = find_hot_keys(log_df, keys, at_most=row_count)
    if hot_keys:
        log_df = log_df.where(~hot_keys.matches).unionByName(
            log_df.where(hot_keys.matches).distinct()
        )
    return log_df.repartition(num_partitions, *keys).distinct()


def lookup(
    df: DataFrame,
    lookup_table: DataFrame | MaterializedRows,
    join_keys: Sequence[str],
    how: str = "inner",
    distinct: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_table`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``distinct``, ``df`` is deduplicated
    in the same shuffle as the join. An optional ``sample`` of ``df`` is passed to :func:`find_hot_keys`.

    The lookup table is broadcast only if its measured size is within Spark's broadcast threshold. Otherwise, hot keys
    are salted and only the lookup rows for those keys are replicated. The optimizer's size estimates are
    not used: after JSON parsing or compression they can be hundreds of times too small.
    """
    measured_table = (
        lookup_table
        if isinstance(lookup_table, MaterializedRows)
        else measure(lookup_table)
    )
    lookup_table = measured_table.rows
    if measured_table.fits_broadcast:
        return (deduplicate_by_key(df, join_keys, sample) if distinct else df).join(
            F.broadcast(lookup_table), list(join_keys), how
        )
    hot_keys = find_hot_keys(df, join_keys, sample=sample)
    if hot_keys:
        lookup_table = lookup_table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot_keys.salts - 1))
        )
    salted_df = (
        _salted_distinct(df, hot_keys, sample) if distinct else _add_salt(df, hot_keys)
    )
    return salted_df.join(lookup_table.hint("merge"), hot_keys.salted_keys, how).drop(
        "_salt"
    )


def _sample_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.of(df))


def _add_salt(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Salt hot keys by row values and partition id, which spreads duplicates and is stable across task retries."""
    if not hot_keys:
        return df
    return df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), hot_keys.salts)
    )


def _salted_distinct(
    df: DataFrame, hot_keys: HotKeys, sample: DataFrame | None
) -> DataFrame:
    """Deduplicate rows, salting hot keys by row values only so that duplicates land in the same partition.

    Hot-key rows are also deduplicated before the salted shuffle. That takes a second scan, so it is skipped if
    a ``sample`` shows that no single row is duplicated often enough to cause skew.
    """
    if hot_keys:
        if sample is None or find_hot_keys(df, df.columns, sample=sample):
            df = df.where(~hot_keys.matches).unionByName(
                df.where(hot_keys.matches).distinct()
            )
        df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), hot_keys.salts))
    return df.repartition(*hot_keys.salted_keys).distinct()
