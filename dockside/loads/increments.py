"""Helpers for deduplicating incoming rows against rows already loaded into a store."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions.clock import SECONDS_PER_DAY
from dockside.operators.skew import lookup
from dockside.session import materialize
from dockside.sources.store import TableChange, Store, append

# A scan evaluates every range predicate on each row, and a very long filter would overflow the planner's stack.
_DAYS_PER_SCAN = 32


def key_range_aggregates(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return aggregates for the min and max of the first key, and the distinct ``day`` values if that column exists."""
    return [
        F.min(keys[0]),
        F.max(keys[0]),
        F.collect_set("day") if "day" in df.columns else F.lit(None),
    ]


def filter_new_rows(
    df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    distinct: bool = False,
    extent: Sequence | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose ``keys`` are not in the stored table, deduplicated if ``distinct`` is set.

    The first key must be numeric and increase in arrival order. Only the key range of ``df`` is read, so files from
    earlier loads are skipped using their min/max statistics. If ``df`` has a ``day`` column, the table is assumed to
    be partitioned by day and the other partitions are pruned.

    Passing ``extent`` (the result of :func:`key_range_aggregates`) or ``sample`` (for :func:`lookup`) each saves a pass.
    """
    if table not in store:
        return df.distinct() if distinct else df
    min_key, max_key, days = extent or df.agg(*key_range_aggregates(df, keys)).first()
    existing_keys_df = (
        store.read(table, days)
        .where(F.col(keys[0]).between(min_key, max_key))
        .select(*keys)
    )
    return lookup(df, existing_keys_df, keys, "left_anti", distinct, sample).select(
        *df.columns
    )


def read_overlapping_rows(
    df: DataFrame,
    time_col: str,
    store: Store,
    table: str,
    template_df: DataFrame,
    times: Iterable[int] | None = None,
) -> DataFrame:
    """Read the stored rows whose ``time_col`` falls within the min/max range of ``df`` for the same day.

    The table must be partitioned by the day of ``time_col``. The range predicates are pushed down to the scan, so files
    from earlier loads of the same day are skipped using their statistics. Pass the ``times`` that occur in ``df``, if
    known, to avoid scanning it.
    """
    if table not in store:
        return template_df.limit(0)
    time_ranges = (
        df.groupBy("day").agg(F.min(time_col), F.max(time_col)).collect()
        if times is None
        else _daily_time_ranges(times)
    )
    predicates = {
        day: F.col(time_col).between(min_time, max_time)
        for day, min_time, max_time in time_ranges
    }
    scans = [
        store.read(table, days).where(reduce(or_, (predicates[day] for day in days)))
        for days in batched(sorted(predicates), _DAYS_PER_SCAN)
    ]
    return reduce(DataFrame.union, scans, store.read(table, []))


def append_if_nonempty(table: str, df: DataFrame) -> list[TableChange]:
    """Return a change that appends ``df`` to ``table``, or no changes if ``df`` is empty."""
    df = materialize(df)
    return [] if df.isEmpty() else [append(table, df)]


def split_by_arrival(
    log_df: DataFrame, arrival_col: str, num_splits: int
) -> list[DataFrame]:
    """Split a log into ``num_splits`` consecutive ranges of ``arrival_col`` with roughly equal row counts."""
    quantiles = [index / num_splits for index in range(num_splits)]
    lower_bounds = (
        log_df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        or [0] * num_splits
    )
    predicates = [
        F.lit(True),
        *(F.col(arrival_col) >= bound for bound in lower_bounds[1:]),
        F.lit(False),
    ]
    return [
        log_df.where(reached_start & ~reached_end)
        for reached_start, reached_end in zip(predicates, predicates[1:])
    ]


def _daily_time_ranges(times: Iterable[int]) -> list[tuple[date, int, int]]:
    times_by_day = defaultdict(list)
    for time in times:
        times_by_day[date(1970, 1, 1) + timedelta(days=time // SECONDS_PER_DAY)].append(
            time
        )
    return [
        (day, min(day_times), max(day_times)) for day, day_times in times_by_day.items()
    ]
