"""Per-key window functions that stay parallel under heavy key skew.

A standard window sends all rows of a key to one task. A :class:`Timeline` does that for non-hot keys only.
Hot keys are range-partitioned into slices of similar size; each slice is windowed independently and merged
with one carry value, which is computed from one summary row per slice. The result is identical to that of
the standard window::

    readings = Timeline.of(status, ["station_id"], ["fetched_at", "batch_id", "pos"])
    readings.add(bikes_before=lag("num_bikes_available")).rows
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockside.operators.skew import find_hot_keys, measure
from dockside.session import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated across slices.

    ``within`` evaluates it over one slice, ``summary`` aggregates a slice given the sort key, ``carry`` windows
    those summaries into a carry value per slice, and ``merge`` combines the ``within`` and ``carry`` results.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def lag(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
    )


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        carry=lambda summary, window: F.last(summary, True).over(
            _preceding_frame(window)
        ),
    )


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the running maximum, excluding the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        merge=F.greatest,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=lambda local_number, offset: local_number + F.coalesce(offset, F.lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Non-hot keys are shuffled once, regardless of how many steps are chained."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_rows: float = math.inf,
    ) -> "Timeline":
        """Build a deduplicated timeline. Rows that share ``keys`` and ``order_by`` values must be exact duplicates.

        If the row count is known, pass it as ``max_rows`` to skip hot key detection on small tables.
        """
        hot_keys = find_hot_keys(df, keys, max_rows)
        sort_key = F.struct(*order_by)
        is_duplicate = (
            F.lag(sort_key)
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .eqNullSafe(sort_key)
        )
        regular_df = df.where(~hot_keys.matches) if hot_keys else df
        regular_df = (
            regular_df.withColumn("_copy", is_duplicate)
            .where(~F.col("_copy"))
            .drop("_copy")
        )
        if not hot_keys:
            return cls(keys, order_by, regular_df)
        # Range partitioning on the full sort key splits even a burst at one timestamp. Materializing fixes the
        # sampled range boundaries, so every later step and every retry sees the same slices.
        hot_df = (
            df.where(hot_keys.matches)
            .distinct()
            .repartitionByRange(hot_keys.tasks, *keys, *order_by)
        )
        return cls(
            keys,
            order_by,
            regular_df,
            materialize(hot_df.withColumn("_slice", F.spark_partition_id())),
        )

    @property
    def rows(self) -> DataFrame:
        """The timeline as a DataFrame."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``; later window functions see only the remaining rows."""
        return self._each_part(lambda df: df.where(condition))

    def add(self, **window_funcs: SlicedWindowFunction) -> "Timeline":
        """Add one column per window function, named after its keyword."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        regular_df = self.ordinary.withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )
        return replace(
            self,
            ordinary=regular_df,
            sliced=None if self.sliced is None else self._add_sliced(window_funcs),
        )

    def advancing(self, time_col: str) -> "Timeline":
        """Drop late-arriving rows, keeping those whose ``time_col`` exceeds that of all preceding rows."""
        is_newer = F.col("_reached").isNull() | (F.col(time_col) > F.col("_reached"))
        return self.add(_reached=preceding_max(time_col))._each_part(
            lambda df: df.where(is_newer).drop("_reached")
        )

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        return replace(
            self,
            ordinary=transform(self.ordinary),
            sliced=None if self.sliced is None else transform(self.sliced),
        )

    def _add_sliced(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        partition_cols = ["_slice", *self.keys]
        sort_key = F.struct(*self.order)
        summaries = self.sliced.groupBy(*partition_cols).agg(
            *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_struct = F.struct(
            *(
                func.carry(F.col(name), summary_window).alias(name)
                for name, func in window_funcs.items()
            )
        )
        carry_df = summaries.select(
            F.struct(*partition_cols).alias("_part"), carry_struct.alias("_carried")
        )
        # Safe to broadcast: one row per key and slice, and ``find_hot_keys`` allows only a few slices per shuffle partition.
        joined = self.sliced.join(
            F.broadcast(carry_df), F.struct(*partition_cols) == F.col("_part"), "left"
        )
        slice_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        merged_cols = {
            name: func.merge(func.within(slice_window), F.col("_carried")[name])
            for name, func in window_funcs.items()
        }
        return joined.withColumns(merged_cols).drop("_part", "_carried")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, offset: Column | int = 0
) -> DataFrame:
    """Add global row numbers as column ``name``, starting at ``offset + 1``. Large tables are numbered in parallel."""
    measured = measure(df.withColumn("_all", F.lit(0)))
    numbered_df = (
        Timeline.of(measured.rows, ["_all"], order_by, measured.count)
        .add(_number=row_number())
        .rows
    )
    return numbered_df.withColumn(name, F.col("_number") + offset).drop(
        "_all", "_number"
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_order: Sequence[str],
    version_order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Join each distinct row to its key's latest version at or before the row's time, as struct column ``name``.

    Each ordering is a time column followed by integer tie-breakers that identify a row at that time. Both sides are
    unioned into one timeline, so the join costs a sort and no row is paired with more than one version.
    """
    rank_cols = [
        f"_rank{index}" for index in range(1, max(len(row_order), len(version_order)))
    ]

    def build_sort_columns(side: int, order_by: Sequence[Column | str]) -> list[Column]:
        timestamp, *rest = (
            F.col(item) if isinstance(item, str) else item for item in order_by
        )
        rest += [F.lit(0)] * (len(rank_cols) - len(rest))
        tie_breakers = [
            column.cast("long").alias(rank_col)
            for column, rank_col in zip(rest, rank_cols)
        ]
        return [
            timestamp.cast("double").alias("_time"),
            F.lit(side).alias("_side"),
            *tie_breakers,
        ]

    version_struct = F.struct(
        *(column for column in versions.columns if column not in keys)
    ).alias("_version")
    events = df.select("*", *build_sort_columns(1, row_order)).unionByName(
        versions.select(*keys, version_struct, *build_sort_columns(0, version_order)),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(events, keys, ["_time", "_side", *rank_cols]).add(
        **{name: last_non_null("_version")}
    )
    return timeline.rows.where(F.col("_side") == 1).select(*df.columns, name)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
