"""Time-series transformations over each station's consecutive status readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import clock
from dockside.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from dockside.functions.measures import station_state
from dockside.operators.cleaning import has_station_id, valid_status
from dockside.operators.throttle import throttle
from dockside.operators.timeline import Timeline, lead, row_number, lag
from dockside.sources.tables import ARRIVAL_ORDER, COUNT_COLUMNS, STATUS_COLUMNS

_TIME_ORDER = ("fetched_at", *ARRIVAL_ORDER)


def build_station_timelines(status_log: DataFrame, *count_cols: str) -> Timeline:
    """Build a per-station timeline of deduplicated valid readings with the given count columns."""
    readings = valid_status(status_log).select("station_id", *_TIME_ORDER, *count_cols)
    return Timeline.of(readings, ["station_id"], _TIME_ORDER)


def throttle_status(status_log: DataFrame) -> DataFrame:
    """Keep at most one reading per station within each feed cache TTL."""
    readings = status_log.where(has_station_id()).select(
        *ARRIVAL_ORDER, "fetched_at", *STATUS_COLUMNS
    )
    return throttle(readings, ["station_id"], _TIME_ORDER)


def compact_unchanged_counts(status_log: DataFrame) -> DataFrame:
    """Collapse each run of unchanged counts into its first reading, with the run length and last fetch time."""
    return _runs(status_log, F.struct(*COUNT_COLUMNS)).select(
        *ARRIVAL_ORDER,
        "station_id",
        *COUNT_COLUMNS,
        "fetched_at",
        "last_fetched_at",
        "readings",
        clock.utc_day("fetched_at").alias("day"),
    )


def outage_episodes(status_log: DataFrame) -> DataFrame:
    """Find runs of readings in which a station was empty, full or closed. ``ended_at`` is null if ongoing."""
    runs = _runs(status_log, station_state()).withColumn("state", station_state())
    return runs.where(F.col("state") != "ok").select(
        *ARRIVAL_ORDER,
        "station_id",
        "state",
        F.col("fetched_at").alias("started_at"),
        "ended_at",
        "readings",
    )


def compute_availability(
    status_log: DataFrame, max_gap_seconds: float = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute covered, empty and full seconds and the time-weighted mean bike count per station and UTC day.

    A reading is valid until the next one, for at most ``max_gap_seconds``, so polling gaps are not counted.
    """
    readings = (
        build_station_timelines(status_log, *COUNT_COLUMNS)
        .add(next_at=lead("fetched_at"))
        .rows
    )
    start = F.col("fetched_at")
    bikes = F.col("num_bikes_available")
    end = F.least("next_at", start + max_gap_seconds)
    day_starts = F.sequence(
        clock.floor_to(start, SECONDS_PER_DAY),
        clock.floor_to(end, SECONDS_PER_DAY),
        F.lit(SECONDS_PER_DAY),
    )
    seconds = F.least(end, F.col("midnight") + SECONDS_PER_DAY) - F.greatest(
        start, "midnight"
    )
    daily_intervals = readings.where(F.col("next_at") > start).withColumn(
        "midnight", F.explode(day_starts)
    )

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("seconds")).otherwise(0))

    return (
        daily_intervals.withColumn("seconds", seconds)
        .where(F.col("seconds") > 0)
        .groupBy("station_id", clock.utc_day("midnight").alias("day"))
        .agg(
            F.sum("seconds").alias("covered_s"),
            sum_seconds_where(bikes == 0).alias("empty_s"),
            sum_seconds_where(F.col("num_docks_available") == 0).alias("full_s"),
            (F.sum(bikes * F.col("seconds")) / F.sum("seconds")).alias("avg_bikes"),
        )
    )


def bike_flows(status_log: DataFrame) -> DataFrame:
    """Compute bikes taken and returned per station and UTC day from deltas between consecutive bike counts."""
    bikes_col = "num_bikes_available"
    readings = (
        build_station_timelines(status_log, bikes_col).add(before=lag(bikes_col)).rows
    )
    delta = F.col(bikes_col) - F.col("before")
    return (
        readings.where(F.col("before").isNotNull())
        .groupBy("station_id", clock.utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("bikes_taken"),
            F.sum(F.greatest(delta, F.lit(0))).alias("bikes_returned"),
        )
    )


def resample(status_log: DataFrame, step: int = SECONDS_PER_HOUR) -> DataFrame:
    """Resample each station's counts at every multiple of ``step`` within its history, forward-filling gaps."""
    readings = (
        build_station_timelines(status_log, *COUNT_COLUMNS)
        .add(next_at=lead("fetched_at"))
        .rows
    )
    grid_start = clock.ceil_to("fetched_at", step)
    grid_end = F.coalesce(
        clock.ceil_to("next_at", step) - step, clock.floor_to("fetched_at", step)
    )
    resampled = readings.where(grid_start <= grid_end).withColumn(
        "grid_time", F.explode(F.sequence(grid_start, grid_end, F.lit(step)))
    )
    age = (F.col("grid_time") - F.col("fetched_at")).alias("age_s")
    return resampled.select("station_id", "grid_time", *COUNT_COLUMNS, age)


def _runs(status_log: DataFrame, value: Column) -> DataFrame:
    """Return the first row of each run of equal ``value``, with ``readings``, ``last_fetched_at`` and ``ended_at``.

    After filtering to run boundaries, the last row of a multi-row run directly follows its first row.
    """
    value_with_time = F.struct(value.alias("value"), "fetched_at")
    timeline = build_station_timelines(status_log, *COUNT_COLUMNS).add(
        before=lag(value), after=lead(value_with_time), number=row_number()
    )
    is_run_start = ~value.eqNullSafe(F.col("before"))
    is_run_end = ~value.eqNullSafe(F.col("after.value"))
    end_fields = F.struct(
        "number", "fetched_at", F.col("after.fetched_at").alias("ended_at")
    )
    run_starts = (
        timeline.where(is_run_start | is_run_end)
        .add(next_edge=lead(end_fields))
        .rows.where(is_run_start)
    )
    run_end = F.when(is_run_end, end_fields).otherwise(F.col("next_edge"))
    return run_starts.withColumns(
        {
            "readings": run_end["number"] - F.col("number") + 1,
            "last_fetched_at": run_end["fetched_at"],
            "ended_at": run_end["ended_at"],
        }
    )
