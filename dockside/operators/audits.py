"""Data quality audits for issues that pass validation but still distort the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import rules
from dockside.functions.clock import hour_of_day, utc_day
from dockside.functions.measures import docks_in_use
from dockside.operators.cleaning import (
    has_station_id,
    deduplicate_station_rows,
    status_with_capacity,
    valid_status,
)
from dockside.operators.skew import lookup
from dockside.operators.timeline import Timeline, last_non_null, row_number
from dockside.sources.tables import ARRIVAL_ORDER, LOCATION_COLUMNS


def audit_join_keys(
    stations: DataFrame, status: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per station id or location that the reports' inner joins drop or fan out."""
    station_counts = stations.groupBy("station_id").agg(F.count("*").alias("listed"))
    status_counts = status.groupBy("station_id").agg(F.count("*").alias("reported"))
    joined_row_count = F.col("listed") * F.col("reported")
    id_audit = station_counts.join(status_counts, "station_id", "full").select(
        F.when(F.col("reported").isNull(), "no_status")
        .when(F.col("listed").isNull(), "no_info")
        .when(joined_row_count > 1, "multiplied")
        .alias("problem"),
        "station_id",
        F.coalesce(joined_row_count, "listed", "reported").alias("row_count"),
    )
    weather_locations = weather.select(*LOCATION_COLUMNS, F.lit(True).alias("measured"))
    location_audit = stations.join(
        weather_locations, list(LOCATION_COLUMNS), "full"
    ).select(
        F.when(F.col("measured").isNull(), "no_weather")
        .when(F.col("station_id").isNull(), "no_station")
        .alias("problem"),
        "station_id",
        *LOCATION_COLUMNS,
        F.lit(1).cast("long").alias("row_count"),
    )
    return location_audit.unionByName(id_audit, allowMissingColumns=True).where(
        F.col("problem").isNotNull()
    )


def capacity_mismatches(status_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations with at least one reading whose bikes and free docks do not sum to the capacity."""
    readings = status_with_capacity(status_log, stations, "num_bikes_available")
    bikes = F.col("num_bikes_available")
    station_stats = readings.groupBy("station_id", "capacity").agg(
        F.count("*").alias("readings"),
        F.count_if(docks_in_use() < bikes).alias("over_capacity"),
        F.count_if(docks_in_use() > bikes).alias("under_capacity"),
        F.count_if(docks_in_use() < 0).alias("docks_over_capacity"),
        F.avg(docks_in_use().cast("double") - bikes).alias("avg_gap"),
    )
    return station_stats.where(F.col("over_capacity") + F.col("under_capacity") > 0)


def station_freshness(status_log: DataFrame) -> DataFrame:
    """Summarize each station's freshness by comparing ``last_reported`` with the poll time."""
    last_reported = F.col("last_reported")
    fetched_at = F.col("fetched_at")
    state = (
        F.when(last_reported.isNull(), "unknown")
        .when(rules.is_fresh(last_reported, fetched_at), "fresh")
        .when(last_reported < fetched_at, "stale")
        .otherwise("ahead")
    )
    readings = deduplicate_station_rows(
        status_log.where(has_station_id()), "last_reported", state.alias("state")
    )
    return readings.groupBy("station_id").agg(
        *(
            F.count_if(F.col("state") == name).alias(f"{name}_rows")
            for name in ("fresh", "stale", "ahead", "unknown")
        ),
        F.max_by("state", F.struct(*ARRIVAL_ORDER)).alias("last_state"),
        F.max(F.when(F.col("state") == "fresh", last_reported)).alias(
            "last_fresh_report"
        ),
    )


def dock_count_anomalies(status_log: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations from their station's hourly median.

    Both medians are exact. They are computed from a histogram of the dock counts, so their cost does not depend
    on a station's number of readings, and only the outliers are joined back to the log.
    """
    docks = F.col("num_docks_available")
    bin_keys = ["station_id", "hour", "num_docks_available"]
    readings = (
        valid_status(status_log)
        .withColumn("hour", hour_of_day("fetched_at"))
        .select(*ARRIVAL_ORDER, *bin_keys)
    )
    outliers = (
        deduplicate_station_rows(readings, "hour", "num_docks_available")
        .groupBy(*bin_keys)
        .count()
        .transform(_with_median, "median_docks", docks.cast("double"))
        .withColumn("deviation", F.abs(docks - F.col("median_docks")))
        .transform(_with_median, "spread", F.col("deviation"))
        .where(F.col("deviation") > mad_threshold * F.greatest("spread", F.lit(1)))
        .select(*bin_keys, "median_docks", "spread")
    )
    anomalies = lookup(readings, outliers, bin_keys)
    return anomalies.select(
        *ARRIVAL_ORDER, "station_id", "num_docks_available", "median_docks", "spread"
    ).distinct()


def feed_health(payloads: DataFrame) -> DataFrame:
    """Aggregate failures, response times and the longest failure streak per system, feed and UTC day."""
    group_keys = ["system_id", "feed", "day"]
    fetches = payloads.select(
        "system_id",
        "feed",
        utc_day("fetched_at").alias("day"),
        "batch_id",
        "elapsed_s",
        "http_status",
        "failure",
        F.col("payload").isNull().alias("is_failed"),
    )
    timeline = Timeline.of(fetches, group_keys, ["batch_id"]).add(number=row_number())
    timeline = timeline.add(
        last_success=last_non_null(F.when(~F.col("is_failed"), F.col("number")))
    )
    return timeline.rows.groupBy(*group_keys).agg(
        F.count("*").alias("fetches"),
        F.count_if("is_failed").alias("failed"),
        F.count_if(F.col("failure") == "timeout").alias("timeouts"),
        F.count_if(F.col("http_status").between(400, 599)).alias("http_errors"),
        F.avg("elapsed_s").alias("avg_elapsed_s"),
        F.max("elapsed_s").alias("max_elapsed_s"),
        F.max(F.col("number") - F.coalesce("last_success", F.lit(0))).alias(
            "longest_failed_run"
        ),
    )


def _with_median(histogram: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the median of ``value`` per station and hour, weighting each row by ``count``."""
    window = Window.partitionBy("station_id", "hour")
    cumulative_count = F.sum("count").over(
        window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = histogram.withColumn(
        "_past_half", 2 * cumulative_count - F.sum("count").over(window)
    )
    lower_median = F.min(F.when(F.col("_past_half") >= 0, value)).over(window)
    upper_median = F.min(F.when(F.col("_past_half") > 0, value)).over(window)
    return ranked.withColumn(name, (lower_median + upper_median) / 2).drop("_past_half")
