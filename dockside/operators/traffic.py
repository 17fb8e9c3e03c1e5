"""Request and report aggregations whose state stays small regardless of log size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import rules, text
from dockside.functions.clock import utc_day
from dockside.operators.cleaning import (
    has_station_id,
    filter_valid_calls,
    status_with_utilization,
)
from dockside.sources.tables import POINT_COLUMNS

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Distinct-count sketches keep 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_SIZE_LOG2 = 14


def count_calls_per_point(calls: DataFrame) -> DataFrame:
    """Return the distinct call count and first call time for each raw, unnormalized point."""
    return (
        calls.select("call_id", "called_at", *POINT_COLUMNS)
        .distinct()
        .groupBy(*POINT_COLUMNS)
        .agg(F.count("*").alias("calls"), F.min("called_at").alias("first_called_at"))
    )


def build_weather_requests(
    calls: DataFrame, endpoint: str = text.WEATHER_ENDPOINT
) -> DataFrame:
    """Build the cache key and request URL for each valid requested point."""
    lat, lon = map(F.col, POINT_COLUMNS)
    return filter_valid_calls(count_calls_per_point(calls)).select(
        text.cache_key(lat, lon).alias("cache_key"),
        text.weather_url(lat, lon, endpoint).alias("url"),
        "calls",
        "first_called_at",
    )


def find_frequent_points(calls: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find points with at least ``min_percent`` of all calls, using exact counts with map-side aggregation."""
    counts = count_calls_per_point(
        calls.where(rules.point_format_rules()["missing"])
    ).select(*POINT_COLUMNS, "calls")
    counts_with_total = counts.withColumn(
        "total_calls", counts.select(F.sum("calls")).scalar()
    )
    return counts_with_total.where(
        F.col("calls") * 100 >= F.col("total_calls") * min_percent
    )


def estimate_utilization_quantiles(
    status_log: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate each system's 10th, 50th and 90th utilization percentiles with a mergeable sketch."""
    return (
        status_with_utilization(status_log, stations, "system_id")
        .groupBy("system_id")
        .agg(
            F.count("*").alias("readings"),
            *_quantile_aggregates("rate", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
        )
    )


def estimate_latency_percentiles(payloads: DataFrame) -> DataFrame:
    """Estimate latency percentiles per feed and UTC day, including failed fetches."""
    timed_fetches = payloads.where(
        (F.col("elapsed_s") >= 0) & (F.col("elapsed_s") < float("inf"))
    )
    return (
        timed_fetches.select(
            "batch_id", "feed", utc_day("fetched_at").alias("day"), "elapsed_s"
        )
        .distinct()
        .groupBy("feed", "day")
        .agg(
            F.count("*").alias("fetches"),
            *_quantile_aggregates(
                "elapsed_s", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
            ),
            F.max("elapsed_s").alias("max_s"),
        )
    )


def estimate_distinct_reports(status_log: DataFrame) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct counts of stations and reports.

    A Theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order. Cumulative
    counts are unions of the daily sketches, which avoids additional passes over the log.
    """
    key_hashes = {
        "stations": F.xxhash64("station_id"),
        "reports": F.xxhash64("station_id", "last_reported"),
    }
    daily_sketches = (
        status_log.where(has_station_id() & F.col("last_reported").isNotNull())
        .groupBy(utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("delivered_rows"),
            *(
                F.theta_sketch_agg(key_hash, _SKETCH_SIZE_LOG2).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    # An unpartitioned window is safe here: its input has one row per calendar day.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sketches = {name: F.col(name) for name in key_hashes}
    sketches |= {
        f"{name}_so_far": F.theta_union_agg(name, _SKETCH_SIZE_LOG2).over(
            cumulative_window
        )
        for name in key_hashes
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return daily_sketches.select("day", "delivered_rows", *estimates)


def _quantile_aggregates(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build one named aggregate per quantile, all sharing a single sketch."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
