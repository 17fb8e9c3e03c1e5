"""Utilization metrics over the full status history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions import clock, measures
from dockside.operators.cleaning import (
    status_with_utilization,
    station_lookup,
    deduplicate_station_rows,
    valid_status,
)
from dockside.operators.keyed import (
    last_per_key,
    descending_key,
    top_per_key,
    union_evolving,
)
from dockside.operators.skew import lookup
from dockside.operators.timeline import as_of_join
from dockside.sources.tables import ARRIVAL_ORDER, COUNT_COLUMNS

_CELLS_PER_DEGREE = 100


def with_local_time(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Add ``local_time``: ``fetched_at`` in the system's time zone, falling back to UTC if the zone is unknown."""
    time_zones = systems.select(
        "system_id", clock.zone_or_utc(F.col("time_zone")).alias("zone")
    )
    local_time = clock.to_local_seconds("fetched_at", F.coalesce("zone", F.lit("UTC")))
    return (
        lookup(readings, time_zones, ["system_id"], "left")
        .withColumn("local_time", local_time)
        .drop("zone")
    )


def compute_weekly_profile(
    status_log: DataFrame, stations: DataFrame, systems: DataFrame
) -> DataFrame:
    """Compute each system's mean utilization by local weekday and hour."""
    readings = with_local_time(
        status_with_utilization(status_log, stations, "system_id", "fetched_at"),
        systems,
    )
    time_bucket_cols = [
        clock.weekday("local_time").alias("weekday"),
        clock.hour_of_day("local_time").alias("hour"),
    ]
    return readings.groupBy("system_id", *time_bucket_cols).agg(
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("rate").alias("avg_utilization"),
    )


def compute_hourly_timeline(status_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each system's hourly pooled utilization from the latest reading per station and hour."""
    order_by = ["fetched_at", *ARRIVAL_ORDER]
    hour_start = clock.floor_to("fetched_at", clock.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    readings = valid_status(status_log).select(
        "system_id", hour_start, "station_id", *COUNT_COLUMNS, *order_by
    )
    latest_readings = last_per_key(
        readings, ["system_id", "hour_start", "station_id"], order_by
    ).drop(*order_by)
    return (
        latest_readings.join(station_lookup(stations, "capacity"), "station_id")
        .groupBy("system_id", "hour_start")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(F.col("num_bikes_available") == 0).alias("empty_stations"),
            F.count_if(F.col("num_docks_available") == 0).alias("full_stations"),
            *measures.pooled_utilization(),
        )
    )


def top_stations(
    status_log: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank each system's ``top_n`` most and least utilized stations, breaking ties by ascending station id."""
    totals = (
        deduplicate_station_rows(valid_status(status_log), "num_docks_available")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.col("num_docks_available").cast("double")).alias("free"),
        )
    )
    total_docks = F.col("readings").cast("double") * F.col("capacity")
    # Use a single division of two whole numbers so that mathematically equal means yield the same double.
    avg_utilization = F.try_divide(total_docks - F.col("free"), total_docks)
    candidates = (
        totals.join(
            station_lookup(stations, "system_id", "name", "capacity"), "station_id"
        )
        .where(F.col("capacity") != 0)
        .select(
            "*",
            avg_utilization.alias("avg_utilization"),
            F.explode(F.lit(["highest", "lowest"])).alias("side"),
        )
    )
    sort_key = F.col("avg_utilization") * F.when(
        F.col("side") == "highest", -1
    ).otherwise(1)
    ranked = top_per_key(
        candidates, ["system_id", "side"], [sort_key, "station_id"], top_n
    )
    return ranked.select(
        "system_id",
        "side",
        "place",
        "station_id",
        "name",
        "readings",
        "avg_utilization",
    )


def compute_heat_map(status_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute pooled utilization per 0.01-degree grid cell and UTC hour of day."""
    hour = clock.hour_of_day("fetched_at").alias("hour")
    station_totals = (
        deduplicate_station_rows(valid_status(status_log), "num_docks_available", hour)
        .groupBy("station_id", "hour")
        .agg(
            F.count("*").alias("polled"),
            F.sum(F.col("num_docks_available").cast("double")).alias("free"),
        )
    )
    cell_cols = [
        F.floor(F.col(axis) * _CELLS_PER_DEGREE).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    total_docks = F.sum(F.col("polled").cast("double") * F.col("capacity"))
    return (
        station_totals.join(
            station_lookup(stations, "lat", "lon", "capacity"), "station_id"
        )
        .groupBy(*cell_cols, "hour")
        .agg(
            F.count("*").alias("stations"),
            F.sum("polled").alias("readings"),
            F.try_divide(total_docks - F.sum("free"), total_docks).alias(
                "utilization_rate"
            ),
        )
    )


def with_capacity_as_of(
    status_log: DataFrame, station_log: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each valid reading's utilization from the capacity as of its fetch time, or else the stored capacity."""
    polled_capacity = station_log.where(
        F.col("station_id").isNotNull() & (F.col("capacity") >= 0)
    ).select(
        "station_id",
        "capacity",
        F.lit("log").alias("source"),
        "fetched_at",
        *ARRIVAL_ORDER,
    )
    stored_capacity = station_lookup(stations, "capacity").select(
        "station_id",
        "capacity",
        F.lit("stored").alias("source"),
        F.lit(float("-inf")).alias("fetched_at"),
    )
    joined = as_of_join(
        valid_status(status_log).select(
            *ARRIVAL_ORDER, "station_id", "num_docks_available", "fetched_at"
        ),
        union_evolving(polled_capacity, stored_capacity),
        keys=["station_id"],
        row_order=["fetched_at", *ARRIVAL_ORDER],
        version_order=["fetched_at", "batch_id", descending_key("pos")],
        name="listed",
    )
    return joined.withColumn("capacity", F.col("listed.capacity")).select(
        *ARRIVAL_ORDER,
        "station_id",
        "capacity",
        F.coalesce("listed.source", F.lit("none")).alias("source"),
        measures.utilization_rate().alias("utilization_rate"),
    )


def compute_daily_totals(status_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute partial aggregates per station and UTC day that :func:`merge_daily_totals` can merge across loads."""
    readings = status_with_utilization(
        status_log, stations, clock.utc_day("fetched_at").alias("day")
    )
    return readings.groupBy("station_id", "day").agg(
        F.count("*").alias("readings"),
        F.sum("rate").alias("sum_of_rates"),
        F.min("rate").alias("min_utilization"),
        F.max("rate").alias("max_utilization"),
    )


def merge_daily_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge the daily totals of two disjoint sets of readings."""
    return (
        existing_totals.unionByName(new_totals)
        .groupBy("station_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "sum_of_rates")),
            F.min("min_utilization").alias("min_utilization"),
            F.max("max_utilization").alias("max_utilization"),
        )
    )


def compute_daily_utilization(totals: DataFrame) -> DataFrame:
    """Return unweighted mean, min and max utilization per station and day, even if capacity changed between loads."""
    avg_utilization = (F.col("sum_of_rates") / F.col("readings")).alias(
        "avg_utilization"
    )
    return totals.select(
        "station_id",
        "day",
        "readings",
        avg_utilization,
        "min_utilization",
        "max_utilization",
    )
