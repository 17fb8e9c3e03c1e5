"""Point-in-time joins and aggregations of status history and weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions import clock, measures
from dockside.functions.rules import FRESHNESS_TOLERANCE_SECONDS, METRICS
from dockside.operators.cleaning import (
    status_with_utilization,
    station_lookup,
    filter_valid_readings,
    valid_status,
)
from dockside.operators.keyed import last_per_key, union_evolving
from dockside.operators.skew import lookup
from dockside.operators.timeline import as_of_join
from dockside.session import materialize
from dockside.sources.tables import ARRIVAL_ORDER, LOCATION_COLUMNS


def join_status_with_weather(
    status_log: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    max_age: float = FRESHNESS_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return each valid status reading of a stored station with its utilization and the weather as of its fetch time.

    Weather columns are null if the weather is older than ``max_age``. Capacity is joined onto the weather side, which
    also gets a sentinel row per station at time ``-inf``, so the large status log is shuffled only once.
    """
    station_dim = station_lookup(stations, *LOCATION_COLUMNS, "capacity").drop("row_id")
    valid_weather = filter_valid_readings(readings).select(
        *LOCATION_COLUMNS, "timestamp", "reading_id", *METRICS
    )
    versions = union_evolving(
        lookup(valid_weather, station_dim, LOCATION_COLUMNS),
        station_dim.withColumn("timestamp", F.lit(float("-inf"))),
    )
    joined = as_of_join(
        valid_status(status_log).select(
            *ARRIVAL_ORDER,
            "system_id",
            "station_id",
            "num_docks_available",
            "fetched_at",
        ),
        materialize(versions.drop(*LOCATION_COLUMNS)),
        keys=["station_id"],
        row_order=["fetched_at", *ARRIVAL_ORDER],
        version_order=["timestamp", "reading_id"],
        name="known",
    )
    is_fresh = F.col("fetched_at") - F.col("known.timestamp") <= max_age
    return (
        joined.where(F.col("known").isNotNull())
        .withColumn("capacity", F.col("known.capacity"))
        .select(
            *ARRIVAL_ORDER,
            "system_id",
            "station_id",
            measures.utilization_rate().alias("utilization_rate"),
            *(
                F.when(is_fresh, F.col("known")[name]).alias(name)
                for name in ("reading_id", *METRICS)
            ),
        )
    )


def filter_complete_observations(history: DataFrame) -> DataFrame:
    """Keep the rows of :func:`join_status_with_weather` that have both a utilization rate and weather."""
    return history.where(
        F.col("reading_id").isNotNull() & F.col("utilization_rate").isNotNull()
    )


def build_band_cube(history: DataFrame) -> DataFrame:
    """Compute each system's mean utilization by temperature and precipitation band, with ``All`` subtotals."""
    bands = {
        "temp_range": measures.temperature_band(F.col("temperature")),
        "precip_range": measures.precipitation_band(F.col("precipitation")),
    }
    # Pre-aggregate so that the grouping sets expand at most 16 rows per system instead of copying every row four times.
    band_totals = (
        history.where(F.col("reading_id").isNotNull())
        .withColumns(bands)
        .groupBy("system_id", *bands)
        .agg(
            F.sum("utilization_rate").alias("total"),
            F.count("utilization_rate").alias("rates"),
            F.count("*").alias("rows"),
        )
    )
    grouping_sets = [
        ["system_id", *band_cols]
        for band_cols in (bands, ["temp_range"], ["precip_range"], [])
    ]
    return (
        band_totals.groupingSets(grouping_sets, "system_id", *bands)
        .agg(
            F.try_divide(F.sum("total"), F.sum("rates")).alias("avg_utilization"),
            F.sum("rows").alias("count"),
        )
        .fillna("All", list(bands))
    )


def compute_station_correlations(history: DataFrame) -> DataFrame:
    """Compute the correlation between utilization and each weather metric per station."""
    return (
        filter_complete_observations(history)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("observations"),
            *measures.metric_correlations(F.col("utilization_rate")),
        )
    )


def compute_rain_effect(
    status_log: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each system's mean utilization in wet hours with a dry baseline matched by hour of day."""
    join_keys = ["system_id", "hour_start"]
    hourly_utilization = (
        status_with_utilization(
            status_log,
            stations,
            "system_id",
            clock.floor_to("fetched_at", clock.SECONDS_PER_HOUR).alias("hour_start"),
        )
        .groupBy(*join_keys)
        .agg(F.avg("rate").alias("rate"))
    )
    hourly_rain = (
        filter_valid_readings(readings)
        .groupBy(
            "system_id",
            clock.floor_to("timestamp", clock.SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg((F.max("precipitation") > 0).alias("wet"))
    )
    hour_of_day_stats = (
        hourly_utilization.join(hourly_rain, join_keys)
        .groupBy("system_id", clock.hour_of_day("hour_start"))
        .agg(
            F.count_if("wet").alias("hours"),
            F.sum(F.when(F.col("wet"), F.col("rate"))).alias("wet_total"),
            F.avg(F.when(~F.col("wet"), F.col("rate"))).alias("baseline"),
        )
    )
    return (
        hour_of_day_stats.where((F.col("hours") > 0) & F.col("baseline").isNotNull())
        .groupBy("system_id")
        .agg(
            F.sum("hours").alias("wet_hours"),
            (F.sum("wet_total") / F.sum("hours")).alias("wet_utilization"),
            (F.sum(F.col("hours") * F.col("baseline")) / F.sum("hours")).alias(
                "dry_utilization"
            ),
        )
    )


def summarize_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate weather per system and UTC day, deduplicating cached readings that were resent under a new id."""
    valid_readings = filter_valid_readings(readings).drop("received_at")
    deduplicated = last_per_key(
        valid_readings, [*LOCATION_COLUMNS, "timestamp"], ["reading_id"]
    )
    return deduplicated.groupBy(
        "system_id", clock.utc_day("timestamp").alias("day")
    ).agg(
        F.count("*").alias("readings"),
        F.count_distinct(*LOCATION_COLUMNS).alias("locations"),
        F.count_if(F.col("precipitation") > 0).alias("wet_readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.max("precipitation").alias("max_precipitation"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.avg("clouds").alias("avg_clouds"),
    )
