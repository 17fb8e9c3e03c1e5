"""Utilization and weather reports built from the station, status and weather tables.

The joins are between plain tables, so broadcasting and skew handling are left to Spark.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import measures
from dockside.functions.clock import hour_of_day, to_local_seconds
from dockside.functions.json_values import encode_json
from dockside.functions.rules import METRICS
from dockside.operators.keyed import SortOrder
from dockside.sources.tables import LOCATION_COLUMNS, STATION_COLUMNS, STATUS_COLUMNS


def join_status(stations: DataFrame, status: DataFrame) -> DataFrame:
    """Inner join stations to their status on ``station_id`` and add ``utilization_rate``.

    Duplicate ids fan out and unmatched rows are dropped. If both tables have ``system_id``, it is also a join key.
    """
    system_keys = _system_join_keys(stations, status)
    joined_df = stations.join(
        status.select(*system_keys, *STATUS_COLUMNS), [*system_keys, "station_id"]
    )
    rate = measures.utilization_rate().alias("utilization_rate")
    return joined_df.select("system_id", *STATION_COLUMNS, *STATUS_COLUMNS[1:], rate)


def join_weather(
    station_status: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join station status rows to weather readings on exact coordinates, regardless of reading time."""
    join_keys = [*_system_join_keys(station_status, weather), *LOCATION_COLUMNS]
    joined_df = station_status.join(
        weather.select(*join_keys, *METRICS, "timestamp"), join_keys, how
    )
    return joined_df.select(*station_status.columns, *METRICS, "timestamp")


def build_observations(
    stations: DataFrame, status: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return every combination of a station, its status and the weather at its location."""
    return join_weather(join_status(stations, status), weather)


def compute_station_utilization(station_status: DataFrame) -> DataFrame:
    """Return the utilization rate of each station."""
    return station_status.select("station_id", "name", "utilization_rate")


def city_utilization(station_status: DataFrame) -> DataFrame:
    """Return a single row with docks in use, capacity and their ratio across all stations."""
    return station_status.agg(*measures.pooled_utilization())


def by_temperature(observations: DataFrame) -> DataFrame:
    """Return the mean utilization per temperature band, sorted by band label."""
    band = measures.temperature_band(F.col("temperature")).alias("temp_range")
    return _build_band_report(observations, band, ["temp_range"])


def by_precipitation(observations: DataFrame) -> DataFrame:
    """Return the mean utilization per precipitation band, highest first."""
    band = measures.precipitation_band(F.col("precipitation")).alias("precip_range")
    # Round so that means differing only by floating-point summation order sort as ties.
    rounded_mean = F.round("avg_utilization", 12)
    return _build_band_report(
        observations, band, [rounded_mean.isNull(), -rounded_mean, "precip_range"]
    )


def compute_correlations(observations: DataFrame) -> DataFrame:
    """Return a single row with the correlation between utilization and each weather metric."""
    return observations.agg(*measures.metric_correlations(F.col("utilization_rate")))


def attach_correlations(
    observations: DataFrame, correlations: DataFrame | None = None
) -> DataFrame:
    """Add the four :func:`compute_correlations` columns to every row. Pass ``correlations`` if already computed."""
    correlation_struct = (
        (compute_correlations(observations) if correlations is None else correlations)
        .select(F.struct("*"))
        .scalar()
    )
    return observations.withColumn("overall", correlation_struct).select(
        *observations.columns, "overall.*"
    )


def utilization_by_hour(
    observations: DataFrame, group_cols: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Average utilization and weather by the reading's hour of day in time zone ``zone``, across all dates."""
    hour = hour_of_day(to_local_seconds("timestamp", F.lit(zone))).alias("hour")
    return observations.groupBy(*group_cols, hour).agg(
        F.avg("utilization_rate").alias("avg_utilization"),
        *(F.avg(metric).alias(f"avg_{metric}") for metric in METRICS),
        F.count("*").alias("count"),
    )


def compare_systems(
    stations: DataFrame, status: DataFrame, weather: DataFrame, systems: DataFrame
) -> DataFrame:
    """Compute city utilization and weather correlations for every system in a single aggregation."""
    joined_df = join_weather(join_status(stations, status), weather, how="left")
    system_stats_df = joined_df.groupBy("system_id").agg(
        F.count("*").alias("pairs"),
        *measures.pooled_utilization(),
        F.count("timestamp").alias("observations"),
        *measures.metric_correlations(F.col("utilization_rate")),
    )
    return systems.select("system_id", "system_name").join(
        system_stats_df, "system_id", "right"
    )


def build_previews(tables: Mapping[str, DataFrame], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of each named table as (``table_name``, ``row_no``, JSON ``record``).

    Tables are ordered by ``row_no`` if they have it, and by all columns otherwise. Each task keeps
    only its local top rows, which avoids a global sort.
    """

    def build_preview(name: str, df: DataFrame) -> DataFrame:
        order_by = ["row_no"] if "row_no" in df.columns else df.columns
        record = encode_json(*df.columns).alias("record")
        return _top_n_with_row_number(df, order_by, limit).select(
            F.lit(name).alias("table_name"), "row_no", record
        )

    return reduce(
        DataFrame.union, (build_preview(name, df) for name, df in tables.items())
    )


def _system_join_keys(left: DataFrame, right: DataFrame) -> list[str]:
    return (
        ["system_id"]
        if "system_id" in left.columns and "system_id" in right.columns
        else []
    )


def _build_band_report(
    observations: DataFrame, band: Column, order_by: SortOrder
) -> DataFrame:
    bands_df = observations.groupBy(band).agg(
        F.avg("utilization_rate").alias("avg_utilization"), F.count("*").alias("count")
    )
    return _top_n_with_row_number(bands_df, order_by, measures.BANDS_PER_METRIC)


def _top_n_with_row_number(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by ``order_by``, with a 1-based ``row_no``."""
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.withColumn(
        "row_no", (F.monotonically_increasing_id() + 1).cast("int")
    )
