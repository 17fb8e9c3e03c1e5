"""Geospatial jobs: nearest-station lookups, clustering, weather zones and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from dockside.operators import proximity, reports, station_history
from dockside.operators.cleaning import valid_status
from dockside.operators.keyed import first_per_key, last_per_key
from dockside.operators.spatial import zones
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    LOCATION_COLUMNS,
    STATUS_COLUMNS,
    read_table,
    read_tables,
)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stored station for every requested point."""
    return proximity.nearest_station(
        *read_tables(spark, data_dir, "weather_calls", "stations_info")
    )


def snap_to_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every valid weather reading to the coordinates of its nearest stored station."""
    return proximity.snap_to_station(
        *read_tables(spark, data_dir, "weather_calls", "stations_info")
    )


def logs_to_temperature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization by temperature directly from the logs, bypassing the stored status and weather tables."""
    status_log, calls, stations = read_tables(
        spark, data_dir, "status_log", "weather_calls", "stations_info"
    )
    status = first_per_key(
        valid_status(status_log).select(*STATUS_COLUMNS, *ARRIVAL_ORDER),
        ["station_id"],
        ARRIVAL_ORDER,
    )
    weather = last_per_key(
        proximity.snap_to_station(calls, stations), LOCATION_COLUMNS, ["call_id"]
    )
    return reports.by_temperature(
        reports.build_observations(stations, status, weather)
    ).drop("row_no")


def nearest_stations_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stations with an available bike within 1 km of each requested point."""
    tables = read_tables(
        spark, data_dir, "weather_calls", "stations_info", "stations_status"
    )
    return proximity.nearest_with_bikes(*tables)


def fill_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station the nearest stored weather reading, so that none is dropped from the weather reports."""
    return proximity.nearest_weather(
        *read_tables(spark, data_dir, "stations_info", "weather_data")
    )


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into connected components, linking those at most 500 metres apart."""
    return proximity.station_clusters(read_table(spark, data_dir, "stations_info"))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the identity of each physical station across id changes and relocations."""
    return station_history.find_identity_groups(
        *read_tables(spark, data_dir, "stations_info", "station_info_log")
    )


def weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each system into compact zones of about ten stations that one weather request can serve."""
    return zones.assign_weather_zones(read_table(spark, data_dir, "stations_info"))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike moves from stations with a surplus to the nearest stations with a deficit."""
    return proximity.rebalancing_moves(
        *read_tables(spark, data_dir, "stations_info", "stations_status")
    )
