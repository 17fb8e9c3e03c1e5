"""Batch analytics jobs over the full status and weather history."""

from pyspark.sql import DataFrame, SparkSession

from dockside.operators import status_history, traffic, utilization, weather_history
from dockside.sources.tables import read_table, read_tables

_STATUS_WEATHER_TABLES = ("status_log", "stations_info", "weather_readings")


def throttle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the status history to at most one reading per station every 300 seconds."""
    return status_history.throttle_status(read_table(spark, data_dir, "status_log"))


def resample_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregularly polled status readings to an hourly time series per station."""
    return status_history.resample(read_table(spark, data_dir, "status_log"))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a station had no bikes or no free docks."""
    return status_history.outage_episodes(read_table(spark, data_dir, "status_log"))


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station was empty or full per day."""
    return status_history.compute_availability(
        read_table(spark, data_dir, "status_log")
    )


def bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of bikes taken and returned per station and day."""
    return status_history.bike_flows(read_table(spark, data_dir, "status_log"))


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct counts of stations and reports."""
    return traffic.estimate_distinct_reports(read_table(spark, data_dir, "status_log"))


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate utilization quantiles per system."""
    return traffic.estimate_utilization_quantiles(
        *read_tables(spark, data_dir, "status_log", "stations_info")
    )


def local_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each system's utilization by weekday and hour in its local time zone."""
    return utilization.compute_weekly_profile(
        *read_tables(spark, data_dir, "status_log", "stations_info", "bike_systems")
    )


def system_utilization_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly utilization per system, counting each station once regardless of its reporting frequency."""
    return utilization.compute_hourly_timeline(
        *read_tables(spark, data_dir, "status_log", "stations_info")
    )


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each system's five most and five least utilized stations."""
    return utilization.top_stations(
        *read_tables(spark, data_dir, "status_log", "stations_info")
    )


def utilization_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization by grid cell and hour of day to show where bikes accumulate."""
    return utilization.compute_heat_map(
        *read_tables(spark, data_dir, "status_log", "stations_info")
    )


def utilization_with_capacity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's utilization using the station capacity as of the reading time."""
    tables = read_tables(
        spark, data_dir, "status_log", "station_info_log", "stations_info"
    )
    return utilization.with_capacity_as_of(*tables)


def status_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each status reading to the latest weather at its station within the preceding hour."""
    return weather_history.join_status_with_weather(
        *read_tables(spark, data_dir, *_STATUS_WEATHER_TABLES)
    ).drop("system_id")


def weather_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status history by temperature and precipitation band per system, with subtotals."""
    return weather_history.build_band_cube(
        weather_history.join_status_with_weather(
            *read_tables(spark, data_dir, *_STATUS_WEATHER_TABLES)
        )
    )


def station_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's history with the four weather metrics to find weather-sensitive stations."""
    history_df = weather_history.join_status_with_weather(
        *read_tables(spark, data_dir, *_STATUS_WEATHER_TABLES)
    )
    return weather_history.compute_station_correlations(history_df)


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's utilization in rainy and dry hours at the same time of day."""
    return weather_history.compute_rain_effect(
        *read_tables(spark, data_dir, *_STATUS_WEATHER_TABLES)
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily weather per system, deduplicating cached readings."""
    return weather_history.summarize_daily_weather(
        read_table(spark, data_dir, "weather_readings")
    )
