"""Utilization and weather reports built from the stored station, status and weather tables."""

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockside.operators import reports
from dockside.session import materialize, run_concurrently
from dockside.sources.store import Store, overwrite
from dockside.sources.tables import read_tables

HOURLY_CSV = "hourly_weather_profile_csv"

_INPUT_TABLES = ("stations_info", "stations_status", "weather_data")


def weather_utilization_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports and a 20-row preview of each input and report; return the final observations.

    Each join and report is computed once, and all reports share one commit. The hourly report is also exported as CSV.
    """
    stations_df, status_df, weather_df = input_dfs = read_tables(
        spark, data_dir, *_INPUT_TABLES
    )
    station_status_df = materialize(reports.join_status(stations_df, status_df))
    observations_df = materialize(
        reports.join_weather(station_status_df, weather_df).drop("system_id")
    )
    correlations_df = materialize(reports.compute_correlations(observations_df))
    report_dfs = {
        "station_utilization": reports.compute_station_utilization(station_status_df),
        "city_utilization": reports.city_utilization(station_status_df),
        "utilization_by_temperature": reports.by_temperature(observations_df),
        "utilization_by_precipitation": reports.by_precipitation(observations_df),
        "weather_correlations": correlations_df,
        "hourly_weather_profile": reports.utilization_by_hour(observations_df),
        "observations": reports.attach_correlations(observations_df, correlations_df),
    }
    store = Store(spark, output_dir)
    store.commit(map(overwrite, report_dfs, report_dfs.values()))
    preview_sources = (
        dict(zip(_INPUT_TABLES, input_dfs))
        | {"station_pairs": station_status_df}
        | {name: store.read(name) for name in report_dfs}
    )
    write_tasks = (
        partial(
            store.export,
            HOURLY_CSV,
            preview_sources["hourly_weather_profile"].orderBy("hour"),
            "csv",
        ),
        partial(store.save, "previews", reports.build_previews(preview_sources)),
    )
    run_concurrently(spark, operator.call, write_tasks)
    return store.read("observations")


def join_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored stations to their status and compute the utilization rate."""
    return reports.join_status(
        *read_tables(spark, data_dir, "stations_info", "stations_status")
    )


def join_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build observations by joining stations to their status and the stored weather at their location."""
    return reports.build_observations(*read_tables(spark, data_dir, *_INPUT_TABLES))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's utilization rate."""
    return reports.compute_station_utilization(join_station_status(spark, data_dir))


def city_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall utilization as a ratio of sums over all stations."""
    return reports.city_utilization(join_station_status(spark, data_dir))


def utilization_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean utilization per temperature band."""
    return reports.by_temperature(join_station_weather(spark, data_dir))


def utilization_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean utilization per precipitation band, highest first."""
    return reports.by_precipitation(join_station_weather(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate utilization with temperature, precipitation, wind and cloud cover."""
    return reports.compute_correlations(join_station_weather(spark, data_dir))


def attach_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with the four overall correlations added, without writing any report."""
    return reports.attach_correlations(join_station_weather(spark, data_dir))


def hourly_weather_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Overwrite the CSV report of mean utilization and weather per hour of day."""
    report_df = reports.utilization_by_hour(
        join_station_weather(spark, data_dir), zone=zone
    ).orderBy("hour")
    return Store(spark, output_dir).export(HOURLY_CSV, report_df, "csv")


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each stored table as JSON."""
    return reports.build_previews(
        dict(zip(_INPUT_TABLES, read_tables(spark, data_dir, *_INPUT_TABLES)))
    )


def system_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city utilization and weather correlations per system."""
    return reports.compare_systems(
        *read_tables(spark, data_dir, *_INPUT_TABLES, "bike_systems")
    )
