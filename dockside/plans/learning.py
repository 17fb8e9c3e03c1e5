"""Jobs that train, persist and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.functions.clock import SECONDS_PER_HOUR
from dockside.models import empty_risk, forecast, regression, usage_types
from dockside.operators.weather_history import (
    filter_complete_observations,
    join_status_with_weather,
)
from dockside.session import materialize
from dockside.sources.store import Store, overwrite
from dockside.sources.tables import read_table, read_tables

# 2024-04-02 00:00 UTC. Models are trained on the hours before the cutoff and applied from the cutoff onward.
DEFAULT_CUTOFF = 1712016000


def weather_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a per-system regression of utilization on the four weather metrics."""
    history_df = join_status_with_weather(
        *read_tables(spark, data_dir, "status_log", "stations_info", "weather_readings")
    )
    return Store(spark, output_dir).save(
        "weather_models", regression.fit(filter_complete_observations(history_df))
    )


def forecast_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit and save a daily profile model per station; return hourly forecasts and actuals from ``cutoff`` onward."""
    status_df, stations_df = read_tables(spark, data_dir, "status_log", "stations_info")
    is_training = F.col("fetched_at") < cutoff - cutoff % SECONDS_PER_HOUR
    fitted_model = forecast.fit(
        forecast.hourly_rates(status_df.where(is_training), stations_df)
    )
    saved_model = Store(spark, output_dir).save("forecast_model", fitted_model)
    return forecast.predict(
        forecast.hourly_rates(status_df.where(~is_training), stations_df), saved_model
    )


def predict_empty_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit and save the empty-station risk model; return hourly scores and labels from ``cutoff`` onward."""
    station_hours_df = empty_risk.build_station_hours(
        read_table(spark, data_dir, "status_log")
    )
    labeled_df = materialize(station_hours_df.where(F.col("label").isNotNull()))
    fitted_model = empty_risk.fit(
        labeled_df.where(F.col("hour_start") + SECONDS_PER_HOUR < cutoff)
    )
    store = Store(spark, output_dir)
    table_names = [
        f"empty_risk_{field_name}" for field_name in empty_risk.EmptyRiskModel._fields
    ]
    store.commit(map(overwrite, table_names, fitted_model))
    scored_df = empty_risk.score(
        labeled_df.where(F.col("hour_start") >= cutoff),
        empty_risk.EmptyRiskModel(*map(store.read, table_names)),
    )
    return scored_df.select("station_id", "hour_start", "label", "risk")


def station_usage_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster stations into four usage types by their local-time daily profile and save the centroids."""
    profiles_df = usage_types.build_daily_profiles(
        *read_tables(spark, data_dir, "status_log", "stations_info", "bike_systems")
    )
    assignments_df, centroids_df = usage_types.fit(profiles_df)
    Store(spark, output_dir).save("usage_type_centres", centroids_df)
    return assignments_df
