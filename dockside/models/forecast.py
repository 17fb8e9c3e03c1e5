"""Forecast a station's hourly utilization from its daily seasonality.

The model has one row per station: its overall mean and an estimate for each hour of the day. Each estimate is
the historical mean for that hour, smoothed with the two adjacent hours and shrunk towards the overall mean, which
stabilizes hours with few or no observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions import clock
from dockside.operators.cleaning import status_with_utilization

# Smoothing weights, relative to one observation of the target hour.
_NEIGHBOUR_WEIGHT = 0.5
_BASELINE_WEIGHT = 0.3


def hourly_rates(status_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's mean utilization rate, ``actual``, for every clock hour in which it was polled."""
    hour_start = clock.floor_to("fetched_at", clock.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    readings_df = status_with_utilization(status_log, stations, hour_start)
    return readings_df.groupBy("station_id", "hour_start").agg(
        F.avg("rate").alias("actual")
    )


def fit(history: DataFrame) -> DataFrame:
    """Fit the model (``station_id``, ``baseline``, ``by_hour``) on the output of :func:`hourly_rates`."""
    hourly_stats_df = history.groupBy(
        "station_id", clock.hour_of_day("hour_start").alias("hour")
    ).agg(
        F.struct(F.sum("actual").alias("total"), F.count("*").alias("hours")).alias(
            "seen"
        )
    )
    station_stats_df = hourly_stats_df.groupBy("station_id").agg(
        (F.sum("seen.total") / F.sum("seen.hours")).alias("baseline"),
        F.map_from_entries(F.collect_list(F.struct("hour", "seen"))).alias("day"),
    )

    def smooth(hour, field: str):
        previous, current, following = (
            F.coalesce(F.col("day")[(hour + shift) % 24][field], F.lit(0))
            for shift in (23, 0, 1)
        )
        return current + _NEIGHBOUR_WEIGHT * (previous + following)

    def estimate_rate(hour):
        prior = _BASELINE_WEIGHT * F.col("baseline")
        return (smooth(hour, "total") + prior) / (
            smooth(hour, "hours") + _BASELINE_WEIGHT
        )

    by_hour = F.transform(F.sequence(F.lit(0), F.lit(23)), estimate_rate)
    return station_stats_df.select("station_id", "baseline", by_hour.alias("by_hour"))


def predict(station_hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``forecast`` to (``station_id``, ``hour_start``) rows, dropping stations not in the model."""
    forecast = F.col("by_hour")[clock.hour_of_day("hour_start")]
    return station_hours.join(model, "station_id").select(
        *station_hours.columns, "baseline", forecast.alias("forecast")
    )
