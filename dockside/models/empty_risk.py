"""Predict the probability that a station runs out of bikes at some point in the next hour.

A logistic model with two terms: the log-odds of running empty given the current stock, pooled over all stations,
and a regularized correction per station and hour of day, which captures that some stations drain at rush
hour while others fill. Both are computed from counts, so training is one aggregation rather than an iterative fit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import clock
from dockside.operators.cleaning import valid_status
from dockside.session import materialize
from dockside.sources.tables import ARRIVAL_ORDER

# Bike counts at or above this cap are treated as a single stock level.
_STOCK_CAP = 12
_CORRECTION_PENALTY = 0.5


class EmptyRiskModel(NamedTuple):
    """``stock_odds`` has (``stock``, ``log_odds``); ``habits`` has (``station_id``, ``hour``, ``correction``)."""

    stock_odds: DataFrame
    habits: DataFrame


def build_station_hours(status_log: DataFrame) -> DataFrame:
    """Return one row per station and polled hour, with the end-of-hour ``stock`` and a ``label``.

    The label is whether the station ran empty in the next hour, or null if it was not polled in that hour.
    """
    bikes = F.col("num_bikes_available")
    hourly_df = (
        valid_status(status_log)
        .groupBy(
            "station_id",
            clock.floor_to("fetched_at", clock.SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.max_by(bikes, F.struct("fetched_at", *ARRIVAL_ORDER)).alias("bikes"),
            (F.min(bikes) == 0).alias("ran_empty"),
        )
    )
    # Skew is not a concern for this window: after aggregation, even the busiest station has one row per hour.
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    has_next_hour = (
        F.lead("hour_start").over(station_window)
        == F.col("hour_start") + clock.SECONDS_PER_HOUR
    )
    return hourly_df.select(
        "station_id",
        "hour_start",
        clock.hour_of_day("hour_start").alias("hour"),
        F.least("bikes", F.lit(_STOCK_CAP)).alias("stock"),
        F.when(has_next_hour, F.lead("ran_empty").over(station_window)).alias("label"),
    )


def fit(examples: DataFrame) -> EmptyRiskModel:
    """Fit the model on labelled rows from :func:`build_station_hours`."""
    counts_df = materialize(
        examples.groupBy("station_id", "hour", "stock").agg(
            F.count("*").alias("seen"), F.count_if("label").alias("emptied")
        )
    )
    # Smooth with one pseudo-observation per stock level to keep all log-odds finite. Its risk decreases with stock.
    prior_df = examples.sparkSession.range(_STOCK_CAP + 1).select(
        F.col("id").alias("stock"),
        F.lit(1).alias("seen"),
        (0.5 / (F.col("id") + 1)).alias("emptied"),
    )
    stock_odds_df = materialize(
        counts_df.select(*prior_df.columns)
        .union(prior_df)
        .groupBy("stock")
        .agg(
            F.log(F.sum("emptied") / F.sum(F.col("seen") - F.col("emptied"))).alias(
                "log_odds"
            )
        )
    )
    # One Newton step on the penalized likelihood: the residual divided by its variance plus the penalty.
    risk = _sigmoid(F.col("log_odds"))
    residual = F.sum(F.col("emptied") - F.col("seen") * risk)
    variance = F.sum(F.col("seen") * risk * (1 - risk))
    corrections_df = (
        _with_stock_odds(counts_df, stock_odds_df)
        .groupBy("station_id", "hour")
        .agg((residual / (variance + _CORRECTION_PENALTY)).alias("correction"))
    )
    return EmptyRiskModel(stock_odds_df, corrections_df)


def score(station_hours: DataFrame, model: EmptyRiskModel) -> DataFrame:
    """Add ``risk`` to rows from :func:`build_station_hours`, using no data fetched after each row's hour."""
    joined_df = _with_stock_odds(station_hours, model.stock_odds).join(
        model.habits, ["station_id", "hour"], "left"
    )
    risk = _sigmoid(F.col("log_odds") + F.coalesce("correction", F.lit(0)))
    return joined_df.select(*station_hours.columns, risk.alias("risk"))


def _with_stock_odds(df: DataFrame, stock_odds_df: DataFrame) -> DataFrame:
    # Safe to broadcast: there is one row per stock level from 0 to _STOCK_CAP.
    return df.join(F.broadcast(stock_odds_df), "stock")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
