"""Utilization metrics, weather bands and aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockside.functions.rules import METRICS

# Band labels displayed in the reports.
COLD = "Cold (< 10°C)"
MILD = "Mild (10-20°C)"
WARM = "Warm (20-30°C)"
HOT = "Hot (> 30°C)"
DRY = "No Rain"
LIGHT = "Light Rain (0-2.5mm)"
MODERATE = "Moderate Rain (2.5-7.6mm)"
HEAVY = "Heavy Rain (>7.6mm)"
BANDS_PER_METRIC = 4


def docks_in_use() -> Column:
    """Return capacity minus available docks. Negative if a station reports more available docks than its capacity."""
    return F.col("capacity") - F.col("num_docks_available")


def utilization_rate() -> Column:
    """Return the fraction of a station's docks in use. The rate is not clamped, and is null when capacity is 0."""
    return F.try_divide(docks_in_use(), F.col("capacity"))


def station_state() -> Column:
    """Classify a station as ``closed`` (no bikes or docks), ``empty`` (no bikes), ``full`` (no docks) or ``ok``."""
    no_bikes = F.col("num_bikes_available") == 0
    no_docks = F.col("num_docks_available") == 0
    return (
        F.when(no_bikes & no_docks, "closed")
        .when(no_bikes, "empty")
        .when(no_docks, "full")
        .otherwise("ok")
    )


def temperature_band(celsius: Column) -> Column:
    """Bucket a temperature into a band. Null values fall through to ``HOT``."""
    return (
        F.when(celsius < 10, COLD)
        .when(celsius <= 20, MILD)
        .when(celsius <= 30, WARM)
        .otherwise(HOT)
    )


def precipitation_band(millimetres: Column) -> Column:
    """Bucket a precipitation amount into a band. Null and negative values fall through to ``HEAVY``."""
    amount = F.when(millimetres >= 0, millimetres)
    return (
        F.when(amount == 0, DRY)
        .when(amount <= 2.5, LIGHT)
        .when(amount <= 7.6, MODERATE)
        .otherwise(HEAVY)
    )


def pooled_utilization() -> list[Column]:
    """Return aggregate expressions for utilization across stations, as a ratio of sums (weighted by capacity)."""
    total_used = F.sum(docks_in_use())
    total_capacity = F.sum("capacity")
    return [
        total_used.alias("total_bikes_used"),
        total_capacity.alias("total_capacity"),
        F.try_divide(total_used, total_capacity).alias("city_utilization_rate"),
    ]


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either column is constant.

    On a constant column, Spark's ``corr`` raises in ANSI mode, or returns noise when merging partial aggregates
    leaves a tiny nonzero variance. Constant columns are therefore detected by comparing min and max.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def metric_correlations(rate: Column) -> list[Column]:
    """Return a ``<metric>_correlation`` aggregate expression for each weather metric against ``rate``."""
    return [
        pearson(F.col(metric), rate).alias(f"{metric}_correlation")
        for metric in METRICS
    ]
