"""Validating typed tables, row by row or poll by poll."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions import rules
from dockside.functions.text import any_number, parse_request_point
from dockside.operators.skew import lookup, measure


class ValidationResult(NamedTuple):
    """Every input row in exactly one part. Quarantined rows also carry an ``error``."""

    clean: DataFrame
    quarantine: DataFrame


def quarantine_invalid_rows(
    rows: DataFrame, checks: rules.ValidationRules
) -> ValidationResult:
    """Check each row alone."""
    checked = rows.withColumn("error", rules.first_error(checks))
    return ValidationResult(
        rows.where(rules.passes_rules(checks)),
        checked.where(F.col("error").isNotNull()),
    )


def summarize_batch_errors(rows: DataFrame, checks: rules.ValidationRules) -> DataFrame:
    """One row per ``batch_id``: how many of its rows are bad, and the first of them."""
    bad_pos = F.when(F.col("error").isNotNull(), F.col("pos"))
    # The rule's number stands in for its code, as fixed-width values keep the aggregation a hash aggregation.
    numbered = dict(enumerate(checks.values()))
    codes = F.array(*map(F.lit, checks))
    return (
        rows.withColumn("error", rules.first_error(numbered))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("records"),
            F.count("error").alias("bad_records"),
            (F.count("error") == 0).alias("accepted"),
            F.min(bad_pos).alias("first_error_pos"),
            F.get(codes, F.min_by("error", bad_pos)).alias("first_error"),
        )
    )


def quarantine_invalid_batches(
    rows: DataFrame, checks: rules.ValidationRules
) -> ValidationResult:
    """Check each poll as a whole: one bad row sends all its rows to the quarantine, with the poll's first error.

    Only the bad rows are aggregated, and only the rejected polls are joined back.
    """
    bad_rows = quarantine_invalid_rows(rows, checks).quarantine
    first = [F.min_by("error", "pos").alias("error"), F.min("pos").alias("error_pos")]
    rejected = measure(bad_rows.groupBy("batch_id").agg(*first))
    return ValidationResult(
        lookup(rows, rejected, ["batch_id"], "left_anti"),
        lookup(rows, rejected, ["batch_id"]),
    )


def validate_points(calls: DataFrame, in_range: bool = True) -> DataFrame:
    """Each call's typed point as ``lat`` and ``lon``, or its first ``error``.

    Without ``in_range`` only the format is checked, so ``nan`` and ``inf`` give NaN and infinity.
    """
    error = rules.first_error(
        rules.point_rules() if in_range else rules.point_format_rules()
    )
    checked = (
        calls.select("call_id", "req_lat", "req_lon")
        .distinct()
        .withColumn("error", error)
    )
    located = checked.withColumn(
        "point", F.when(F.col("error").isNull(), parse_request_point(any_number))
    )
    return located.select("call_id", "point.*", "error")


def validate_readings(readings: DataFrame) -> DataFrame:
    """Each reading's first ``error``, whether it was ``fresh`` regardless of its metrics, and its age."""
    return readings.select(
        "reading_id",
        rules.first_error(rules.reading_rules()).alias("error"),
        rules.is_fresh(F.col("timestamp"), F.col("received_at")).alias("fresh"),
        (F.col("received_at") - F.col("timestamp")).alias("age_s"),
    )
