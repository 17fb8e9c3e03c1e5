"""Data quality validation and audit jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.functions import rules
from dockside.operators import audits, quality
from dockside.operators.documents import (
    INFORMATION_FEED,
    STATUS,
    explode_station_records,
)
from dockside.operators.keyed import union_evolving
from dockside.sources.store import Store, overwrite
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    STATION_COLUMNS,
    read_table,
    read_tables,
)


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather call's raw coordinates as numbers, validating presence and format but not range."""
    return quality.validate_points(
        read_table(spark, data_dir, "weather_calls"), in_range=False
    )


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weather call's raw coordinates for presence, format and range, and report the first error."""
    return quality.validate_points(read_table(spark, data_dir, "weather_calls"))


def validate_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each raw station record, checking both JSON types and values."""
    records_df = explode_station_records(
        read_table(spark, data_dir, "feed_payloads"), INFORMATION_FEED
    )
    return records_df.select(
        *ARRIVAL_ORDER,
        "system_id",
        INFORMATION_FEED.error(F.col("raw"), F.col).alias("error"),
    )


def validate_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each raw status record, with and without requiring ``last_reported``."""
    return explode_station_records(
        read_table(spark, data_dir, "feed_payloads"), STATUS
    ).select(
        *ARRIVAL_ORDER,
        "system_id",
        STATUS.error(F.col("raw"), F.col).alias("error"),
        STATUS.error(F.col("raw"), F.col, optional=["last_reported"]).alias(
            "short_error"
        ),
    )


def validate_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save valid weather readings and quarantine invalid ones; return the validation result per reading."""
    readings_df = read_table(spark, data_dir, "weather_readings").distinct()
    saved_result = _write_validation_result(
        quality.quarantine_invalid_rows(readings_df, rules.reading_rules()),
        Store(spark, output_dir),
        "readings",
    )
    return quality.validate_readings(union_evolving(*saved_result))


def filter_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the weather readings that were at most an hour old, or future-dated, when received."""
    readings_df = read_table(spark, data_dir, "weather_readings")
    return readings_df.where(
        rules.is_fresh(F.col("timestamp"), F.col("received_at"))
    ).distinct()


def reject_invalid_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save or quarantine each status poll as a whole; return the validation result per poll."""
    status_rules = rules.status_rules()
    result = quality.quarantine_invalid_batches(
        read_table(spark, data_dir, "status_log"), status_rules
    )
    saved_result = _write_validation_result(
        quality.ValidationResult(*(df.distinct() for df in result)),
        Store(spark, output_dir),
        "status",
    )
    return quality.summarize_batch_errors(union_evolving(*saved_result), status_rules)


def quarantine_station_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save or quarantine station records individually, so that one invalid record does not reject the whole poll."""
    records_df = read_table(spark, data_dir, "station_info_log").distinct()
    saved_result = _write_validation_result(
        quality.quarantine_invalid_rows(records_df, rules.station_rules()),
        Store(spark, output_dir),
        "stations",
    )
    return saved_result.quarantine.select(
        *ARRIVAL_ORDER, "system_id", *STATION_COLUMNS, "error"
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations and readings that the reports' inner joins silently drop or duplicate."""
    return audits.audit_join_keys(
        *read_tables(
            spark, data_dir, "stations_info", "stations_status", "weather_data"
        )
    )


def capacity_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations whose bike and dock counts do not sum to their capacity."""
    return audits.capacity_mismatches(
        *read_tables(spark, data_dir, "status_log", "stations_info")
    )


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported time with the poll time to detect stale stations and clock skew."""
    return audits.station_freshness(read_table(spark, data_dir, "status_log"))


def dock_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid dock counts that are outliers for the station at that hour of day."""
    return audits.dock_count_anomalies(read_table(spark, data_dir, "status_log"))


def _write_validation_result(
    result: quality.ValidationResult, store: Store, name: str
) -> quality.ValidationResult:
    table_names = (f"clean_{name}", f"quarantined_{name}")
    store.commit(map(overwrite, table_names, result))
    return quality.ValidationResult(*map(store.read, table_names))
