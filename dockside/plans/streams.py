"""Backfill jobs that replay stored logs through a stream in several batches and return the resulting table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.functions.rules import METRICS
from dockside.loads.feeds import TABLE_OF_FEED
from dockside.operators.keyed import union_evolving
from dockside.operators.messages import build_station_messages, with_message_fields
from dockside.session import resolve_output_folder
from dockside.sources.broker import FolderBroker
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    STATION_COLUMNS,
    STATUS_COLUMNS,
    read_table,
)
from dockside.streaming import events, tables, windows
from dockside.streaming.runner import backfill


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of feed payloads into the three stored tables and return the union of their rows."""
    store = backfill(
        spark, data_dir, ["feed_payloads"], output_dir, tables.start_ingest
    )
    tagged_dfs = [
        store.read(table_name).withColumn("table_name", F.lit(table_name))
        for table_name in TABLE_OF_FEED.values()
    ]
    columns = [
        "table_name",
        *ARRIVAL_ORDER,
        "system_id",
        *STATION_COLUMNS,
        *STATUS_COLUMNS[1:],
        *METRICS,
        "timestamp",
    ]
    return reduce(union_evolving, tagged_dfs).fillna(0, ["pos"]).select(*columns)


def stream_current_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the status topic into a table of each station's current status."""
    store = backfill(
        spark, data_dir, ["topic_messages"], output_dir, tables.start_current_status
    )
    return store.read(tables.CURRENT_STATUS_TABLE)


def stream_topics_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume both station topics and update station and city utilization as capacities and counts change."""
    store = backfill(
        spark, data_dir, ["topic_messages"], output_dir, tables.start_live_reports
    )
    city_rate = (
        store.read(tables.CITY_UTILIZATION_TABLE)
        .select("city_utilization_rate")
        .scalar()
        .alias("city_utilization_rate")
    )
    matched_df = store.read(tables.STATION_UTILIZATION_TABLE).dropna(
        subset=["listing", "status"]
    )
    return matched_df.select(
        "station_id",
        "name",
        "capacity",
        "num_docks_available",
        "utilization_rate",
        city_rate,
    )


def stream_publish_station_information(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a stream of station records to a folder, then read back and return the deduplicated messages."""
    output_dir = resolve_output_folder(spark, output_dir)
    broker = FolderBroker(f"{output_dir}/streamed_topics")
    backfill(
        spark,
        data_dir,
        ["station_info_log"],
        output_dir,
        partial(tables.start_station_publisher, broker=broker),
    )
    published_df = broker.read_like(
        build_station_messages(read_table(spark, data_dir, "station_info_log"))
    )
    return with_message_fields(published_df.distinct(), *STATION_COLUMNS)


def stream_throttle_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rate-limit weather calls to one per location every 300 seconds."""
    return backfill(
        spark, data_dir, ["weather_calls"], output_dir, events.start_throttle
    ).read(events.ACCEPTED_CALLS_TABLE)


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate station reports that are repeated by polling and caching."""
    store = backfill(
        spark, data_dir, ["status_log"], output_dir, events.start_report_dedup
    )
    return store.read(events.REPORTS_TABLE).drop("day")


def stream_station_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a station becomes empty or full, closes or recovers."""
    return backfill(
        spark, data_dir, ["status_log"], output_dir, events.start_alerts
    ).read(events.ALERTS_TABLE)


def stream_system_utilization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each system's utilization over hourly event-time windows, including late-arriving reports."""
    start_query = partial(
        windows.start_system_utilization,
        stations=read_table(spark, data_dir, "stations_info"),
    )
    return (
        backfill(spark, data_dir, ["status_log"], output_dir, start_query)
        .read(windows.UTILIZATION_WINDOWS_TABLE)
        .drop("day")
    )


def stream_weather_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each system's weather over three-hour sliding windows."""
    store = backfill(
        spark, data_dir, ["weather_readings"], output_dir, windows.start_weather_windows
    )
    return store.read(windows.WEATHER_WINDOWS_TABLE).drop("day")


def stream_status_weather_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the status and weather streams at the same station within a reading's 300-second TTL."""
    start_query = partial(
        windows.start_status_weather_join,
        stations=read_table(spark, data_dir, "stations_info"),
    )
    return backfill(
        spark, data_dir, ["status_log", "weather_readings"], output_dir, start_query
    ).read(windows.STATUS_WEATHER_PAIRS_TABLE)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's reports to expose gaps in reporting."""
    store = backfill(
        spark, data_dir, ["status_log"], output_dir, windows.start_reporting_sessions
    )
    return store.read(windows.SESSIONS_TABLE).drop("day")
