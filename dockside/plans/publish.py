"""Jobs that publish records as JSON.

Messages are written to ``<output_dir>/topics`` unless a broker is provided. Rerunning a job resends its messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.functions.rules import METRICS
from dockside.operators import messages
from dockside.operators.skew import deduplicate_log
from dockside.session import resolve_output_folder
from dockside.sources.broker import Broker, FolderBroker
from dockside.sources.store import Store
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    STATION_COLUMNS,
    STATUS_COLUMNS,
    read_table,
)


def publish_station_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Resolve each discovery document to its two feeds and publish one message per station record."""
    batch = messages.build_station_feed_messages(
        read_table(spark, data_dir, "feed_payloads")
    )
    return _commit_and_publish(
        batch, Store(spark, output_dir), "unpublished_documents", broker
    )


def publish_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Serve each weather call from a cache with a 300-second TTL or its own payload, and publish every response."""
    batch = messages.build_weather_messages(
        read_table(spark, data_dir, "weather_calls")
    )
    published_df = _commit_and_publish(
        batch, Store(spark, output_dir), "unanswered_calls", broker
    )
    fields = [*METRICS, "timestamp"]
    return messages.with_message_fields(published_df, *fields).select(
        "call_id", "topic", "from_cache", *fields, "value"
    )


def publish_station_information(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish the station log, one message per record, to backfill the station topic for a new consumer."""
    log_df = read_table(spark, data_dir, "station_info_log").select(
        *ARRIVAL_ORDER, *STATION_COLUMNS
    )
    deduplicated_df = deduplicate_log(log_df, ARRIVAL_ORDER)
    return _send_messages(
        messages.build_station_messages(deduplicated_df),
        resolve_output_folder(spark, output_dir),
        broker,
    )


def publish_station_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish the status log, one message per record, to backfill the status topic for a new consumer."""
    log_df = read_table(spark, data_dir, "status_log").select(
        *ARRIVAL_ORDER, *STATUS_COLUMNS
    )
    deduplicated_df = deduplicate_log(log_df, ARRIVAL_ORDER)
    return _send_messages(
        messages.build_status_messages(deduplicated_df),
        resolve_output_folder(spark, output_dir),
        broker,
    )


def export_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each status poll as a JSON array of records, overwriting any previous export."""
    polls_df = messages.collect_status_polls(read_table(spark, data_dir, "status_log"))
    exported_df = Store(spark, output_dir).export("status_polls_json", polls_df, "json")
    body_json = F.to_json("body", {"ignoreNullFields": "false"})
    return exported_df.select(
        "batch_id",
        F.size("body").cast("long").alias("records"),
        body_json.alias("body"),
    )


def _commit_and_publish(
    batch: messages.MessageBatch,
    store: Store,
    dead_letter_table: str,
    broker: Broker | None,
) -> DataFrame:
    store.save(dead_letter_table, batch.unpublished)
    return _send_messages(batch.messages, store.path, broker)


def _send_messages(
    messages_df: DataFrame, output_dir: str, broker: Broker | None
) -> DataFrame:
    (broker or FolderBroker(f"{output_dir}/topics")).send(messages_df)
    return messages_df
