"""Jobs that fetch feed documents and parse them into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.functions.rules import METRICS
from dockside.operators import audits, documents, messages, traffic
from dockside.sources import http
from dockside.sources.store import Store
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    LOG_KEYS,
    STATION_COLUMNS,
    STATUS_COLUMNS,
    read_table,
)


def fetch_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: http.Transport = http.recorded_transport,
    connections: int | None = None,
) -> DataFrame:
    """Refetch every logged URL, store the response bodies and classify the failures.

    By default responses are replayed from the log; pass an ``HttpTransport`` to use the network.
    ``connections`` is the number of concurrent requests; the default is one task per 250 requests.
    """
    payload_log = read_table(spark, data_dir, "feed_payloads").dropDuplicates(
        list(LOG_KEYS["feed_payloads"])
    )
    requests = payload_log.select(
        "batch_id", "feed", "system_id", "url", http.recorded_answer()
    )
    requests = requests.repartition(
        http.fetch_tasks(requests, connections), "batch_id", "feed"
    )
    responses = Store(spark, output_dir).save(
        "fetched_documents", http.fetch(requests, transport)
    )
    body_bytes = F.when(
        F.col("error_kind").isNull(), F.coalesce(F.octet_length("payload"), F.lit(0))
    ).cast("long")
    return responses.select(
        "batch_id",
        "feed",
        "url",
        "error_kind",
        body_bytes.alias("body_bytes"),
        "elapsed_s",
    )


def discover_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the station information and status URLs from every discovery document."""
    return documents.discover_feeds(read_table(spark, data_dir, "feed_payloads"))


def parse_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all station information documents into typed records, without validation."""
    records = documents.explode_station_records(
        read_table(spark, data_dir, "feed_payloads"), documents.INFORMATION_FEED
    )
    return records.select(*ARRIVAL_ORDER, "system_id", *STATION_COLUMNS)


def parse_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all status documents into a typed status log, without validation."""
    records = documents.explode_station_records(
        read_table(spark, data_dir, "feed_payloads"), documents.STATUS
    )
    return records.select(*ARRIVAL_ORDER, "system_id", "fetched_at", *STATUS_COLUMNS)


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four metrics from each weather response; missing precipitation defaults to 0."""
    parsed = documents.with_weather(
        read_table(spark, data_dir, "weather_calls").distinct()
    )
    return parsed.select(
        "call_id", "readable", *METRICS, F.col("called_at").alias("timestamp")
    )


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published JSON messages, either single records or arrays, into typed rows."""
    return messages.parse_json_records(read_table(spark, data_dir, "topic_messages"))


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cache key and request URL for each valid requested point."""
    return traffic.build_weather_requests(read_table(spark, data_dir, "weather_calls"))


def frequent_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points that account for at least one percent of all weather calls."""
    return traffic.find_frequent_points(read_table(spark, data_dir, "weather_calls"))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch failures and latency per system, feed and day."""
    return audits.feed_health(read_table(spark, data_dir, "feed_payloads"))


def fetch_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's daily latency percentiles."""
    return traffic.estimate_latency_percentiles(
        read_table(spark, data_dir, "feed_payloads")
    )
