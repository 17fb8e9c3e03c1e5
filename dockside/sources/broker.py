"""Sinks for keyless UTF-8 messages, represented as rows with ``topic`` and ``value`` columns.

A failed delivery raises an exception. Spark may retry a task, so Kafka delivery is at-least-once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


class Broker(Protocol):
    """Interface for message sinks that support batch and streaming writes."""

    def send(self, messages_df: DataFrame) -> None:
        """Send a batch of messages."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for a stream of messages."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package in the session."""

    servers: str
    producer_settings: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the connector options, with a 10 s timeout and three retries unless ``producer_settings`` overrides them."""
        settings = {
            "request.timeout.ms": "10000",
            "retries": "3",
            **self.producer_settings,
        }
        return {
            f"kafka.{key}": value
            for key, value in {"bootstrap.servers": self.servers, **settings}.items()
        }

    def send(self, messages_df: DataFrame) -> None:
        to_kafka_format(messages_df).write.format("kafka").options(
            **self.options()
        ).save()

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_format(messages_df)
            .writeStream.format("kafka")
            .options(**self.options())
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a Parquet folder partitioned by topic. Preserves each message's lineage columns.

    Use each folder either for batch writes or for a single streaming query.
    """

    path: str

    def send(self, messages_df: DataFrame) -> None:
        messages_df.write.mode("append").partitionBy("topic").parquet(self.path)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def read_like(self, template_df: DataFrame) -> DataFrame:
        """Read all messages written so far, using the schema of ``template_df``."""
        return (
            template_df.sparkSession.read.schema(template_df.schema)
            .parquet(self.path)
            .select(*template_df.columns)
        )


def to_kafka_format(messages_df: DataFrame) -> DataFrame:
    """Project messages to the Kafka sink schema: a topic and a UTF-8 encoded binary value, with no key."""
    return messages_df.select("topic", F.col("value").cast("binary"))
