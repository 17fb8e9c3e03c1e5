"""Serialize records to JSON messages for a broker or an export, and deserialize those messages."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import json_values as js
from dockside.functions import evaluate_once, rules
from dockside.functions.rules import CACHE_TTL_SECONDS, METRICS
from dockside.operators import documents
from dockside.operators.batches import run_numbers
from dockside.operators.documents import INFORMATION_FEED, STATUS, StationFeed
from dockside.operators.parcels import apply_to_ranges
from dockside.operators.skew import find_hot_keys, repartition_if_single_file
from dockside.operators.throttle import serve_from_cache
from dockside.session import materialize
from dockside.sources.tables import ARRIVAL_ORDER, POINT_COLUMNS, STATUS_COLUMNS

WEATHER_TOPIC = "weather_data"

_MESSAGE_FIELD_PARSERS = (
    INFORMATION_FEED.readers
    | STATUS.readers
    | dict.fromkeys([*METRICS, "timestamp"], js.as_number)
)


class MessageBatch(NamedTuple):
    """The messages to publish, and the inputs that produced no message along with their ``error``."""

    messages: DataFrame
    unpublished: DataFrame


def build_station_feed_messages(payloads: DataFrame) -> MessageBatch:
    """Build one message per record of each station feed listed in its poll's discovery document.

    Records are projected to the feed's keys but not validated. A document produces no messages only if it
    cannot be parsed as a table with those columns.
    """
    feed_urls = materialize(documents.discover_feeds(payloads))
    encoded = materialize(
        _encode_documents(
            payloads, INFORMATION_FEED, feed_urls.select("batch_id", "station_info_url")
        ).unionByName(
            _encode_documents(
                payloads, STATUS, feed_urls.select("batch_id", "station_status_url")
            )
        )
    )
    return MessageBatch(
        encoded.select(F.col("feed").alias("topic"), "batch_id", F.inline("messages")),
        encoded.where(F.col("error").isNotNull()).drop("messages"),
    )


def encode_weather_value(timestamp_col: str) -> Column:
    """Serialize the raw metrics parsed by :func:`documents.with_weather` and a timestamp as a JSON message."""
    metrics = {metric: F.col("raw")[metric] for metric in METRICS}
    return js.json_object(metrics | {"timestamp": F.col(timestamp_col).cast("variant")})


def build_weather_messages(
    calls: DataFrame, ttl_seconds: float = CACHE_TTL_SECONDS
) -> MessageBatch:
    """Build one message per answered call, simulating a service that caches by the raw request coordinates.

    A call uses the cached reading for its coordinates if that is less than ``ttl_seconds`` old, ignoring its own
    document. On a cache miss, its document populates the cache if it is readable.
    """
    call_cols = ["call_id", "called_at", *POINT_COLUMNS]
    format_error = rules.first_error(rules.point_format_rules())
    valid_calls = calls.where(format_error.isNull())
    value = F.when(F.col("readable"), encode_weather_value("called_at")).alias("value")
    cache_candidates = documents.with_weather(
        repartition_if_single_file(valid_calls)
    ).select(*call_cols, value)
    responses = serve_from_cache(
        cache_candidates,
        find_hot_keys(valid_calls, POINT_COLUMNS),
        ["called_at", "call_id"],
        "value",
        ttl_seconds,
    )
    responses = materialize(responses)
    messages = responses.where(F.col("cached").isNotNull()).select(
        "call_id",
        F.lit(WEATHER_TOPIC).alias("topic"),
        (F.col("call_id") != F.col("cached.call_id")).alias("from_cache"),
        "cached.value",
    )
    invalid_calls = (
        calls.select(*call_cols, format_error.alias("error"))
        .where(F.col("error").isNotNull())
        .distinct()
    )
    unanswered_calls = responses.where(F.col("cached").isNull()).select(
        *call_cols, F.lit("no_reading").alias("error")
    )
    return MessageBatch(messages, invalid_calls.unionByName(unanswered_calls))


def build_station_messages(stations: DataFrame) -> DataFrame:
    """Build one message per typed station record. Also supports streaming DataFrames."""
    coordinates = [
        js.finite_or_null(F.col(axis)).alias(axis) for axis in ("lat", "lon")
    ]
    value = js.encode_json("station_id", "name", *coordinates, "capacity")
    return stations.select(
        *ARRIVAL_ORDER,
        F.lit(INFORMATION_FEED.name).alias("topic"),
        value.alias("value"),
    )


def build_status_messages(status: DataFrame) -> DataFrame:
    """Build one message per typed status record. Also supports streaming DataFrames."""
    value = js.encode_json(*STATUS_COLUMNS)
    return status.select(
        *ARRIVAL_ORDER, F.lit(STATUS.name).alias("topic"), value.alias("value")
    )


def with_message_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Parse the single record in each message's ``value`` and add the given fields as columns."""
    fields = [
        _MESSAGE_FIELD_PARSERS[name](js.get_json_field("document", f"$.{name}")).alias(
            name
        )
        for name in field_names
    ]
    return documents.with_parsed_document(messages, "value").select(
        *messages.columns, *fields
    )


def explode_message_records(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its ``pos``, the ``raw`` record and every known field.

    ``value`` may be a single record or an array of records. ``raw`` is null for elements that are not JSON objects.
    A message with no elements produces one row in which ``pos`` is also null.
    """
    schema = documents.record_schema(_MESSAGE_FIELD_PARSERS)
    single_record = js.get_json_field("document", "$", schema)
    records = F.coalesce(
        js.get_json_field("document", "$", f"array<{schema}>"),
        F.array_compact(F.array(single_record)),
    )
    exploded = documents.with_parsed_document(messages, "value").select(
        *messages.columns, F.posexplode_outer(records).alias("pos", "raw")
    )
    return exploded.select(
        "*",
        *(
            parse(F.col("raw")[name]).alias(name)
            for name, parse in _MESSAGE_FIELD_PARSERS.items()
        ),
    )


def parse_json_records(messages: DataFrame) -> DataFrame:
    """Deduplicate the messages and parse every JSON object into a typed row, regardless of topic."""
    records = explode_message_records(
        repartition_if_single_file(messages.dropDuplicates(["message_id"]))
    ).where(F.col("raw").isNotNull())
    return records.select("message_id", "pos", "topic", *_MESSAGE_FIELD_PARSERS)


def collect_status_polls(status_log: DataFrame) -> DataFrame:
    """Group the status log into one row per ``batch_id``, with a ``body`` of its distinct records in ``pos`` order.

    Each row is as large as the poll's source document. The records are shuffled once, in compressed Arrow chunks.
    """
    records = status_log.select(*ARRIVAL_ORDER, *STATUS_COLUMNS)
    schema = records.select(
        "batch_id", F.array(F.struct(*STATUS_COLUMNS)).alias("body")
    ).schema.toNullable()
    return apply_to_ranges(records, "batch_id", _group_into_polls, schema)


def _group_into_polls(records: pa.Table) -> pa.Table:
    sort_keys = [(column, "ascending") for column in (*ARRIVAL_ORDER, *STATUS_COLUMNS)]
    sorted_records = pa.concat_batches(
        records.sort_by(sort_keys, null_placement="at_start").to_batches()
    )
    poll_offsets = np.flatnonzero(
        np.diff(run_numbers(sorted_records, ["batch_id"]), prepend=-1)
    )
    structs = sorted_records.select(STATUS_COLUMNS).to_struct_array()
    bodies = pa.ListArray.from_arrays(np.append(poll_offsets, len(structs)), structs)
    return pa.table(
        {"batch_id": sorted_records["batch_id"].take(poll_offsets), "body": bodies}
    )


def _encode_documents(
    payloads: DataFrame, feed: StationFeed, feed_urls: DataFrame
) -> DataFrame:
    """Return each document of a feed with its ``messages``, or with the ``error`` that prevents publishing it."""
    raw_records = F.col("raw")
    checks = {
        "not_discovered": F.col("url") == F.col("discovered_url"),
        "not_fetched": F.col("payload").isNotNull(),
        "unreadable": F.forall(raw_records, lambda record: record.isNotNull()),
        **{
            f"no_{key}": documents.any_record_has_key(raw_records, key)
            for key in feed.readers
        },
    }

    def encode_record(record: Column, pos: Column) -> Column:
        value = js.json_object({key: record[key] for key in feed.readers}).alias(
            "value"
        )
        return F.struct(
            pos.alias("pos"),
            js.as_identifier(record["station_id"]).alias("station_id"),
            value,
        )

    # The URL table has one row per poll, so force a sort-merge join regardless of optimizer estimates.
    discovered_urls = feed_urls.toDF("batch_id", "discovered_url").hint("merge")
    feed_payloads = payloads.where(F.col("feed") == feed.name).dropDuplicates(
        ["batch_id"]
    )
    encoded = F.when(
        F.col("error").isNull(), F.transform(raw_records, encode_record)
    ).alias("messages")
    return (
        documents.with_parsed_document(
            repartition_if_single_file(
                feed_payloads.join(discovered_urls, "batch_id", "left")
            )
        )
        .withColumn("raw", evaluate_once(feed.raw_records("document")))
        .withColumn("error", rules.first_error(checks))
        .select("batch_id", "feed", "system_id", "error", encoded)
    )
