"""Streams that incrementally update stored tables or publish to a broker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockside.functions.measures import docks_in_use, utilization_rate
from dockside.loads.feeds import load_documents
from dockside.loads.increments import filter_new_rows
from dockside.loads.state import KeyedState
from dockside.operators.documents import INFORMATION_FEED, STATUS, StationFeed
from dockside.operators.keyed import last_per_key
from dockside.operators.messages import explode_message_records, build_station_messages
from dockside.operators.skew import measure
from dockside.session import materialize
from dockside.sources.broker import Broker
from dockside.sources.store import TableChange, Store, append, overwrite
from dockside.sources.tables import STATUS_COLUMNS
from dockside.streaming.runner import start, start_load_stream

CURRENT_STATUS_TABLE = "current_status"
STATUS_QUARANTINE_TABLE = "current_status_quarantine"
STATION_UTILIZATION_TABLE = "live_station_utilization"
CITY_UTILIZATION_TABLE = "live_city_utilization"
UTILIZATION_QUARANTINE_TABLE = "live_utilization_quarantine"

_MESSAGE_ORDER = ("message_id", "pos")


def start_ingest(
    payloads: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of fetched documents into the station, status and weather tables.

    Polls must arrive in ``batch_id`` order, each with all its documents together. Duplicates may arrive at any time.
    """
    return start_load_stream(payloads, load_documents, output_dir, "ingest", every)


def start_current_status(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each station's latest valid record from the status topic. Messages may arrive out of order."""
    status_messages_df = messages.where(F.col("topic") == STATUS.name).select(
        "message_id", "topic", "value"
    )
    return start_load_stream(
        status_messages_df,
        _load_status_messages,
        output_dir,
        CURRENT_STATUS_TABLE,
        every,
    )


def start_live_reports(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain station and city utilization from both station topics. Messages may arrive out of order.

    The station report holds each station's latest valid ``listing`` and ``status``. A station missing either has a
    null rate and is excluded from the city totals.
    """
    station_messages_df = messages.where(
        F.col("topic").isin(INFORMATION_FEED.name, STATUS.name)
    ).select("message_id", "topic", "value")
    return start_load_stream(
        station_messages_df,
        _load_station_topics,
        output_dir,
        STATION_UTILIZATION_TABLE,
        every,
    )


def start_station_publisher(
    station_log: DataFrame, broker: Broker, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish one message per station record, with at-least-once delivery."""
    return start(
        broker.stream_writer(build_station_messages(station_log)),
        output_dir,
        "station_publisher",
        every,
    )


def _validate_records(messages: DataFrame, *feeds: StationFeed) -> DataFrame:
    """Validate each record independently against its topic's rules. Only invalid records keep the message ``value``."""
    error = F.when(F.col("pos").isNull(), "unreadable")
    for feed in feeds:
        error = error.when(F.col("topic") == feed.name, feed.error(F.col("raw"), F.col))
    fields = dict.fromkeys(key for feed in feeds for key in feed.readers)
    value_if_invalid = F.when(F.col("error").isNotNull(), F.col("value")).alias("value")
    records_df = explode_message_records(messages).withColumn("error", error)
    return materialize(
        records_df.select("topic", *fields, *_MESSAGE_ORDER, "error", value_if_invalid)
    )


def _quarantine(validated_df: DataFrame, store: Store, table: str) -> TableChange:
    invalid_df = validated_df.where(F.col("error").isNotNull()).select(
        *_MESSAGE_ORDER, "error", "value"
    )
    return append(
        table, filter_new_rows(invalid_df, store, table, ["message_id"]).distinct()
    )


def _load_status_messages(messages: DataFrame, store: Store) -> list[TableChange]:
    validated_df = _validate_records(messages, STATUS)
    valid_df = validated_df.where(F.col("error").isNull()).select(
        *STATUS_COLUMNS, *_MESSAGE_ORDER
    )
    state = KeyedState(store, CURRENT_STATUS_TABLE, ["station_id"], valid_df)
    latest_df = last_per_key(
        state.read_like(valid_df).unionByName(valid_df), ["station_id"], _MESSAGE_ORDER
    )
    return [
        state.replace(latest_df),
        _quarantine(validated_df, store, STATUS_QUARANTINE_TABLE),
    ]


def _load_station_topics(messages: DataFrame, store: Store) -> list[TableChange]:
    """Upsert station utilization and adjust the city totals by the affected stations' new minus old contributions."""

    def build_feed_struct(feed: StationFeed, *fields: str) -> Column:
        return F.when(F.col("topic") == feed.name, F.struct(*_MESSAGE_ORDER, *fields))

    def compute_contributions(stations: DataFrame, sign: int) -> DataFrame:
        complete_df = _build_station_report(stations).where(
            F.col("capacity").isNotNull() & F.col("num_docks_available").isNotNull()
        )
        return complete_df.select(
            *(
                (value.cast("decimal(38)") * sign)
                for value in (docks_in_use(), F.col("capacity"))
            )
        )

    validated_df = _validate_records(messages, INFORMATION_FEED, STATUS)
    feed_structs = {
        "listing": build_feed_struct(INFORMATION_FEED, "name", "capacity"),
        "status": build_feed_struct(STATUS, "num_docks_available"),
    }
    updates_df = (
        validated_df.where(F.col("error").isNull())
        .withColumns(feed_structs)
        .select("station_id", *feed_structs)
    )
    state = KeyedState(store, STATION_UTILIZATION_TABLE, ["station_id"], updates_df)
    previous_df = state.read_like(updates_df).select(*updates_df.columns)
    merged = measure(
        previous_df.union(updates_df)
        .groupBy("station_id")
        .agg(*(F.max(name).alias(name) for name in feed_structs))
    )
    total_columns = ("total_bikes_used", "total_capacity")
    deltas_df = (
        compute_contributions(merged.rows, 1)
        .union(compute_contributions(previous_df, -1))
        .toDF(*total_columns)
    )
    city_df = deltas_df.union(
        store.read_like(CITY_UTILIZATION_TABLE, deltas_df).select(*total_columns)
    ).agg(*(F.sum(name).alias(name) for name in total_columns))
    city_rate = F.try_divide(*(F.col(name).cast("double") for name in total_columns))
    return [
        state.replace(_build_station_report(merged.rows), merged.count),
        overwrite(
            CITY_UTILIZATION_TABLE,
            city_df.withColumn("city_utilization_rate", city_rate),
        ),
        _quarantine(validated_df, store, UTILIZATION_QUARANTINE_TABLE),
    ]


def _build_station_report(stations: DataFrame) -> DataFrame:
    flattened_df = stations.select(
        "*", "listing.name", "listing.capacity", "status.num_docks_available"
    )
    return flattened_df.withColumn("utilization_rate", utilization_rate())
