"""Parse and validate fetched JSON documents: GBFS discovery, station and status feeds, and current weather.

Each document is parsed once and validated within its own row; only duplicated documents are shuffled.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import json_values as js
from dockside.functions import evaluate_once, rules
from dockside.functions.rules import METRICS
from dockside.operators.skew import (
    is_single_file,
    lookup,
    measure,
    repartition_if_single_file,
)

DISCOVERY_FEED = "discovery"
WEATHER = "weather"


@dataclass(frozen=True)
class StationFeed:
    """Field parsers and validation rules for a feed with one record per station in ``data.stations``."""

    name: str
    readers: Mapping[str, Callable[[Column], Column]]
    value_rules: Callable[[rules.FieldAccessor], rules.ValidationRules]

    def raw_records(self, document: Column | str) -> Column:
        """Extract the records as structs of variants. Elements that are not JSON objects become null."""
        return js.get_json_field(
            document, "$.data.stations", f"array<{record_schema(self.readers)}>"
        )

    def typed(self, raw_record: Column) -> list[Column]:
        """Parse a raw record into typed columns. Fields that are missing or have the wrong JSON type become null."""
        return [
            parse(raw_record[key]).alias(key) for key, parse in self.readers.items()
        ]

    def error(
        self,
        raw_record: Column,
        get_field: rules.FieldAccessor,
        optional: Sequence[str] = (),
    ) -> Column:
        """Return the first rule that a record fails, checking required keys, JSON types and values."""
        presence_checks = [
            raw_record[key].isNotNull() for key in self.readers if key not in optional
        ]
        checks = {
            "missing_key": reduce(operator.and_, presence_checks),
            **self.value_rules(get_field),
        }
        # The number 0 is not a valid id, but the string "0" is.
        checks["station_id"] &= (get_field("station_id") != "0") | js.as_integer(
            raw_record["station_id"]
        ).isNull()
        return rules.first_error(checks)


INFORMATION_FEED = StationFeed(
    "station_information",
    {
        "station_id": js.as_identifier,
        "name": js.as_string,
        "lat": js.as_coordinate,
        "lon": js.as_coordinate,
        "capacity": js.as_integer,
    },
    rules.station_rules,
)
STATUS = StationFeed(
    "station_status",
    {
        "station_id": js.as_identifier,
        "num_bikes_available": js.as_integer,
        "num_docks_available": js.as_integer,
        "last_reported": js.as_integer,
    },
    rules.status_rules,
)


def record_schema(keys: Sequence[str]) -> str:
    """Return the DDL schema of a struct with one variant field for each of ``keys``."""
    return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"


def with_parsed_document(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse ``json_col`` into a variant column ``document``, which is null unless the text is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its hash as a sentinel, which must then parse as the second element.
    """
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), F.col(json_col), F.lit(","), sentinel.cast("string"), F.lit("]")
        )
    )
    document = F.when(
        js.get_json_field("_sealed", "$[1]", "long") == sentinel,
        js.get_json_field("_sealed", "$[0]"),
    )
    return (
        df.withColumn("_sealed", evaluate_once(wrapped))
        .withColumn("document", evaluate_once(document))
        .drop("_sealed")
    )


def get_feed_documents(payloads: DataFrame, feed: str) -> DataFrame:
    """Return the fetched documents of one feed, deduplicated by ``batch_id``.

    The few duplicate keys are found from the key column alone, so the other payloads avoid a shuffle.
    If there are too many duplicate keys to broadcast, the join would cost more than shuffling every payload once.
    Single-file input is also shuffled, so that parsing runs on all cores.
    """
    feed_payloads = payloads.where(F.col("feed") == feed)
    if is_single_file(feed_payloads):
        return repartition_if_single_file(feed_payloads.dropDuplicates(["batch_id"]))
    duplicate_keys = measure(
        feed_payloads.groupBy("batch_id").count().where("count > 1").select("batch_id")
    )
    if not duplicate_keys.fits_broadcast:
        return feed_payloads.dropDuplicates(["batch_id"])
    unique_rows, duplicate_rows = (
        lookup(feed_payloads, duplicate_keys, ["batch_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return (
        unique_rows.unionByName(duplicate_rows.dropDuplicates(["batch_id"]))
        if duplicate_keys.count
        else feed_payloads
    )


def discover_feeds(payloads: DataFrame, language: str = "en") -> DataFrame:
    """Extract the first station information URL and the first status URL from each discovery document."""
    entries = js.get_json_field(
        "document",
        f"$.data['{language}'].feeds",
        f"array<{record_schema(['name', 'url'])}>",
    )

    def get_feed_url(feed: StationFeed) -> Column:
        matches = F.filter(
            "entries", lambda entry: js.as_string(entry["name"]) == feed.name
        )
        return js.as_string(F.get(matches, 0)["url"])

    return (
        with_parsed_document(get_feed_documents(payloads, DISCOVERY_FEED))
        .withColumn("entries", entries)
        .select(
            "batch_id",
            "system_id",
            get_feed_url(INFORMATION_FEED).alias("station_info_url"),
            get_feed_url(STATUS).alias("station_status_url"),
        )
    )


def explode_station_records(payloads: DataFrame, feed: StationFeed) -> DataFrame:
    """Return one unvalidated row per record, with its source metadata, ``pos``, ``raw`` record and typed fields."""
    documents = with_parsed_document(get_feed_documents(payloads, feed.name))
    exploded = F.posexplode(feed.raw_records("document")).alias("pos", "raw")
    return documents.select("batch_id", "system_id", "fetched_at", exploded).select(
        "*", *feed.typed(F.col("raw"))
    )


def validate_information(payloads: DataFrame) -> DataFrame:
    """Validate station information documents. A single invalid record rejects the whole document.

    Adds the typed ``records``, the first ``error`` (null if accepted) and the ``error_pos`` of the invalid record.
    """
    return _validate_documents(payloads, INFORMATION_FEED)


def validate_status(payloads: DataFrame, with_last_reported: bool = True) -> DataFrame:
    """Validate status documents in the same way as :func:`validate_information`.

    ``last_reported`` is optional per record, but if ``with_last_reported`` is true, at least one must have it.
    """
    timestamp_keys = ["last_reported"]
    return _validate_documents(
        payloads,
        STATUS,
        optional=timestamp_keys,
        needed_once=timestamp_keys if with_last_reported else [],
    )


def with_weather(df: DataFrame) -> DataFrame:
    """Parse the weather document in ``payload``, adding its four metrics and their untyped values as ``raw``.

    A document is ``readable`` if it has every metric except rain, which providers omit in dry weather and which
    defaults to 0. A metric is null if the document is unreadable or its value is not a JSON number.
    """
    rain = js.get_json_field("document", "$.rain")
    hourly_rain = F.coalesce(
        js.get_json_field("document", "$.rain['1h']"), F.parse_json(F.lit("0"))
    )
    raw_metrics = F.struct(
        js.get_json_field("document", "$.main.temp").alias("temperature"),
        F.when(rain.isNull() | js.is_object(rain), hourly_rain).alias("precipitation"),
        js.get_json_field("document", "$.wind.speed").alias("wind_speed"),
        js.get_json_field("document", "$.clouds.all").alias("clouds"),
    )
    is_readable = reduce(
        operator.and_, (F.col("raw")[metric].isNotNull() for metric in METRICS)
    )
    metrics = F.struct(
        *(js.as_number(F.col("raw")[metric]).alias(metric) for metric in METRICS)
    )
    parsed = (
        with_parsed_document(df)
        .withColumn("raw", evaluate_once(raw_metrics))
        .withColumn("metrics", evaluate_once(F.when(is_readable, metrics)))
    )
    return parsed.select(
        *df.columns, "raw", F.col("metrics").isNotNull().alias("readable"), "metrics.*"
    )


def validate_weather(payloads: DataFrame) -> DataFrame:
    """Validate each weather document's coordinates, metrics and freshness. Adds the reading and the first ``error``."""
    readings = with_weather(get_feed_documents(payloads, WEATHER)).withColumn(
        "timestamp", F.col("fetched_at")
    )
    checks = {
        "not_fetched": F.col("payload").isNotNull(),
        **rules.point_rules(),
        "unreadable": F.col("readable"),
        **rules.reading_rules(),
    }
    return readings.withColumn("error", rules.first_error(checks)).drop(
        "raw", "readable"
    )


def any_record_has_key(records: Column, key: str) -> Column:
    """Return whether at least one raw record contains ``key``, even if its value is null."""
    return F.exists(records, lambda record: record[key].isNotNull())


def _validate_documents(
    payloads: DataFrame,
    feed: StationFeed,
    optional: Sequence[str] = (),
    needed_once: Sequence[str] = (),
) -> DataFrame:
    raw_records = F.col("raw")

    def parse_record(record: Column, pos: Column) -> Column:
        return F.struct(pos.alias("pos"), *feed.typed(record))

    def validate_record(record: Column, parsed: Column) -> Column:
        return F.struct(
            parsed["pos"].alias("pos"),
            feed.error(record, parsed.getField, optional).alias("error"),
        )

    failures = F.filter(
        F.zip_with(raw_records, "records", validate_record),
        lambda result: result["error"].isNotNull(),
    )
    document_checks = {
        "not_fetched": F.col("payload").isNotNull(),
        "unreadable": raw_records.isNotNull(),
        "empty": F.size(raw_records) > 0,
    }
    document_checks |= {
        f"no_{key}": any_record_has_key(raw_records, key) for key in needed_once
    }
    return (
        with_parsed_document(get_feed_documents(payloads, feed.name))
        .withColumn("raw", evaluate_once(feed.raw_records("document")))
        .withColumn("records", evaluate_once(F.transform(raw_records, parse_record)))
        .withColumn("first_failure", evaluate_once(F.get(failures, 0)))
        .select(
            *payloads.columns,
            "records",
            F.coalesce(rules.first_error(document_checks), "first_failure.error").alias(
                "error"
            ),
            F.col("first_failure.pos").alias("error_pos"),
        )
    )
