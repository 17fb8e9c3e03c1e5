"""Transform fetched documents into rows for the station, status and weather tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import evaluate_once
from dockside.functions.geo import haversine_km
from dockside.functions.rules import METRICS
from dockside.functions.text import parse_request_point
from dockside.operators import documents
from dockside.operators.keyed import union_evolving
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    COUNT_COLUMNS,
    LOCATION_COLUMNS,
    STATION_COLUMNS,
)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Keep the documents that passed validation."""
    return validated.where(F.col("error").isNull())


def accepted_records(validated: DataFrame, feed: documents.StationFeed) -> DataFrame:
    """Explode the accepted station or status documents into one row per record."""
    records = filter_accepted(validated).select(
        "system_id", "batch_id", F.inline("records")
    )
    return records.select("system_id", *feed.readers, *ARRIVAL_ORDER)


def accepted_readings(snapped: DataFrame) -> DataFrame:
    """Return the accepted readings as rows for the weather table."""
    return filter_accepted(snapped).select(
        "system_id", *METRICS, "timestamp", *LOCATION_COLUMNS, "batch_id"
    )


def poll_id_column() -> Column:
    """Return a document's poll id, defaulting to its ``batch_id``.

    A poll has one document per feed, so any additional readings reference it through ``poll_id``.
    """
    return F.coalesce("poll_id", "batch_id")


def snap_to_nearest_station(weather: DataFrame, information: DataFrame) -> DataFrame:
    """Add the ``lat`` and ``lon`` of the nearest station in the same poll to each validated reading.

    Ties go to the first station listed. Readings without an accepted station document get the error ``no_stations``.
    Both sides grow with the number of polls, so a sort-merge join is forced regardless of optimizer estimates.
    """
    locations = F.transform(
        "records",
        lambda station: F.struct(
            *(station[name].alias(name) for name in LOCATION_COLUMNS)
        ),
    )
    poll_stations = filter_accepted(information).select(
        F.col("batch_id").alias("listed_in"), locations.alias("stations")
    )

    def build_sort_key(station: Column, pos: Column) -> Column:
        distance = haversine_km(
            F.col("asked.lat"), F.col("asked.lon"), station["lat"], station["lon"]
        )
        return F.struct(
            distance.alias("km"), pos.alias("pos"), station.alias("station")
        )

    return (
        weather.join(
            poll_stations.hint("merge"), poll_id_column() == F.col("listed_in"), "left"
        )
        .withColumn("asked", evaluate_once(parse_request_point()))
        .withColumn("nearest", F.array_min(F.transform("stations", build_sort_key)))
        .withColumn(
            "error",
            F.coalesce("error", F.when(F.col("stations").isNull(), "no_stations")),
        )
        .select(*weather.columns, "nearest.station.*")
    )


def build_ledger_entries(validated: DataFrame) -> DataFrame:
    """Return each validated document's outcome and the number of records it contributed to the merge."""
    error = F.col("error")
    outcome = F.when(error.isNull(), "accepted").when(
        error.isin("not_fetched", "no_stations"), error
    )
    record_count = F.size("records") if "records" in validated.columns else F.lit(1)
    return validated.select(
        "batch_id",
        "feed",
        "system_id",
        outcome.otherwise("rejected").alias("outcome"),
        F.when(error.isNull(), record_count).otherwise(0).cast("long").alias("records"),
    )


def rejected_documents(validated: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their payload and first error."""
    error_pos = (
        F.col("error_pos")
        if "error_pos" in validated.columns
        else F.lit(None).cast("int")
    )
    return validated.where(F.col("error").isNotNull()).select(
        "batch_id",
        "feed",
        "system_id",
        "fetched_at",
        "req_lat",
        "req_lon",
        "payload",
        "error",
        error_pos.alias("error_pos"),
    )


def preview(payloads: DataFrame, stations: int = 5) -> DataFrame:
    """Return all valid weather readings and the first few records of each valid station and status document."""
    metadata_cols = ["batch_id", "feed", "elapsed_s"]
    previews = [
        filter_accepted(validated).select(
            *metadata_cols, F.inline(F.slice("records", 1, stations))
        )
        for validated in (
            documents.validate_information(payloads),
            documents.validate_status(payloads, False),
        )
    ]
    previews.append(
        filter_accepted(documents.validate_weather(payloads)).select(
            *metadata_cols, F.lit(0).alias("pos"), *METRICS
        )
    )
    combined = reduce(union_evolving, previews)
    return combined.select(
        "batch_id",
        "feed",
        "pos",
        *STATION_COLUMNS,
        *COUNT_COLUMNS,
        *METRICS,
        "elapsed_s"
    )
