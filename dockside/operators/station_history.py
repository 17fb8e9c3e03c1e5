"""Change detection and version history for polled stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.geo import haversine_km
from dockside.functions.rules import is_valid_coordinate
from dockside.operators.cleaning import (
    has_station_id,
    station_lookup,
    filter_valid_stations,
)
from dockside.operators.components import label_components
from dockside.operators.keyed import first_per_key, last_per_key, descending_key
from dockside.operators.skew import lookup
from dockside.operators.timeline import Timeline, lead, row_number, lag
from dockside.session import materialize
from dockside.sources.tables import ARRIVAL_ORDER, LOCATION_COLUMNS, STATION_COLUMNS

_ATTRIBUTE_COLUMNS = STATION_COLUMNS[1:]


def find_new_stations(station_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Return polled ids missing from ``stations``, each with its first record and the number of polls containing it."""
    stored_ids_df = stations.select("station_id").distinct()
    new_records_df = lookup(
        station_log.where(has_station_id()), stored_ids_df, ["station_id"], "left_anti"
    )
    record = F.struct(
        *_ATTRIBUTE_COLUMNS, "system_id", F.col("batch_id").alias("first_batch_id")
    )
    return (
        new_records_df.groupBy("station_id")
        .agg(
            F.min_by(record, F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .select("station_id", "first.*", "batches")
    )


def build_version_history(station_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table: one row per period in which a station's name, location and capacity were unchanged."""
    valid_df = filter_valid_stations(station_log).select(
        *STATION_COLUMNS, "fetched_at", *ARRIVAL_ORDER
    )
    polls_df = first_per_key(valid_df, ["station_id", "batch_id"], ["pos"])
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    timeline = Timeline.of(polls_df, ["station_id"], ["fetched_at", "batch_id"]).add(
        before=lag(attributes), next_poll=lead("batch_id"), number=row_number()
    )
    is_new_version = ~attributes.eqNullSafe(F.col("before"))
    # Keep each station's last poll as a sentinel marking the end of its current version.
    boundary = F.struct(
        F.when(is_new_version, F.col("fetched_at")).alias("valid_from"),
        (F.col("number") + (~is_new_version).cast("int")).alias("number"),
    )
    boundaries = timeline.where(is_new_version | F.col("next_poll").isNull()).add(
        version=row_number(), upcoming=lead(boundary)
    )
    return boundaries.rows.where(is_new_version).select(
        "station_id",
        F.col("version").cast("int"),
        *_ATTRIBUTE_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.col("upcoming.valid_from").alias("valid_to"),
        F.coalesce(F.col("upcoming.number") - F.col("number"), F.lit(1)).alias("polls"),
    )


def detect_station_drift(stations: DataFrame, station_log: DataFrame) -> DataFrame:
    """Return stored stations whose latest valid record has a different location, name or capacity."""
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    polled_df = filter_valid_stations(station_log).select(
        "station_id", *ARRIVAL_ORDER, attributes.alias("now")
    )
    latest_df = last_per_key(
        polled_df, ["station_id"], ["batch_id", descending_key("pos")]
    )
    changed_df = (
        station_lookup(stations, *_ATTRIBUTE_COLUMNS)
        .join(latest_df, "station_id")
        .where(attributes != F.col("now"))
    )
    return changed_df.select(
        "station_id",
        "batch_id",
        haversine_km(
            F.col("lat"), F.col("lon"), F.col("now.lat"), F.col("now.lon")
        ).alias("moved_km"),
        (F.col("name") != F.col("now.name")).alias("renamed"),
        (F.col("now.capacity") - F.col("capacity")).alias("capacity_change"),
    )


def find_identity_groups(stations: DataFrame, station_log: DataFrame) -> DataFrame:
    """Group ids transitively connected by a shared past or present location, labelling each group by its lowest id."""
    polled_df = station_log.where(
        has_station_id() & is_valid_coordinate(F.col("lat"), F.col("lon"))
    )
    key_cols = ["station_id", *LOCATION_COLUMNS]
    station_locations_df = materialize(
        stations.select(*key_cols).union(polled_df.select(*key_cols)).distinct()
    )
    # Linking each id to the lowest id at its location yields the same connected components as linking all pairs.
    anchors_df = station_locations_df.groupBy(*LOCATION_COLUMNS).agg(
        F.min("station_id").alias("anchor")
    )
    edges_df = materialize(
        lookup(station_locations_df, anchors_df, LOCATION_COLUMNS).select(
            "station_id", "anchor"
        )
    )
    nodes_df = edges_df.groupBy("station_id").agg(
        F.count_if(F.col("station_id") == F.col("anchor")).alias("anchored")
    )
    members_df = label_components(nodes_df, "station_id", edges_df)
    groups_df = members_df.groupBy("component").agg(
        F.min("station_id").alias("group_id"),
        F.count("*").alias("group_ids"),
        F.sum("anchored").alias("group_locations"),
    )
    return lookup(
        members_df.select("station_id", "component"), groups_df, ["component"]
    ).drop("component")
