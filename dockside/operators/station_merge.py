"""Merge station polls into a table with one station per location.

The merge semantics are sequential. For each poll of a system, in order: skip records whose id is already in the table,
append the rest, and keep the last row per location. A new station therefore evicts the existing one at its location,
and the evicted id counts as new again in the next poll.

Poll order only matters for conflicting ids, meaning those that ever share a location with another id. All other ids,
nearly the whole input, are resolved in one aggregation; conflicting ids are replayed per system. If a system is too
large for one task, provably redundant records are pruned first, and the rest are split into
independent connected components of conflicting ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.operators.batches import key_numbers, run_numbers
from dockside.operators.components import label_components
from dockside.operators.keyed import (
    first_per_key,
    last_per_key,
    descending_key,
    top_per_key,
    union_evolving,
)
from dockside.operators.skew import find_hot_keys, lookup, measure
from dockside.operators.timeline import Timeline, add_row_numbers, lag
from dockside.session import materialize
from dockside.sources.tables import ARRIVAL_ORDER

_STATION_KEYS = ["system_id", "station_id"]
_LOCATION_KEYS = ["system_id", "lat", "lon"]
_STATION_LOCATION_KEYS = ["system_id", "station_id", "lat", "lon"]
_COMPONENT_KEYS = ["system_id", "component"]


def merge_stations(stored: DataFrame, polls: DataFrame) -> DataFrame:
    """Merge ``polls``, which must contain only accepted records, into ``stored`` in ``batch_id`` and ``pos`` order.

    The result has the columns of both inputs plus ``row_id``, the storage order: existing rows keep their id, and new
    rows are numbered after the current maximum in arrival order. Duplicate polled records do not affect the result.
    """
    polls = polls.withColumn("row_id", F.lit(None).cast("long"))
    stored = union_evolving(stored, polls.limit(0))
    columns = stored.columns
    # Stored rows have a null step, so they sort first.
    events_df = union_evolving(stored, polls.withColumn("_step", F.col("batch_id")))
    station_locations_df = materialize(
        first_per_key(
            events_df, _STATION_LOCATION_KEYS, ["_step", descending_key("pos")]
        )
    )
    location_stats_df = station_locations_df.groupBy(*_LOCATION_KEYS).agg(
        F.min("station_id").alias("rival"), F.count("*").alias("ids")
    )
    conflict_edges_df = lookup(
        station_locations_df, location_stats_df.where(F.col("ids") > 1), _LOCATION_KEYS
    ).select(*_STATION_KEYS, "rival")
    conflicting_ids = measure(conflict_edges_df.select(*_STATION_KEYS).distinct())

    step_rank = F.rank().over(Window.partitionBy(*_STATION_KEYS).orderBy("_step"))
    conflict_free_df = lookup(
        station_locations_df, conflicting_ids, _STATION_KEYS, "left_anti"
    )
    resolved_df = conflict_free_df.withColumn("_rank", step_rank).where(
        F.col("_rank") == 1
    )

    conflicts = measure(
        last_per_key(
            lookup(events_df, conflicting_ids, _STATION_KEYS, "left_semi"),
            [*_STATION_LOCATION_KEYS, "_step"],
            ["pos"],
        )
    )
    if find_hot_keys(conflicts.rows, ["system_id"], conflicts.count):
        conflicts_df = _with_rival_groups(
            _prune_redundant_records(conflicts.rows, station_locations_df),
            conflict_edges_df,
        )
    else:
        conflicts_df = conflicts.rows.withColumn("component", F.lit(""))
    sorted_df = conflicts_df.repartition(*_COMPONENT_KEYS).sortWithinPartitions(
        *_COMPONENT_KEYS, "_step", "pos"
    )
    replayed_df = sorted_df.mapInArrow(_replay_partition, conflicts_df.schema)
    merged_df = materialize(
        resolved_df.select(*columns).unionByName(replayed_df.select(*columns))
    )
    is_new = F.col("row_id").isNull()
    max_row_id = stored.agg(F.coalesce(F.max("row_id"), F.lit(0))).scalar()
    return merged_df.where(~is_new).unionByName(
        add_row_numbers(
            merged_df.where(is_new),
            [*ARRIVAL_ORDER, *_LOCATION_KEYS],
            "row_id",
            max_row_id,
        )
    )


def has_new_stations(stored: DataFrame, polls: DataFrame) -> bool:
    """Return whether ``polls`` contains a station missing from ``stored``, so that a merge would change the table."""
    return (
        not polls.select(*_STATION_KEYS)
        .distinct()
        .subtract(stored.select(*_STATION_KEYS).distinct())
        .isEmpty()
    )


def _prune_redundant_records(
    disputes: DataFrame, station_locations: DataFrame
) -> DataFrame:
    """Reduce skew from hot locations and hot ids by dropping no-op records of ids that only ever have one location.

    At most one such id occupies a location, so only the last two in each poll can be kept there. Once an id has been
    alone at its location for a whole poll, it remains in the table until another id appears at that location.
    """
    single_location_ids = measure(
        station_locations.groupBy(*_STATION_KEYS)
        .count()
        .where(F.col("count") == 1)
        .select(*_STATION_KEYS)
    )
    last_two_df = top_per_key(
        lookup(disputes, single_location_ids, _STATION_KEYS, "left_semi"),
        [*_LOCATION_KEYS, "_step"],
        [F.desc("pos")],
        2,
    )
    candidates_df = union_evolving(
        last_two_df, lookup(disputes, single_location_ids, _STATION_KEYS, "left_anti")
    )
    station_id = F.col("station_id")
    location_timeline = Timeline.of(
        materialize(candidates_df), _LOCATION_KEYS, ["_step", "pos"]
    ).add(_before=lag(station_id))
    is_repeat = station_id.eqNullSafe(F.col("_before"))
    is_redundant = F.col("place").isNotNull() & is_repeat & F.col("_repeated")
    return materialize(
        location_timeline.add(_repeated=lag(is_repeat))
        .rows.where(~is_redundant)
        .select(*disputes.columns)
    )


def _with_rival_groups(disputes: DataFrame, rivalries: DataFrame) -> DataFrame:
    """Add a ``component`` label grouping the ids of a system that are transitively connected by shared locations."""

    def node_id(id_col: str) -> Column:
        return F.concat_ws("/", "system_id", id_col)

    edges_df = rivalries.select(node_id("station_id"), node_id("rival"))
    return label_components(
        disputes.withColumn("_node", node_id("station_id")), "_node", edges_df
    ).drop("_node")


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a sorted partition, buffering only the last group's state and incomplete poll between Arrow batches."""
    state, pending = [], []
    for batch in filter(len, batches):
        events = pa.concat_batches([*pending, batch])
        poll_ids = run_numbers(events, [*_COMPONENT_KEYS, "_step"])
        last_poll_start = np.searchsorted(poll_ids, poll_ids[-1])
        merged = _replay(state, events[:last_poll_start])
        pending = [events[last_poll_start:]]
        group_ids = run_numbers(
            pa.concat_batches([merged, events[-1:]]), _COMPONENT_KEYS
        )
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        state = [merged[last_group_start:]]
        yield merged[:last_group_start]
    for events in pending:
        yield _replay(state, events)


def _replay(state: list[pa.RecordBatch], events: pa.RecordBatch) -> pa.RecordBatch:
    """Apply complete polls and return the row left at each location. The nth polls of all groups are applied together.

    ``state`` holds the first group's rows carried over from earlier batches, and is applied as an extra initial poll.
    """
    rows = pa.concat_batches([*state, events])
    group_ids = run_numbers(rows, _COMPONENT_KEYS)
    station_ids = key_numbers(rows, _STATION_KEYS)
    location_ids = key_numbers(rows, _LOCATION_KEYS)
    poll_ids = np.append(
        np.full(len(rows) - len(events), -1),
        run_numbers(events, [*_COMPONENT_KEYS, "_step"]),
    )
    poll_offsets = poll_ids - poll_ids[np.searchsorted(group_ids, group_ids)]
    replay_order = np.argsort(poll_offsets, kind="stable")
    row_by_location = np.full(len(rows), -1)
    locations_per_station = np.zeros(len(rows), np.int64)
    for poll_rows in np.split(
        replay_order, np.flatnonzero(np.diff(poll_offsets[replay_order])) + 1
    ):
        new_rows = poll_rows[locations_per_station[station_ids[poll_rows]] == 0][::-1]
        updated_locations, last_idx = np.unique(
            location_ids[new_rows], return_index=True
        )
        evicted_rows = row_by_location[updated_locations]
        np.subtract.at(
            locations_per_station, station_ids[evicted_rows[evicted_rows >= 0]], 1
        )
        np.add.at(locations_per_station, station_ids[new_rows[last_idx]], 1)
        row_by_location[updated_locations] = new_rows[last_idx]
    return rows.take(np.sort(row_by_location[row_by_location >= 0]))
