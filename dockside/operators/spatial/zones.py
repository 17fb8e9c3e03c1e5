"""Splitting each system's stations into compact zones that one weather request can serve.

This is k-means on the sphere with one change: if all stations of a zone would leave it, the one with the
least to gain stays. No zone ever empties, and every pass still tightens the zones, so the passes end.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions.geo import haversine_km, spherical_centroid, z_order
from dockside.operators import timeline
from dockside.operators.skew import lookup, measure
from dockside.operators.spatial.kdtree import KdTree, great_circle_km
from dockside.operators.spatial.nearest import nearest_join
from dockside.operators.spatial.tiles import as_matrix, position
from dockside.session import materialize

# A station changes zone only for a centre that is nearer by more than this.
_MIN_IMPROVEMENT_KM = 0.0005
_MEMBER_COLUMNS = ("row_id", "system_id", "lat", "lon")


def assign_weather_zones(
    stations: DataFrame, stations_per_zone: int = 10, zones_per_block: int = 2_000
) -> DataFrame:
    """Give every station a zone, the zone's centre and its distance from it.

    A system of n stations gets exactly ``ceil(n / stations_per_zone)`` zones, named after their lowest
    ``row_id``, and no station is more than a metre nearer to another centre of its system than to its own.

    Every system is cut along a space-filling curve into blocks of ``zones_per_block`` zones, each block is zoned by
    one task, and where there are borders between blocks they are then settled across the cluster. The zones depend
    on the stations and on these two arguments alone, not on any setting.
    """
    members = _assign_zones_per_block(
        _partition_into_blocks(stations, stations_per_zone * zones_per_block),
        stations_per_zone,
    )
    divided = measure(members.where(F.col("block") > 0).select("system_id").distinct())
    members = members.drop("block")
    if divided.count:
        whole, bordered = (
            lookup(members, divided, ["system_id"], how)
            for how in ("left_anti", "left_semi")
        )
        members = whole.unionByName(_refine_zones_distributed(bordered))
    return _with_centres(members).select(
        "row_id",
        "system_id",
        "zone_id",
        "centre_lat",
        "centre_lon",
        F.col("own_km").alias("distance_km"),
    )


def _partition_into_blocks(stations: DataFrame, block_size: int) -> DataFrame:
    along_curve = stations.withColumn("curve", z_order(F.col("lat"), F.col("lon")))
    numbered = timeline.Timeline.of(
        along_curve, ["system_id"], ["curve", "row_id"]
    ).add(number=timeline.row_number())
    blocks = numbered.rows.select(
        *_MEMBER_COLUMNS, F.floor((F.col("number") - 1) / block_size).alias("block")
    )
    # Left as they are, the blocks of one system would count as already grouped, and share one task.
    return blocks.repartition("system_id", "block")


def _assign_zones_per_block(stations: DataFrame, stations_per_zone: int) -> DataFrame:
    """Add ``zone``, a label that is unique over all blocks, by zoning each block within one task."""

    def zone_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_id")
        vectors = as_matrix(block["_position"])
        zone = _bisect_into_zones(vectors, math.ceil(len(vectors) / stations_per_zone))
        zone = _refine_zones_locally(
            vectors, block["lat"].to_numpy(), block["lon"].to_numpy(), zone
        )
        return block.select([*_MEMBER_COLUMNS, "block"]).append_column(
            "zone", block["row_id"].take(zone)
        )

    blocks = stations.select("*", position("lat", "lon")).groupBy("system_id", "block")
    schema = "row_id bigint, system_id bigint, lat double, lon double, block bigint, zone bigint"
    return materialize(blocks.applyInArrow(zone_block, schema))


def _bisect_into_zones(vectors: np.ndarray, zones: int) -> np.ndarray:
    """Starting zones of nearly equal size, from halving along the widest axis again and again."""
    zone = np.zeros(len(vectors), np.int64)
    if zones > 1:
        along = np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()], kind="stable")
        lower, upper = np.split(along, [len(along) * (zones // 2) // zones])
        zone[lower] = _bisect_into_zones(vectors[lower], zones // 2)
        zone[upper] = zones // 2 + _bisect_into_zones(
            vectors[upper], zones - zones // 2
        )
    return zone


def _refine_zones_locally(
    vectors: np.ndarray, lat: np.ndarray, lon: np.ndarray, zone: np.ndarray
) -> np.ndarray:
    """Move the stations of one block to their nearest centres until none wants to move."""
    while True:
        x, y, z = (np.bincount(zone, axis) for axis in vectors.T)
        north, east = np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)
        centres = np.column_stack(
            [np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)]
        )
        best = KdTree(centres).closest(vectors)
        own_km, best_km = (
            great_circle_km(lat, lon, *np.degrees([north[to], east[to]]))
            for to in (zone, best)
        )
        gain = own_km - best_km
        moving = gain > _MIN_IMPROVEMENT_KM
        by_gain = np.lexsort((gain, zone))
        moving[by_gain[np.unique(zone[by_gain], return_index=True)[1]]] = False
        if not moving.any():
            return zone
        zone = np.where(moving, best, zone)


def _refine_zones_distributed(members: DataFrame) -> DataFrame:
    """The passes of :func:`_settle` as joins, over systems of any size.

    A station that was content stays so until its own centre moves or another comes nearer. So after the first pass only
    the stations of changed zones look at all centres; the others look at the centres that have moved.
    """
    zone = Window.partitionBy("zone")
    members = members.withColumn("restless", F.lit(True))
    while True:
        placed = materialize(
            _with_centres(members).withColumn("changed", F.max("restless").over(zone))
        )
        scopes = F.when(F.col("changed"), F.lit([True, False])).otherwise(F.lit([True]))
        centres = placed.where("row_id = zone_id").withColumn(
            "changed", F.explode(scopes)
        )
        scope = F.xxhash64("system_id", "changed").alias("scope")
        sites = centres.select(
            "zone",
            scope,
            F.col("centre_lat").alias("lat"),
            F.col("centre_lon").alias("lon"),
        )
        offers = nearest_join(
            placed.select("row_id", "lat", "lon", scope), sites, ["zone"], group="scope"
        )
        offers = offers.select(
            "row_id", F.col("site.zone").alias("best"), "distance_km"
        ).hint("merge")
        gain = F.greatest(F.col("own_km") - F.col("distance_km"), F.lit(0.0))
        # Gains are compared in millimetres, so that the order of summation cannot decide who stays.
        stays = F.min_by("row_id", F.struct(F.rint(gain * 1e6), "row_id")).over(
            zone
        ) == F.col("row_id")
        decided = placed.join(offers, "row_id", "left").withColumn(
            "moving", (gain > _MIN_IMPROVEMENT_KM) & ~stays
        )
        decided = decided.withColumn("restless", F.max("moving").over(zone))
        new_zone = (
            F.when(F.col("moving"), F.col("best"))
            .otherwise(F.col("zone"))
            .alias("zone")
        )
        members = materialize(decided.select(*_MEMBER_COLUMNS, new_zone, "restless"))
        if members.where("restless").isEmpty():
            return members.drop("restless")


def _with_centres(members: DataFrame) -> DataFrame:
    lat, lon = spherical_centroid(F.col("lat"), F.col("lon"))
    centres = members.groupBy("zone").agg(
        F.min("row_id").alias("zone_id"),
        lat.alias("centre_lat"),
        lon.alias("centre_lon"),
    )
    own_km = haversine_km(
        F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon")
    )
    return members.join(centres.hint("merge"), "zone").withColumn("own_km", own_km)
