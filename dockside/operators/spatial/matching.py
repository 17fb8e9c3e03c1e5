"""Greedy matching of surplus sites to deficit sites, shortest distance first.

Processing all pairs in distance order gives the same result as repeatedly matching mutual nearest neighbours
in any order. The latter needs only nearest-neighbour searches, so the full set of pairs is never materialized.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.geo import EARTH_RADIUS_KM
from dockside.operators.skew import lookup, measure
from dockside.operators.spatial.islands import find_spatial_clusters
from dockside.operators.spatial.kdtree import great_circle_km
from dockside.operators.spatial.nearest import nearest_join
from dockside.operators.timeline import Timeline, row_number
from dockside.session import SITES_PER_TASK, materialize

_SITE_COLUMNS = ("row_id", "area", "lat", "lon", "balance")
_MOVE_SCHEMA = "giver bigint, taker bigint, amount bigint, distance_km double"
_MOVE_ARROW_SCHEMA = pa.schema(
    {
        "giver": pa.int64(),
        "taker": pa.int64(),
        "amount": pa.int64(),
        "distance_km": pa.float64(),
    }
)


def match_nearest_first(sites: DataFrame, within_km: float) -> DataFrame:
    """Return moves (``giver``, ``taker``, ``amount``, ``distance_km``) between sites in the same ``area``.

    Each site has a unique ``row_id``, ``lat``, ``lon`` and a ``balance``: positive for a surplus, negative for
    a deficit. Pairs at most ``within_km`` apart are matched in order of distance, then giver and taker
    ``row_id``. Each move transfers the smaller of the remaining surplus and deficit.

    An area that fits in one task is matched locally. Larger areas are split into independent spatial clusters, and
    clusters that are still too large are reduced iteratively until they fit. Where givers and takers are interspersed,
    each pass resolves a fraction of all sites. Where they are separated, it resolves about one task's worth of
    sites along the boundary.
    """
    sites = materialize(sites.where(F.col("balance") != 0).select(*_SITE_COLUMNS))
    move_dfs = []
    for iteration in itertools.count():
        large_areas = measure(
            sites.groupBy("area")
            .count()
            .where(F.col("count") > SITES_PER_TASK.of(sites))
            .select("area")
        )
        if not large_areas.count:
            return reduce(
                DataFrame.unionByName, move_dfs, _match_within_areas(sites, within_km)
            )
        move_dfs.append(
            _match_within_areas(
                lookup(sites, large_areas, ["area"], "left_anti"), within_km
            )
        )
        sites = lookup(sites, large_areas, ["area"], "left_semi")
        if iteration:
            moves_df, sites = _run_matching_pass(sites, within_km)
            move_dfs.append(moves_df)
        else:
            sites = find_spatial_clusters(
                sites, "row_id", within_km, "area"
            ).withColumn("area", F.col("island"))
        sites = materialize(sites.select(*_SITE_COLUMNS))


def _run_matching_pass(
    sites: DataFrame, within_km: float
) -> tuple[DataFrame, DataFrame]:
    """Run one matching pass and return its moves and the sites that may still be matched.

    All mutual nearest neighbours are matched first. One task per area then takes the frontier (the sites closest to a
    partner) and matches every pair in it that is closer together than either site is to any partner outside it.
    """
    nearest_df = materialize(
        _find_nearest_partners(sites, sites, within_km).withColumn(
            "partner", F.col("site.row_id")
        )
    )
    reversed_df = (
        nearest_df.select("partner", "row_id", F.lit(True))
        .toDF("row_id", "partner", "mutual")
        .hint("merge")
    )
    amount = F.when(F.col("mutual"), F.least(F.abs("balance"), F.abs("site.balance")))
    paired_df = materialize(
        nearest_df.join(reversed_df, ["row_id", "partner"], "left").withColumn(
            "amount", amount
        )
    )
    mutual_moves_df = paired_df.where("mutual AND balance > 0").select(
        "row_id", "partner", "amount", "distance_km"
    )

    remaining_df = _update_balances(paired_df).select(*_SITE_COLUMNS, "distance_km")
    ranked_df = (
        Timeline.of(remaining_df, ["area"], ["distance_km", "row_id"])
        .add(rank=row_number())
        .rows
    )
    ranked_df = materialize(
        ranked_df.select(
            *_SITE_COLUMNS,
            (F.col("rank") <= SITES_PER_TASK.of(sites)).alias("in_front")
        )
    )
    frontier_df = ranked_df.where("in_front")
    nearest_outside_df = _find_nearest_partners(
        frontier_df, ranked_df.where("NOT in_front"), within_km
    )
    distance_bounds_df = nearest_outside_df.select(
        "row_id", F.col("distance_km").alias("outside_km")
    ).hint("merge")
    frontier_moves_df = materialize(
        _match_within_areas(
            frontier_df.join(distance_bounds_df, "row_id", "left"), within_km
        )
    )
    site_amounts_df = frontier_moves_df.select(
        F.explode(F.array("giver", "taker")).alias("row_id"), "amount"
    )
    site_amounts_df = (
        site_amounts_df.groupBy("row_id")
        .agg(F.sum("amount").alias("amount"))
        .hint("merge")
    )
    return frontier_moves_df.union(mutual_moves_df), _update_balances(
        ranked_df.join(site_amounts_df, "row_id", "left")
    )


def _find_nearest_partners(
    sites: DataFrame, candidates: DataFrame, within_km: float
) -> DataFrame:
    """Join each site to the nearest candidate in its area with an opposite-sign balance, dropping unmatched sites."""
    queries_df = sites.select(
        *_SITE_COLUMNS, F.xxhash64("area", F.col("balance") > 0).alias("market")
    )
    candidates_df = candidates.select(
        *_SITE_COLUMNS, F.xxhash64("area", F.col("balance") < 0).alias("market")
    )
    return nearest_join(
        queries_df, candidates_df, ["row_id"], within_km=within_km, group="market"
    )


def _update_balances(sites: DataFrame) -> DataFrame:
    amount = F.coalesce("amount", F.lit(0))
    new_balance = F.col("balance") + F.when(F.col("balance") > 0, -amount).otherwise(
        amount
    )
    return sites.withColumn("balance", new_balance).where(F.col("balance") != 0)


def _match_within_areas(sites: DataFrame, within_km: float) -> DataFrame:
    return sites.groupBy("area").applyInArrow(
        lambda area: _match_area(area, within_km), _MOVE_SCHEMA
    )


def _match_area(area: pa.Table, within_km: float) -> pa.Table:
    """Match the sites of one area by following nearest-neighbour chains until they reach a mutual pair.

    If a site's nearest partner may be outside this task (``outside_km`` away), the whole chain to it is deferred.
    """
    area = area.sort_by("lat")
    row_id, lat, lon = (area[name].to_numpy() for name in ("row_id", "lat", "lon"))
    balance = area["balance"].to_numpy().copy()
    lat_radius = math.degrees(within_km / EARTH_RADIUS_KM) * 1.001
    band_start = np.searchsorted(lat, lat - lat_radius)
    band_stop = np.searchsorted(lat, lat + lat_radius, side="right")
    outside_km = np.full(len(area), math.inf)
    if "outside_km" in area.column_names:
        outside_km = area["outside_km"].fill_null(math.inf).to_numpy() * (1 - 1e-9)
    is_deferred, moves = np.zeros(len(area), bool), []
    for start in range(len(balance)):
        chain = [start]
        while chain:
            site = chain[-1]
            if not balance[site]:
                chain.pop()
                continue
            candidates = band_start[site] + np.flatnonzero(
                balance[band_start[site] : band_stop[site]] * np.sign(balance[site]) < 0
            )
            distances_km = great_circle_km(
                lat[site], lon[site], lat[candidates], lon[candidates]
            )
            nearest_km = distances_km.min(initial=math.inf)
            if is_deferred[site] or outside_km[site] <= min(nearest_km, within_km):
                is_deferred[chain] = True
                break
            if nearest_km > within_km:
                balance[site] = 0
                continue
            tied = candidates[distances_km == nearest_km]
            partner = tied[row_id[tied].argmin()]
            if len(chain) < 2 or chain[-2] != partner:
                chain.append(partner)
                continue
            giver, taker = (site, partner) if balance[site] > 0 else (partner, site)
            amount = min(balance[giver], -balance[taker])
            balance[[giver, taker]] += [-amount, amount]
            moves.append(
                {
                    "giver": row_id[giver],
                    "taker": row_id[taker],
                    "amount": amount,
                    "distance_km": nearest_km,
                }
            )
            chain.pop()
    return pa.Table.from_pylist(moves, _MOVE_ARROW_SCHEMA)
