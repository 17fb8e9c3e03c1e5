"""Spatial clustering: connected components of points linked within a distance threshold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.geo import chord_length
from dockside.operators.components import label_components, local_connected_components
from dockside.operators.skew import lookup
from dockside.operators.spatial.kdtree import KdTree
from dockside.operators.spatial.tiles import as_matrix, position, search_tiles
from dockside.session import materialize


def find_spatial_clusters(
    df: DataFrame, id_col: str, radius_km: float, group_col: str | None = None
) -> DataFrame:
    """Add a cluster label, ``island``, and the number of ``neighbours`` within ``radius_km``.

    Rows share a cluster if they are transitively connected by distances of at most ``radius_km``. ``id_col`` is a
    unique integer column, and each cluster is labelled with the id of one of its rows. If ``group_col``, an integer
    column, is given, only rows in the same group are connected. Neighbour pairs are never materialized: a task
    emits one count and one edge per location, regardless of point density.
    """
    location_keys = ["lat", "lon"] if group_col is None else [group_col, "lat", "lon"]
    locations_df = materialize(
        df.groupBy(*location_keys).agg(
            F.min(id_col).cast("long").alias("node"), F.count("*").alias("rows")
        )
    )
    points_df = locations_df.select("node", "rows", position("lat", "lon", group_col))
    chord_radius = chord_length(radius_km)
    edges_df = materialize(
        search_tiles(
            points_df,
            points_df,
            None,
            chord_radius,
            lambda queries, tile: _link_tile_neighbours(queries, tile, chord_radius),
            "node bigint, linked_to bigint, rows_in_reach bigint",
        )
    )
    neighbour_counts_df = edges_df.groupBy("node").agg(
        (F.sum("rows_in_reach") - 1).alias("neighbours")
    )
    components_df = label_components(
        locations_df.join(neighbour_counts_df, "node"),
        "node",
        edges_df.select("node", "linked_to"),
    )
    clusters_df = components_df.select(
        *location_keys, F.col("component").alias("island"), "neighbours"
    )
    return lookup(df, clusters_df, location_keys).select(
        *df.columns, "island", "neighbours"
    )


def _link_tile_neighbours(
    queries: pa.Table, tile: pa.Table, chord_radius: float
) -> pa.Table:
    """Count the tile's rows within the radius of each query point, and link each node to its local component's root."""
    tree = KdTree(as_matrix(tile["_position"]))
    num_sites = tile.num_rows
    num_queries = queries.num_rows
    row_prefix_sums = np.concatenate(
        [[0], tile["rows"].to_numpy()[tree.order].cumsum()]
    )
    rows_in_radius = np.zeros(num_sites + num_queries, np.int64)
    coverage_deltas = np.zeros(num_sites, np.int64)
    edges = []
    for query_idx, start, stop in tree.ranges_within(
        as_matrix(queries["_position"]), chord_radius
    ):
        np.add.at(
            rows_in_radius,
            num_sites + query_idx,
            row_prefix_sums[stop] - row_prefix_sums[start],
        )
        # A query point connects its whole range, so link it to the first site and each site to the next.
        edges.append((num_sites + query_idx, start))
        np.add.at(coverage_deltas, start, 1)
        np.add.at(coverage_deltas, stop - 1, -1)
    linked_to_next = np.flatnonzero(coverage_deltas.cumsum())
    src, dst = map(np.concatenate, zip(*edges, (linked_to_next, linked_to_next + 1)))
    nodes = np.concatenate(
        [tile["node"].to_numpy()[tree.order], queries["node"].to_numpy()]
    )
    linked_to = nodes[local_connected_components(len(nodes), src, dst)]
    edge_table = pa.table(
        {"node": nodes, "linked_to": linked_to, "rows_in_reach": rows_in_radius}
    )
    return edge_table.filter((nodes != linked_to) | (rows_in_radius > 0))
