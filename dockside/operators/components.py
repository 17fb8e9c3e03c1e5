"""Connected components by iterative local contraction.

Each task computes the components of its own edges, every node is merged into the connected node with the lowest
random priority, and the process repeats on the contracted graph. This takes a logarithmic number of iterations
for both path and star graphs (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.operators.skew import lookup
from dockside.session import LINKS_PER_TASK, materialize


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node_col`` value.

    ``edges`` has two columns of node ids. The label is one of the component's nodes, not necessarily the smallest.
    """
    labels = _compute_component_labels(edges.toDF("a", "b")).toDF(node_col, "component")
    return lookup(df, labels, [node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` in memory with the smallest node reachable via the edges ``(a[i], b[i])``."""
    root = np.arange(num_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every node that has an edge to another node."""
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    for seed in itertools.count():
        non_loop_edges = edges.where(F.col("a") != F.col("b"))
        edges = materialize(
            non_loop_edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
        num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK.of(edges)))
        priorities = {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in "ab"
        }
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        stars = partitioned.withColumns(priorities).mapInArrow(
            _contract_to_stars, f"node {node_type}, root {node_type}, priority bigint"
        )
        if num_partitions == 1:
            break
        stars = materialize(stars)
        mappings.append(
            materialize(
                stars.groupBy("node").agg(F.min_by("root", "priority").alias("root"))
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(
                stars.select("node", "root").toDF("a", "b"), "a", mappings[-1]
            ),
            "b",
            mappings[-1],
        )
    labels = materialize(stars.select("node", "root"))
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "root", labels))
    return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(column, "_target"), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the lowest-priority node in its component."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    edges = pa.Table.from_batches(buffered_batches)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[codes], 2)
    roots = priority_order[local_connected_components(len(priority), a, b)]
    nodes = endpoints.dictionary
    yield pa.record_batch(
        {
            "node": nodes.take(priority_order),
            "root": nodes.take(roots),
            "priority": priority[roots],
        }
    )
