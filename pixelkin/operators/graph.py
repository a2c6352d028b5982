"""Connected components of large graphs.

Edges are undirected and given as two ``bigint`` columns, ``node_a`` and ``node_b``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelkin.functions.batches import coalesce_batches
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, ship_package

EDGES_PER_TASK = 2_000_000


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the smallest node in its connected component, using in-memory union-find."""
    nodes, endpoints = np.unique(
        [edges[name].to_numpy() for name in ("node_a", "node_b")], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _contract_to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each task's edges into star graphs with the same connectivity, one row per node."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_local_components, coalesce_batches(batches, edges_per_task))

    return edges.select("node_a", "node_b").mapInArrow(
        contract_batches, "node bigint, root bigint"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge. A component's ID is its smallest node.

    Edges are contracted into star graphs map-side, so clusters shrink before any shuffle.
    A node assigned to several roots links those roots, which gives a much smaller graph to
    solve the same way. Unlike label propagation, long chains do not add iterations.
    """
    ship_package(edges.sparkSession)
    levels = []
    while True:
        # A retried task may pick different roots, so materialize the stars before shuffling on them.
        stars_df = materialize(_contract_to_stars(edges, edges_per_task), "stars")
        min_root = F.min("root").over(Window.partitionBy("node"))
        levels.append(materialize(stars_df.withColumn("component", min_root), "level"))
        edges = (
            levels[-1]
            .filter("root != component")
            .selectExpr("root AS node_a", "component AS node_b")
        )
        edge_count = edges.count()
        if edge_count <= edges_per_task:
            break
        edges = edges.distinct().repartitionByRange(
            math.ceil(edge_count / edges_per_task), "node_a", "node_b"
        )

    components_df = _contract_to_stars(
        edges.distinct().repartition(1), edges_per_task
    ).toDF("node", "component")
    for stars_df in reversed(levels):
        mapping_df = materialize(
            components_df.toDF("component", "merged"), "components"
        )
        members_df = join_lookup(
            stars_df.filter("root = component").drop("root"),
            mapping_df,
            ["component"],
            "left",
        )
        components_df = members_df.selectExpr(
            "node", "nvl(merged, component) AS component"
        ).distinct()
    return components_df
