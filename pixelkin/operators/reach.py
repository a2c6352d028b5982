"""Multi-hop search for hashes that are transitively similar to watchlist entries."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pixelkin.functions.batches import hashes_to_byte_matrix
from pixelkin.operators.crowds import (
    min_neighbour_values,
    linking_edges,
    assign_node_ids,
    with_components,
)
from pixelkin.operators.duplicates import COPY_RADIUS
from pixelkin.operators.records import IMAGE_COLUMNS, hash_counts, get_valid_entries
from pixelkin.operators.skew import ROWS_PER_SPLIT, join_lookup
from pixelkin.runtime import materialize, ship_package


def _bfs_cluster(cluster: pa.Table, first_hop: int, radius: int) -> pa.Table:
    """Run a breadth-first search on one small cluster. Hashes at ``first_hop`` must already have an ``entry_id``."""
    cluster = cluster.sort_by("entry_id")
    words = np.ascontiguousarray(
        hashes_to_byte_matrix(cluster["hash"]).view(np.uint64).T
    )
    queue = [
        (row, first_hop, entry_id)
        for row, entry_id in enumerate(cluster["entry_id"].drop_null().to_pylist())
    ]
    unvisited, unvisited_words = (
        np.arange(len(queue), len(cluster)),
        words[:, len(queue) :],
    )
    # The queue stays sorted by (hops, entry_id), so the first visit to a hash assigns the correct values.
    for row, hops, entry_id in queue:
        is_near = (
            np.bitwise_count(unvisited_words ^ words[:, [row]]).sum(
                axis=0, dtype=np.uint16
            )
            <= radius
        )
        if is_near.any():
            queue.extend(
                (neighbour, hops + 1, entry_id) for neighbour in unvisited[is_near]
            )
            unvisited, unvisited_words = unvisited[~is_near], unvisited_words.compress(
                ~is_near, axis=1
            )
    rows, hops, entry_ids = map(list, zip(*queue))
    return pa.table(
        {
            "node": cluster["node"].take(rows),
            "hops": pa.array(hops, pa.int32()),
            "entry_id": entry_ids,
        }
    )


def _bfs_clusters(members: DataFrame, first_hop: int, radius: int) -> DataFrame:
    def run_bfs(cluster: pa.Table) -> pa.Table:
        return _bfs_cluster(cluster, first_hop, radius)

    clusters = members.selectExpr(
        "component", "node", "unhex(hash) AS hash", "entry_id"
    ).groupBy("component")
    return clusters.applyInArrow(run_bfs, "node bigint, hops int, entry_id bigint")


def _expand_frontier(
    frontier: DataFrame, unvisited: DataFrame, radius: int
) -> DataFrame:
    """Label ``unvisited`` hashes with their ``component`` among themselves and the lowest ``entry_id`` one hop away."""
    unvisited = unvisited.select("node", *IMAGE_COLUMNS)
    seeds = min_neighbour_values(
        unvisited, frontier, "entry_id", radius, ["profile"]
    ).drop("distance")
    clustered = with_components(
        unvisited, linking_edges(unvisited, radius, ["profile"])
    )
    return materialize(clustered.join(seeds, "node", "left"), "members")


def watchlist_reach(
    log: DataFrame,
    watchlist: DataFrame,
    radius: int = COPY_RADIUS,
    hashes_per_task: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return every logged hash reachable from a watchlist hash in hops of up to ``radius`` bits.

    ``hops`` is the shortest path length, and ``entry_id`` is the lowest entry with a path of that length.

    Each iteration advances one hop with a distributed join, clusters the unvisited hashes, and fully
    traverses every cluster of up to ``hashes_per_task`` hashes, regardless of its depth. A dense cluster of
    near-duplicates is exhausted within a few hops, after which the hashes attached to it form small clusters.
    """
    ship_package(log.sparkSession)
    nodes = assign_node_ids(hash_counts(log))
    is_large = col("size") > hashes_per_task
    frontier = get_valid_entries(watchlist)
    unvisited = nodes
    results = []
    for hop in count(1):
        members = _expand_frontier(frontier, unvisited, radius)
        clusters = members.groupBy("component").agg(
            F.count("*").alias("size"), F.count("entry_id").alias("starts")
        )
        reached_clusters = materialize(
            clusters.filter("starts > 0").drop("starts"), "touched"
        )
        members = join_lookup(members, reached_clusters, ["component"])
        results.append(_bfs_clusters(members.filter(~is_large), hop, radius))
        if reached_clusters.filter(is_large).isEmpty():
            break
        large_clusters = materialize(members.filter(is_large), "large")
        frontier = large_clusters.filter("entry_id IS NOT NULL")
        unvisited = large_clusters.filter("entry_id IS NULL")
        results.append(frontier.select("node", lit(hop).alias("hops"), "entry_id"))
    return nodes.join(reduce(DataFrame.union, results), "node").select(
        *IMAGE_COLUMNS, "hops", "entry_id", "records"
    )
