"""Greedy selection of representatives among near-duplicate images.

Images are processed in priority order, and each is kept unless an earlier representative is within the radius.
Unlike keeping one image per cluster, this guarantees every dropped image a close replacement, even when
a long chain of edits connects dissimilar images.

The rule is sequential, but a decision depends only on earlier hashes in the same component (Blelloch,
Fineman and Shun, SPAA 2012). Each pass therefore resolves a *prefix* of every component, sized to fit
one task, which covers a typical component entirely. For larger components, joins then drop hashes close
to the new representatives and keep those that precede all their remaining neighbours. This resolves a
dense group of near-duplicates in one pass, and splits a sparse component into small ones for the next.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_distinct, expr, row_number

from pixelkin.functions.batches import hashes_to_byte_matrix
from pixelkin.operators.crowds import (
    min_neighbour_values,
    linking_edges,
    assign_node_ids,
)
from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.graph import connected_components
from pixelkin.operators.hashing import hash_images, require_image_column
from pixelkin.operators.skew import ROWS_PER_SPLIT, join_lookup
from pixelkin.runtime import materialize, ship_package

# A prefix ends at this rank in a sample of its component, which keeps its size within about a sixth of the target.
_SAMPLES_PER_PREFIX = 40


def _mark_component_prefixes(
    pending_df: DataFrame, radius: int, hashes_per_task: int
) -> DataFrame:
    """Add ``component`` (null for an isolated hash) and ``in_head``, true for hashes in their component's prefix."""
    clustered_df = pending_df.join(
        connected_components(linking_edges(pending_df, radius)), "node", "left"
    )
    members_df = materialize(clustered_df, "members")
    stride = max(1, hashes_per_task // _SAMPLES_PER_PREFIX)
    sample_df = members_df.filter(
        f"component IS NOT NULL AND xxhash64(hash) % {stride} = 0"
    )
    ranked_df = sample_df.withColumn(
        "rank", row_number().over(Window.partitionBy("component").orderBy("place"))
    )
    cutoffs_df = materialize(
        ranked_df.filter(f"rank = {_SAMPLES_PER_PREFIX}").selectExpr(
            "component", "place AS head_end"
        ),
        "ends",
    )
    joined_df = join_lookup(members_df, cutoffs_df, ["component"], "left")
    return joined_df.selectExpr(
        *members_df.columns, "head_end IS NULL OR place <= head_end AS in_head"
    )


def _deduplicate_prefix(prefix: pa.Table, radius: int) -> pa.Table:
    """Repeatedly keep the first pending hash as the representative of all pending hashes within ``radius``."""
    prefix = prefix.sort_by("place")
    representatives = np.empty(len(prefix), np.int64)
    distances = np.empty(len(prefix), np.int32)
    pending = np.arange(len(prefix))
    words = np.ascontiguousarray(
        hashes_to_byte_matrix(prefix["bytes"]).view(np.uint64).T
    )
    while pending.size:
        hamming = np.bitwise_count(words ^ words[:, :1]).sum(axis=0, dtype=np.uint16)
        is_match = hamming <= radius
        representatives[pending[is_match]], distances[pending[is_match]] = (
            pending[0],
            hamming[is_match],
        )
        pending = pending[~is_match]
        words = words.compress(~is_match, axis=1)
    return pa.table(
        {
            "hash": prefix["hash"],
            "keeper": prefix["place"].take(representatives),
            "distance": distances,
        }
    )


def _deduplicate_prefixes(prefixes_df: DataFrame, radius: int) -> DataFrame:
    def deduplicate_group(prefix: pa.Table) -> pa.Table:
        return _deduplicate_prefix(prefix, radius)

    isolated_df = prefixes_df.filter("component IS NULL").selectExpr(
        "hash", "place AS keeper", "0 AS distance"
    )
    connected_df = prefixes_df.filter("component IS NOT NULL").selectExpr(
        "component", "hash", "unhex(hash) AS bytes", "place"
    )
    assigned_df = connected_df.groupBy("component").applyInArrow(
        deduplicate_group, isolated_df.schema.toNullable()
    )
    return materialize(isolated_df.union(assigned_df), "decided")


def _match_first_representative(
    nodes_df: DataFrame, representatives_df: DataFrame, radius: int
) -> DataFrame:
    """Add the minimum ``keeper`` within ``radius`` bits and its ``distance``, or nulls if there is no match."""
    return materialize(
        nodes_df.join(
            min_neighbour_values(nodes_df, representatives_df, "keeper", radius),
            "node",
            "left",
        ),
        "in-reach",
    )


def select_representatives(
    hashes: DataFrame, radius: int, hashes_per_task: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Return ``(hash, keeper, distance)`` for distinct hashes, each with a unique sort key in ``place``.

    ``keeper`` is the ``place`` of the first representative within ``radius`` bits, so ``distance`` is 0 only for
    representatives. ``hashes_per_task`` only controls how the work is split and does not affect the result.
    """
    ship_package(hashes.sparkSession)
    nodes_df = assign_node_ids(hashes.select("hash", "place"))
    assignments = []

    def filter_unmatched(pending_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        matches_df = _match_first_representative(
            pending_df, assignments_df.filter("distance = 0"), radius
        )
        return matches_df.filter("distance IS NULL").select(*nodes_df.columns)

    pending_df = nodes_df
    while True:
        members_df = _mark_component_prefixes(pending_df, radius, hashes_per_task)
        assignments.append(_deduplicate_prefixes(members_df.filter("in_head"), radius))
        suffixes_df = materialize(
            members_df.filter("NOT in_head").select(*nodes_df.columns), "tails"
        )
        if (
            suffixes_df.isEmpty()
            or (pending_df := filter_unmatched(suffixes_df, assignments[-1])).isEmpty()
        ):
            break
        first_match_df = _match_first_representative(
            pending_df, pending_df.withColumnRenamed("place", "keeper"), radius
        )
        assignments.append(
            first_match_df.filter("distance = 0").select("hash", "keeper", "distance")
        )
        pending_df = filter_unmatched(pending_df, assignments[-1])

    assigned_df = reduce(DataFrame.union, assignments)
    if assigned_df.count() == nodes_df.count():
        return assigned_df
    # Rematch the hashes dropped by a join: a later pass may have selected a representative that sorts earlier.
    unassigned_df = materialize(nodes_df.join(assigned_df, "hash", "left_anti"), "rest")
    return assigned_df.union(
        _match_first_representative(
            unassigned_df, assigned_df.filter("distance = 0"), radius
        ).select(*assigned_df.columns)
    )


def choose_images(images: DataFrame, radius: int = EDIT_RADIUS) -> DataFrame:
    """Deduplicate images, returning ``(image_id, status, kept_image_id, distance)``.

    ``status`` is ``kept``, ``dropped`` or ``invalid``. Images with more pixels take priority, with ties broken by
    the smaller ID. A kept image is its own representative, and an invalid image has none. Null or duplicate IDs
    raise ``ValueError``, since they cannot identify which row to drop.
    """
    require_image_column(images)
    sort_key = (
        "struct(-bigint(image.height) * image.width AS smallness, image_id) AS place"
    )
    hashed_df = materialize(
        hash_images(images.selectExpr("image_id", "image", sort_key)), "hashes"
    )
    if hashed_df.select(count_distinct("image_id")).first()[0] != hashed_df.count():
        raise ValueError("Every image needs an image_id of its own")
    assignments_df = select_representatives(
        hashed_df.filter("hash IS NOT NULL")
        .groupBy("hash")
        .agg(expr("min(place) place")),
        radius,
    )
    status = "CASE WHEN hash IS NULL THEN 'invalid' WHEN keeper.image_id = image_id THEN 'kept' ELSE 'dropped' END"
    joined_df = join_lookup(hashed_df, assignments_df, ["hash"], "left")
    return joined_df.selectExpr(
        "image_id",
        f"{status} AS status",
        "keeper.image_id AS kept_image_id",
        "distance",
    )
