"""Accuracy metrics for hash-based duplicate image detection.

Each metric hashes the images once, joins only IDs and hashes, and aggregates pairs into a histogram
of at most 257 distances before any ranking or cumulative sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    zip_with,
)

from pixelkin.functions.encoding import HASH_BITS, hash_distance
from pixelkin.functions.hashing import (
    FAST,
    STANDARD,
    Hasher,
    edited_hashes,
    image_hashes,
)
from pixelkin.functions.images import DEFAULT_MAX_SIDE, EDITS, is_valid_image
from pixelkin.operators.bits import consensus_hashes
from pixelkin.operators.crowds import linking_edges, assign_node_ids, with_components
from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.hashing import hash_images, hash_images_multi
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

PROFILE_HASHERS = {"standard": STANDARD, "fast": FAST}


def join_pairs(pairs: DataFrame, per_image: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``per_image`` on both ``image_a`` and ``image_b``, suffixing its columns with ``_a`` and ``_b``."""
    per_image = materialize(per_image, "per-image")
    base_names = ["image" if name == "image_id" else name for name in per_image.columns]
    joined = pairs
    for side in "ab":
        lookup = per_image.toDF(*(f"{name}_{side}" for name in base_names))
        joined = join_lookup(joined, lookup, [f"image_{side}"], how, sampled=pairs)
    return joined


def _explode_distances(
    names: Sequence, hashes_a: Column | str, hashes_b: Column | str
) -> Column:
    """Explode two hash arrays into one ``(name, distance)`` row per array position."""
    return explode(
        map_from_arrays(lit(list(names)), zip_with(hashes_a, hashes_b, hash_distance))
    )


def pair_distances(
    pairs: DataFrame,
    images: DataFrame,
    hashers: Mapping[str | int, Hasher],
    key_col: str,
) -> DataFrame:
    """Return ``(is_same, fold, <key_col>, distance)`` for each hasher and each labelled pair of valid images."""
    hashed = hash_images_multi(
        images.select("image_id", "image"), list(hashers.values())
    )
    labelled = join_pairs(pairs.filter("is_same IS NOT NULL"), hashed)
    return labelled.select(
        "is_same",
        "fold",
        _explode_distances(hashers, "hashes_a", "hashes_b").alias(key_col, "distance"),
    )


def fill_missing_thresholds(
    counts: DataFrame, key_col: str, key_values: Sequence
) -> DataFrame:
    """Zero-fill ``(<key_col>, distance, ...)`` counts so each key has one row per ``threshold`` from 0 to 256."""
    grid = counts.sparkSession.range(HASH_BITS + 1, numPartitions=1)
    grid = grid.select(
        explode(lit(list(key_values))).alias(key_col), expr("int(id) AS distance")
    )
    return (
        grid.join(counts, [key_col, "distance"], "left")
        .fillna(0)
        .withColumnRenamed("distance", "threshold")
    )


def _distance_histogram(
    distances: DataFrame, key_col: str, key_values: Sequence
) -> DataFrame:
    label_counts = expr("count_if(is_same) AS same"), expr(
        "count_if(NOT is_same) AS different"
    )
    return fill_missing_thresholds(
        distances.groupBy(key_col, "distance").agg(*label_counts), key_col, key_values
    )


def accuracy_curve(
    pairs: DataFrame, images: DataFrame, hashers: Mapping[str, Hasher] = PROFILE_HASHERS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each inclusive distance threshold."""
    histogram = _distance_histogram(
        pair_distances(pairs, images, hashers, "profile"), "profile", hashers
    )
    running_window = "OVER (PARTITION BY profile ORDER BY threshold)"
    total_window = "OVER (PARTITION BY profile)"
    confusion = histogram.selectExpr(
        "profile",
        "threshold",
        f"sum(same) {running_window} AS true_pos",
        f"sum(different) {running_window} AS false_pos",
        f"sum(same) {total_window} - sum(same) {running_window} AS false_neg",
        f"sum(different) {total_window} - sum(different) {running_window} AS true_neg",
    )
    return confusion.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS pair_precision",
        "try_divide(true_pos, true_pos + false_neg) AS pair_recall",
    )


def separation_metrics(
    pairs: DataFrame,
    images: DataFrame,
    hashers: Mapping[str | int, Hasher],
    key_col: str,
) -> DataFrame:
    """Compute each hasher's ROC AUC and its mean distances for matching and non-matching pairs."""
    histogram = _distance_histogram(
        pair_distances(pairs, images, hashers, key_col), key_col, hashers
    )
    same_and_closer = f"sum(same) OVER (PARTITION BY {key_col} ORDER BY threshold) - same / 2 AS same_and_closer"
    metrics = (
        "sum(same) AS same_pairs",
        "sum(different) AS different_pairs",
        "try_divide(sum(same * threshold), sum(same)) AS mean_same",
        "try_divide(sum(different * threshold), sum(different)) AS mean_different",
        "try_divide(sum(different * same_and_closer), double(sum(same)) * sum(different)) AS auc",
    )
    return (
        histogram.selectExpr("*", same_and_closer)
        .groupBy(key_col)
        .agg(*map(expr, metrics))
    )


def profile_agreement(images: DataFrame) -> DataFrame:
    """Summarize the distance between each image's standard and fast hashes, grouped by shape and size."""
    categorized = images.selectExpr(
        "image",
        """CASE WHEN image.height = image.width THEN 'square'
                WHEN image.height > image.width THEN 'portrait' ELSE 'landscape' END AS shape""",
        f"greatest(image.height, image.width) > {DEFAULT_MAX_SIDE} AS oversized",
    )
    hashed = hash_images_multi(categorized, [STANDARD, FAST])
    distances = hashed.withColumn(
        "distance", hash_distance(expr("hashes[0]"), expr("hashes[1]"))
    )
    return distances.groupBy("shape", "oversized").agg(
        count("*").alias("images"),
        expr("count_if(distance = 0) AS equal_hashes"),
        F.min("distance").alias("min_distance"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def edit_robustness(
    images: DataFrame,
    edits: Sequence[str] = tuple(EDITS),
    hashers: Mapping[str, Hasher] = PROFILE_HASHERS,
    radius: int = EDIT_RADIUS,
) -> DataFrame:
    """Summarize the hash distance between original and edited images, per edit and profile.

    Edited images are hashed in the task that creates them, so their pixels are never shuffled.
    """
    hasher_list = list(hashers.values())
    edit_cols = [
        edited_hashes("image", edit, hasher_list).alias(edit) for edit in edits
    ]
    hashed = images.filter(is_valid_image("image")).select(
        image_hashes("image", hasher_list).alias("original"), *edit_cols
    )
    unpivoted = hashed.unpivot("original", list(edits), "edit", "copy")
    distances = unpivoted.select(
        "edit",
        _explode_distances(hashers, "original", "copy").alias("profile", "distance"),
    )
    return distances.groupBy("edit", "profile").agg(
        count("*").alias("images"),
        expr(f"count_if(distance <= {radius}) AS still_matched"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def distances_to_consensus(members: DataFrame) -> DataFrame:
    """Add each family's ``members`` count and ``consensus_hash``, and each row's ``distance`` from that hash."""
    joined = join_lookup(
        members, consensus_hashes(members, ["family_id"]), ["family_id"]
    )
    return joined.withColumn("distance", hash_distance("hash", "consensus_hash"))


def family_dispersion(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each labelled family's consensus hash and summarize its members' distances from that hash."""
    families = labels.filter("family_id IS NOT NULL").select("image_id", "family_id")
    members = hash_images(images.select("image_id", "image"), on_error="drop").join(
        families, "image_id"
    )
    distances = distances_to_consensus(materialize(members, "members"))
    return distances.groupBy("family_id", "members", "consensus_hash").agg(
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        expr("min_by(image_id, struct(-distance, image_id)) AS farthest_image_id"),
    )


def cluster_accuracy(
    images: DataFrame, labels: DataFrame, thresholds: Sequence[int] = (0, 7, 15, 31)
) -> DataFrame:
    """Cluster the images at each distance threshold and score the clusters against the labelled families.

    All thresholds are clustered together, in a single graph with one layer per threshold. Pair counts are
    derived from group sizes, so image pairs are never enumerated.
    """
    hashed = hash_images(images.select("image_id", "image"), on_error="drop")
    labelled = hashed.join(labels.select("image_id", "family_id"), "image_id", "left")
    hash_counts = materialize(
        labelled.groupBy("hash", "family_id").agg(count("*").alias("images")), "copies"
    )
    hashes = assign_node_ids(hash_counts.select("hash").distinct())

    def build_layer_edges(layer: int, threshold: int) -> DataFrame:
        endpoints = [
            f"{node_col} * {len(thresholds)} + {layer} AS {node_col}"
            for node_col in ("node_a", "node_b")
        ]
        return linking_edges(hashes, threshold).selectExpr(*endpoints)

    layers = posexplode(lit(list(thresholds))).alias("layer", "max_distance")
    edges = reduce(
        DataFrame.union,
        (
            build_layer_edges(layer, threshold)
            for layer, threshold in enumerate(thresholds)
        ),
    )
    nodes = hashes.select("*", layers).selectExpr(
        "hash", "max_distance", f"node * {len(thresholds)} + layer AS node"
    )
    contingency = (
        with_components(nodes, edges)
        .join(hash_counts, "hash")
        .groupBy("max_distance", "component", "family_id")
    )
    contingency = contingency.agg(
        expr("sum(if(family_id IS NULL, 0, images)) AS labelled")
    )

    # Grouping level 1 is per cluster, level 2 is per family, and level 0 is per cluster-family intersection.
    groups = contingency.groupingSets(
        [
            ("max_distance", "component", "family_id"),
            ("max_distance", "component"),
            ("max_distance", "family_id"),
        ],
        "max_distance",
        "component",
        "family_id",
    ).agg(
        expr("grouping_id() AS level"),
        expr("sum(labelled) * (sum(labelled) - 1) div 2 AS pairs"),
    )
    totals = groups.groupBy("max_distance").agg(
        expr("count_if(level = 1) AS clusters"),
        expr("sum(pairs) FILTER (WHERE level = 1) AS cluster_pairs"),
        expr("sum(pairs) FILTER (WHERE level = 2) AS family_pairs"),
        expr("sum(pairs) FILTER (WHERE level = 0) AS correct_pairs"),
    )
    all_thresholds = (
        images.sparkSession.range(1, numPartitions=1).select(layers).drop("layer")
    )
    filled_totals = all_thresholds.join(totals, "max_distance", "left").fillna(0)
    return filled_totals.selectExpr(
        "*",
        "try_divide(correct_pairs, cluster_pairs) AS pair_precision",
        "try_divide(correct_pairs, family_pairs) AS pair_recall",
    )
