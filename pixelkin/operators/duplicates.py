"""Exact and near-duplicate detection for the hash log and image tables.

Every operator deduplicates hashes before comparing them, so an image with millions of copies
costs no more to compare than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from pixelkin.functions.hashing import STANDARD, Hasher, reoriented_hashes
from pixelkin.functions.images import is_valid_image
from pixelkin.operators.batching import bloom_filter_by_keys
from pixelkin.operators.crowds import (
    min_neighbour_values,
    linking_edges,
    assign_node_ids,
    with_components,
)
from pixelkin.operators.hashing import hash_images
from pixelkin.operators.records import (
    IMAGE_COLUMNS,
    IMAGE_KEY,
    earliest_record,
    hash_counts,
    get_valid_deliveries,
    get_unique_valid_records,
)
from pixelkin.operators.similarity import symmetrize_pairs, near_join, near_pairs
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

# Default Hamming distance thresholds, out of 256 bits, for near duplicates and for recognisable edits.
COPY_RADIUS = 15
EDIT_RADIUS = 31


def exact_duplicate_hash_groups(log: DataFrame) -> DataFrame:
    """Return each hash recorded for at least two paths, with its counts and its earliest record."""
    records = get_unique_valid_records(log, "img_path", "feed", "hashed_at")
    groups = records.groupBy(*IMAGE_KEY).agg(
        count("*").alias("records"),
        count_distinct("img_path").alias("paths"),
        count_distinct("feed").alias("feeds"),
        earliest_record("img_path").alias("first"),
    )
    return groups.filter("paths > 1").selectExpr(
        *IMAGE_COLUMNS,
        "records",
        "paths",
        "feeds",
        "first.record_id AS first_record_id",
        "first.img_path AS first_path",
    )


def feed_overlap(log: DataFrame) -> DataFrame:
    """Compute the shared image count and Jaccard similarity of every pair of feeds with an image in common.

    Images that appear in the same set of feeds are aggregated before the set is exploded. No set is
    larger than the number of feeds, and each pair that it yields corresponds to a row of the result.
    """
    deliveries_by_image = (
        get_valid_deliveries(log).filter("feed IS NOT NULL").groupBy(*IMAGE_KEY)
    )
    feed_sets = (
        deliveries_by_image.agg(F.expr("sort_array(collect_set(feed)) AS feeds"))
        .groupBy("feeds")
        .count()
    )
    feed_sets = materialize(feed_sets, "feed-sets").selectExpr(
        "*", "posexplode(feeds) AS (place, feed_a)"
    )
    feed_sizes = feed_sets.groupBy("feed_a").agg(F.sum("count").alias("pictures_a"))
    shared_counts = (
        feed_sets.selectExpr(
            "feed_a", "explode(slice(feeds, place + 2, size(feeds))) AS feed_b", "count"
        )
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("count").alias("shared"))
    )
    feed_pairs = shared_counts.join(feed_sizes, "feed_a").join(
        feed_sizes.toDF("feed_b", "pictures_b"), "feed_b"
    )
    jaccard = "shared / (pictures_a + pictures_b - shared) AS jaccard"
    return feed_pairs.selectExpr(
        "feed_a", "feed_b", "pictures_a", "pictures_b", "shared", jaccard
    )


def near_duplicate_hash_pairs(log: DataFrame, radius: int = COPY_RADIUS) -> DataFrame:
    """Return every pair of distinct hashes in the same profile within ``radius`` bits, with their record counts."""
    return near_pairs(materialize(hash_counts(log), "hashes"), radius, ["profile"])


def find_earliest_duplicates(log: DataFrame, radius: int = COPY_RADIUS) -> DataFrame:
    """For each record, find the earliest record within ``radius`` bits, which may be the record itself."""
    records = materialize(get_unique_valid_records(log, "hashed_at", "feed"), "records")
    first_records = assign_node_ids(
        records.groupBy(*IMAGE_KEY).agg(earliest_record("feed").alias("first"))
    )
    earliest_matches = first_records.drop("first").join(
        min_neighbour_values(
            first_records, first_records, "first", radius, ["profile"]
        ),
        "node",
    )
    return join_lookup(
        records.select("record_id", *IMAGE_COLUMNS), earliest_matches, IMAGE_KEY
    ).selectExpr(
        "record_id",
        "first.record_id AS first_record_id",
        "first.feed AS first_feed",
        "distance",
        "first.record_id = record_id AS is_first",
    )


def with_cluster_names(
    hashes: DataFrame, radius: int = COPY_RADIUS, **aggregations: Column
) -> DataFrame:
    """Add a ``cluster`` column, and any per-cluster ``aggregations``, to distinct ``(profile, hash)`` rows.

    A cluster is a connected component of hashes linked within ``radius`` bits, labelled by its smallest hash.
    """
    nodes = assign_node_ids(hashes)
    members = materialize(
        with_components(nodes, linking_edges(nodes, radius, ["profile"])).drop("node"),
        "members",
    )
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"cluster": F.min("hash"), **aggregations}.items()
    )
    return join_lookup(
        members, members.groupBy("component").agg(*agg_exprs), ["component"]
    ).drop("component")


def hash_clusters(log: DataFrame, radius: int = COPY_RADIUS) -> DataFrame:
    """Return each hash with its single-linkage cluster at ``radius`` bits, labelled by the cluster's smallest hash."""
    clustered = with_cluster_names(
        hash_counts(log),
        radius,
        cluster_hashes=count("*"),
        cluster_records=F.sum("records"),
    )
    return clustered.withColumnRenamed("cluster", "cluster_hash").drop("records")


def compare_clusters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``(profile, hash, cluster, paths)`` snapshots, giving each hash's two clusters and its new ``paths``.

    ``is_merged`` is true if its new cluster contains hashes from several old clusters, and ``is_split`` if the
    hashes of its old cluster are spread across several new clusters.
    """
    old = old.selectExpr(*IMAGE_COLUMNS, "cluster AS old_cluster")
    joined = materialize(
        old.join(new.withColumnRenamed("cluster", "new_cluster"), IMAGE_KEY, "full"),
        "both-states",
    )
    flagged = joined
    for flag, cluster_column, other_column in (
        ("is_merged", "new_cluster", "old_cluster"),
        ("is_split", "old_cluster", "new_cluster"),
    ):
        # A cluster can only have merged or split if one of its hashes changed cluster label.
        candidates = bloom_filter_by_keys(
            joined, joined.filter("old_cluster != new_cluster"), [cluster_column]
        )
        changed_clusters = (
            candidates.groupBy(cluster_column, "profile")
            .agg((F.min(other_column) != F.max(other_column)).alias(flag))
            .filter(flag)
        )
        flagged = join_lookup(
            flagged,
            materialize(changed_clusters, "mixed"),
            [cluster_column, "profile"],
            "left",
            sampled=joined,
        )
    filled = flagged.fillna({"paths": 0, "is_merged": False, "is_split": False})
    return filled.select(
        *IMAGE_COLUMNS, "old_cluster", "new_cluster", "paths", "is_merged", "is_split"
    )


def exact_duplicate_image_groups(
    images: DataFrame, hasher: Hasher = STANDARD
) -> DataFrame:
    """Return each hash shared by several images. Contents are compared by digest to avoid shuffling pixel data."""
    content = "struct(image.height, image.width, image.nchannels, unhex(sha2(image.data, 256))) AS content"
    hashed = hash_images(
        images.selectExpr("image_id", "image", content), hasher, "drop"
    )
    groups = hashed.groupBy("hash").agg(
        count("*").alias("images"),
        F.min("image_id").alias("first_image_id"),
        count_distinct("content").alias("distinct_contents"),
    )
    return groups.filter("images > 1")


def near_duplicate_image_pairs(
    images: DataFrame, radius: int = EDIT_RADIUS
) -> DataFrame:
    """Return every pair of same-hash image groups within ``radius`` bits, each labelled by its smallest image id."""
    hashed = hash_images(images.select("image_id", "image"), on_error="drop")
    groups = hashed.groupBy("hash").agg(
        F.min("image_id").alias("image"), count("*").alias("copies")
    )
    pairs = near_pairs(materialize(groups, "hashes"), radius)
    return symmetrize_pairs(
        pairs.select("image_a", "image_b", "distance", "copies_a", "copies_b")
    ).filter("image_a < image_b")


def reoriented_image_pairs(images: DataFrame, radius: int = EDIT_RADIUS) -> DataFrame:
    """Return pairs of same-hash image groups within ``radius`` bits only after mirroring or rotating ``image_a``.

    Such duplicates have unrelated hashes, so :func:`near_duplicate_image_pairs` does not detect them. Each pair
    includes its best-matching orientation.
    """
    hashed = images.filter(is_valid_image("image")).select(
        "image_id", reoriented_hashes("image").alias("hashes")
    )
    first_images = hashed.groupBy(F.expr("hashes[0] AS hash")).agg(
        F.expr("min(struct(image_id AS image, hashes)) AS first")
    )
    groups = materialize(first_images.select("hash", "first.*"), "hashes")
    orientations = groups.selectExpr("image", "posexplode(hashes) AS (view, hash)")
    pairs = (
        near_join(orientations, groups.drop("hashes"), radius)
        .filter("image_a < image_b")
        .groupBy("image_a", "image_b")
    )
    best = pairs.agg(
        F.expr("min(struct(distance, view_a)) AS best"),
        F.min("view_a").alias("first_view"),
    )
    return best.filter("first_view > 0").selectExpr(
        "image_a",
        "image_b",
        "best.view_a >= 4 AS mirrored",
        "best.view_a % 4 AS quarter_turns",
        "best.distance",
    )
