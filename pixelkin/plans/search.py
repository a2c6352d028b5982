"""Queries that find near-duplicates among stored hashes and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixelkin.jobs import quality
from pixelkin.jobs.clusters import IncrementalClusters
from pixelkin.jobs.index import HashIndex
from pixelkin.operators import duplicates, reach, search
from pixelkin.operators.hashing import hash_images
from pixelkin.operators.records import (
    distinct_hashes,
    get_valid_deliveries,
    get_unique_valid_records,
)
from pixelkin.operators.similarity import near_pairs
from pixelkin.plans.images import read_images
from pixelkin.plans.records import read_hash_records
from pixelkin.runtime import materialize, make_scratch_path
from pixelkin.sources.tables import read_table


def duplicate_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of images with the same standard hash."""
    return duplicates.exact_duplicate_image_groups(read_images(spark, data_dir))


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of same-hash image groups within Hamming distance 31."""
    return duplicates.near_duplicate_image_pairs(read_images(spark, data_dir))


def reoriented_image_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-hash image groups within Hamming distance 31 only after one is flipped or rotated."""
    return duplicates.reoriented_image_pairs(read_images(spark, data_dir))


def deduplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection without near-duplicates and map each image to its retained representative."""
    images = read_table(spark, data_dir, "pixel_images")
    return quality.deduplicate_images(
        images, make_scratch_path(spark, "deduplicated")
    ).rows


def nearest_images_to_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each probe image."""
    image_hashes = materialize(
        hash_images(read_images(spark, data_dir), on_error="drop"), "hashes"
    )
    probe_hashes = materialize(
        hash_images(read_table(spark, data_dir, "probe_images"), on_error="drop"),
        "probes",
    )
    return search.top_matches(image_hashes, probe_hashes)


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of recorded hashes within Hamming distance 15."""
    return duplicates.near_duplicate_hash_pairs(read_hash_records(spark, data_dir))


def approx_near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of recorded hashes within Hamming distance 31. Up to 2% of pairs at the threshold may be missed."""
    hashes = materialize(distinct_hashes(read_hash_records(spark, data_dir)), "hashes")
    return near_pairs(hashes, duplicates.EDIT_RADIUS, ["profile"], miss_rate=0.02)


def approx_nearest_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recorded hash's nearest neighbour within Hamming distance 40. A few may be missed."""
    return search.nearest_other_hashes(
        distinct_hashes(read_hash_records(spark, data_dir))
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recorded hashes into connected components, linking pairs within Hamming distance 15."""
    return duplicates.hash_clusters(read_hash_records(spark, data_dir))


def update_duplicate_clusters(
    spark: SparkSession, data_dir: str, new_from: str = "2024-03-22"
) -> DataFrame:
    """Store the clusters as of ``new_from``, update them with later records, and report merges and splits."""
    records = read_hash_records(spark, data_dir)
    job = IncrementalClusters(spark, make_scratch_path(spark, "clusters"))
    old_clusters = job.catch_up(
        records.filter(col("received_at") < lit(new_from).cast("timestamp_ntz")),
        batches=1,
    ).read()
    return duplicates.compare_clusters(old_clusters, job.catch_up(records).read())


def trace_first_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's earliest duplicate within Hamming distance 15."""
    return duplicates.find_earliest_duplicates(read_hash_records(spark, data_dir))


def match_new_against_index(
    spark: SparkSession, data_dir: str, new_from: str = "2024-03-22"
) -> DataFrame:
    """Index the records received before ``new_from``, look up the newer records, then add them to the index."""
    records = read_hash_records(spark, data_dir)
    is_new = col("received_at") >= lit(new_from).cast("timestamp_ntz")
    record_count = records.count()
    new_records = materialize(
        get_unique_valid_records(records.filter(is_new)), "new-records"
    )
    index = HashIndex(
        spark,
        make_scratch_path(spark, "index"),
        expected_hashes=record_count,
        expected_batch=new_records.count(),
    )
    index.add(get_valid_deliveries(records.filter(~is_new)))
    lookup_results = index.look_up(new_records)
    index.add(new_records)
    return lookup_results.select(
        "record_id", "profile", "status", "match_hash", "distance"
    )


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records within Hamming distance 31 of a watchlist hash."""
    watchlist = read_table(spark, data_dir, "watched_hashes")
    return quality.screen_hash_log(
        read_hash_records(spark, data_dir),
        watchlist,
        make_scratch_path(spark, "watchlist"),
    )


def watchlist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded hashes reachable from a watchlist hash through a chain of near-duplicates."""
    return reach.watchlist_reach(
        read_hash_records(spark, data_dir),
        read_table(spark, data_dir, "watched_hashes"),
    )
