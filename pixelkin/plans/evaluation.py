"""Queries that evaluate hashes and train models on labelled images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zip_with

from pixelkin.functions.encoding import hash_distance
from pixelkin.functions.hashing import FAST, HASHERS, STANDARD, Hasher
from pixelkin.jobs import training
from pixelkin.operators import accuracy
from pixelkin.operators.hashing import hash_images_multi
from pixelkin.operators.learning import learn_threshold
from pixelkin.operators.sweeps import HASH_SIZES, MAX_SIDES
from pixelkin.plans.images import read_images
from pixelkin.runtime import make_scratch_path
from pixelkin.sources.tables import read_table


def _read_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_labels")


def _read_image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_labels")


def hash_hamming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled pair's Hamming distance in both profiles; null unless both images are valid."""
    hashed = hash_images_multi(read_images(spark, data_dir), [STANDARD, FAST])
    pairs = accuracy.join_pairs(
        _read_pair_labels(spark, data_dir).select("label_id", "image_a", "image_b"),
        hashed,
        "left",
    )
    return pairs.withColumn(
        "distances", zip_with("hashes_a", "hashes_b", hash_distance)
    ).selectExpr(
        "label_id",
        "image_a",
        "image_b",
        "distances[0] AS standard_distance",
        "distances[1] AS fast_distance",
    )


def threshold_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for both profiles at every distance threshold."""
    return accuracy.accuracy_curve(
        _read_pair_labels(spark, data_dir), read_images(spark, data_dir)
    )


def accuracy_by_hash_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each hash size separates matching from non-matching pairs."""
    hashers = {
        size: Hasher(hash_size=size) for size in (*HASH_SIZES, STANDARD.hash_size)
    }
    return accuracy.separation_metrics(
        _read_pair_labels(spark, data_dir),
        read_images(spark, data_dir),
        hashers,
        "hash_size",
    )


def accuracy_by_image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each working resolution separates matching from non-matching pairs."""
    hashers = {side: Hasher(max_side=side) for side in (*MAX_SIDES, STANDARD.max_side)}
    return accuracy.separation_metrics(
        _read_pair_labels(spark, data_dir),
        read_images(spark, data_dir),
        hashers,
        "max_side",
    )


def compare_hasher_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well both profiles and both baselines separate matching from non-matching pairs."""
    return accuracy.separation_metrics(
        _read_pair_labels(spark, data_dir),
        read_images(spark, data_dir),
        HASHERS,
        "hasher",
    )


def profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the Hamming distance between fast and standard hashes by image shape."""
    return accuracy.profile_agreement(read_images(spark, data_dir))


def edit_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much six common image edits change the hashes of both profiles."""
    return accuracy.edit_robustness(read_images(spark, data_dir))


def family_hash_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus hash and dispersion of each labelled family."""
    return accuracy.family_dispersion(
        read_images(spark, data_dir), _read_image_labels(spark, data_dir)
    )


def image_cluster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clusters against the labelled families at four distance thresholds."""
    return accuracy.cluster_accuracy(
        read_images(spark, data_dir), _read_image_labels(spark, data_dir)
    )


def learn_match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each profile's best distance threshold on the training pairs and evaluate it on the test pairs."""
    return learn_threshold(
        _read_pair_labels(spark, data_dir), read_images(spark, data_dir)
    )


def learn_short_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bits by how well they separate duplicates from other images; the top 64 form the short hash."""
    output_path = make_scratch_path(spark, "short-hashes")
    return training.train_short_hash(
        _read_pair_labels(spark, data_dir), read_images(spark, data_dir), output_path
    )


def learn_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pair classifier and return the predicted match probability for each test pair."""
    output_path = make_scratch_path(spark, "pair-classifier")
    return training.train_pair_classifier(
        _read_pair_labels(spark, data_dir), read_images(spark, data_dir), output_path
    ).predictions


def learn_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the family of each valid image outside the training fold."""
    output_path = make_scratch_path(spark, "family-classifier")
    return training.train_family_classifier(
        _read_image_labels(spark, data_dir), read_images(spark, data_dir), output_path
    ).predictions
