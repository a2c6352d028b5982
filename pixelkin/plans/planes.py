"""Queries that run luma planes through the stages of the hashing pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, posexplode_outer, size

from pixelkin.functions import planes
from pixelkin.functions.encoding import bits_to_hash
from pixelkin.functions.hashing import PROFILES, plane_hash
from pixelkin.functions.kernels import FREQUENCIES
from pixelkin.sources.tables import read_table


def _read_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    plane = planes.as_plane("height", "width", "luma")
    return read_table(spark, data_dir, "luma_planes").select(
        "plane_id", plane.alias("plane")
    )


def _select_from_valid_planes(
    spark: SparkSession, data_dir: str, *results: Column
) -> DataFrame:
    return (
        _read_planes(spark, data_dir)
        .filter(planes.is_valid_plane("plane"))
        .select("plane_id", *results)
    )


def _compute_unblurred_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_from_valid_planes(
        spark,
        data_dir,
        planes.cosine_coefficients(planes.decimate("plane")).alias("coefficients"),
    )


def _build_blur_report(
    spark: SparkSession, data_dir: str, blurred: Column
) -> DataFrame:
    df = _select_from_valid_planes(spark, data_dir, blurred.alias("plane"))
    return df.selectExpr(
        "plane_id", "plane.height", "plane.width", "plane.luma AS blurred"
    )


def hash_from_luma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plane's hash in both profiles; null for invalid planes."""
    hashes = [
        plane_hash("plane", profile).alias(f"{profile}_hash") for profile in PROFILES
    ]
    return _read_planes(spark, data_dir).select("plane_id", *hashes)


def box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard profile's box blur to each valid plane."""
    return _build_blur_report(spark, data_dir, planes.box_blur("plane"))


def fixed_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fast profile's fixed blur to each valid plane."""
    return _build_blur_report(spark, data_dir, planes.fixed_blur("plane"))


def decimate_64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each valid plane to a 64 x 64 grid, once per profile."""
    grids = [
        planes.decimate("plane", profile)["luma"].cast("array<float>").alias(profile)
        for profile in PROFILES
    ]
    return _select_from_valid_planes(spark, data_dir, *grids).unpivot(
        "plane_id", list(PROFILES), "profile", "grid"
    )


def dct_16x16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DCT coefficients of each valid plane's grid, with one row per frequency pair."""
    # A plain posexplode would make Spark filter on the array's size first, computing every DCT twice.
    exploded = posexplode_outer("coefficients").alias("n", "coefficient")
    df = _compute_unblurred_coefficients(spark, data_dir).select("plane_id", exploded)
    return df.selectExpr(
        "plane_id",
        f"int(n div {FREQUENCIES}) AS u",
        f"n % {FREQUENCIES} AS v",
        "coefficient",
    )


def coefficient_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both medians of each valid plane's coefficients and the number of coefficients above the lower one."""
    df = _compute_unblurred_coefficients(spark, data_dir).withColumn(
        "median", planes.medians("coefficients")
    )
    return df.selectExpr(
        "plane_id",
        "median.lower AS lower_median",
        "median.mean AS mean_median",
        "size(filter(coefficients, value -> value > median.lower)) AS above_count",
    )


def hash_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold each valid plane's coefficients into hash bits, returned as an array and in hex."""
    df = _compute_unblurred_coefficients(spark, data_dir).withColumn(
        "bits", planes.threshold_bits("coefficients")
    )
    set_bit_count = size(array_remove("bits", 0))
    return df.select(
        "plane_id",
        "bits",
        set_bit_count.alias("ones"),
        bits_to_hash("bits").alias("hash"),
    )
