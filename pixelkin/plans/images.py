"""Queries that validate, transform and hash decoded images."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from pixelkin.functions.hashing import AVERAGE, DIFFERENCE, FAST, STANDARD
from pixelkin.functions.images import (
    DEFAULT_MAX_SIDE,
    is_valid_image,
    square_if_tall,
    thumbnail,
    to_grey,
    to_luma,
    to_rgb,
)
from pixelkin.functions.planes import blur_half_window, blur_window, summarize_plane
from pixelkin.functions.sql import register_sql_functions
from pixelkin.jobs import quality
from pixelkin.operators.hashing import hash_images, hash_images_multi
from pixelkin.operators.sweeps import sweep_hash_sizes, sweep_max_sides
from pixelkin.runtime import make_scratch_path, repartition_small_scan
from pixelkin.sources.tables import read_table, table_path


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(image_id, image)``, repartitioning small scans so that CPU-heavy work uses every core."""
    return repartition_small_scan(
        read_table(spark, data_dir, "pixel_images").select("image_id", "image"),
        "image_id",
    )


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_images(spark, data_dir).filter(is_valid_image("image"))


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's first validation error or its pixel count. The stored schema is also validated."""
    images = spark.read.parquet(table_path(data_dir, "pixel_images"))
    validation = quality.validate_images(
        images, make_scratch_path(spark, "image-check")
    )
    return validation.rows.select("image_id", "status", "pixels")


def hash_images_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's standard hash; null for invalid images."""
    return hash_images(read_images(spark, data_dir), STANDARD)


def hash_images_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's fast hash; null for invalid images."""
    return hash_images(read_images(spark, data_dir), FAST)


def baseline_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid image's average hash and difference hash."""
    hashed = hash_images_multi(read_images(spark, data_dir), [AVERAGE, DIFFERENCE])
    return hashed.selectExpr(
        "image_id", "hashes[0] AS average_hash", "hashes[1] AS difference_hash"
    )


def hash_by_hash_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid image's standard hash at sizes from 2 x 2 to 15 x 15 bits."""
    return sweep_hash_sizes(read_images(spark, data_dir))


def hash_by_image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid image's standard hash after downscaling to maximum side lengths from 10 to 200 pixels."""
    return sweep_max_sides(read_images(spark, data_dir))


def hash_images_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct image hashes per feed using the registered ``image_hash`` SQL function."""
    register_sql_functions(spark)
    query = """
        SELECT feed,
               count(*) AS images,
               count(standard) AS hashed,
               count(DISTINCT standard) AS distinct_standard,
               count(DISTINCT fast) AS distinct_fast
        FROM (SELECT feed, image_hash(image, 'standard') AS standard, image_hash(image, 'fast') AS fast FROM {images})
        GROUP BY feed
    """
    return spark.sql(
        query,
        images=repartition_small_scan(
            read_table(spark, data_dir, "pixel_images"), "image_id"
        ),
    )


def image_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid image to RGB and return its size and digest."""
    converted = _read_valid_images(spark, data_dir).select(
        "image_id", to_rgb("image").alias("picture")
    )
    return converted.selectExpr(
        "image_id",
        "picture.height",
        "picture.width",
        "bigint(octet_length(picture.rgb)) AS rgb_bytes",
        "sha2(picture.rgb, 256) AS rgb_sha256",
    )


def _build_resize_report(
    images: DataFrame, resize_condition: str, resize: Callable[[Column], Column]
) -> DataFrame:
    """Report each image's size and digest after resizing. Only images that need resizing are sent to Python."""
    flagged = images.withColumn("resized", expr(resize_condition))
    output_image = coalesce(resize(expr("if(resized, image, NULL)")), "image")
    return flagged.withColumn("image", output_image).selectExpr(
        "image_id",
        "resized",
        "image.height",
        "image.width",
        "sha2(image.data, 256) AS data_sha256",
    )


def image_thumbnail(
    spark: SparkSession, data_dir: str, max_side: int = DEFAULT_MAX_SIDE
) -> DataFrame:
    """Return each valid image's size and digest after downscaling it to fit ``max_side``."""
    resize_condition = f"greatest(image.height, image.width) > {max_side}"
    return _build_resize_report(
        _read_valid_images(spark, data_dir),
        resize_condition,
        lambda image: thumbnail(image, max_side),
    )


def image_resize_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid image's size and digest after the fast profile resizes tall images to a square."""
    return _build_resize_report(
        _read_valid_images(spark, data_dir),
        f"image.height > {DEFAULT_MAX_SIDE}",
        square_if_tall,
    )


def luma_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and first row of each valid image's floating-point luma."""
    summaries = _read_valid_images(spark, data_dir).withColumn(
        "luma", summarize_plane(to_luma("image"))
    )
    return summaries.selectExpr(
        "image_id",
        "image.height",
        "image.width",
        "luma.min AS min_luma",
        "luma.max AS max_luma",
        "luma.sum / (bigint(image.height) * image.width) AS mean_luma",
        "luma.top_row",
    )


def luma_uint8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and digest of each valid image's 8-bit luma."""
    grey = to_grey("image")
    planes = _read_valid_images(spark, data_dir).withColumns(
        {"grey": grey, "luma": summarize_plane(to_luma(grey))}
    )
    return planes.selectExpr(
        "image_id",
        "grey.height",
        "grey.width",
        "bigint(luma.sum) AS luma_sum",
        "sha2(grey.data, 256) AS luma_sha256",
    )


def blur_window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blur window and half-window sizes along each axis of each valid image."""
    valid_images = read_table(spark, data_dir, "pixel_images").filter(
        is_valid_image("image")
    )
    return valid_images.select(
        "image_id",
        blur_window("image.height").alias("row_window"),
        blur_window("image.width").alias("col_window"),
        blur_half_window("image.height").alias("row_half"),
        blur_half_window("image.width").alias("col_half"),
    )


def migrate_legacy_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid image's legacy single-precision hash alongside its standard hash."""
    return quality.migrate_hashes(
        read_images(spark, data_dir), make_scratch_path(spark, "migration")
    ).rows
