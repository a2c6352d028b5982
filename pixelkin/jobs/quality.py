"""Data quality jobs that validate their input and write rejected rows, with the reason, to a ``quarantine`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from pixelkin.filesystem import write_report
from pixelkin.functions.images import is_valid_image
from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.hashing import check_images, map_legacy_hashes
from pixelkin.operators.keepers import choose_images
from pixelkin.operators.records import validate_records, validate_watchlist
from pixelkin.operators.search import watchlist_matches
from pixelkin.operators.verification import count_statuses
from pixelkin.runtime import materialize
from pixelkin.sources.exports import read_csv_exports, read_listings
from pixelkin.sources.stored import StoredTable

# Maximum number of dropped IDs to broadcast, at about 32 bytes each.
MAX_BROADCAST_IDS = 5_000_000


@dataclass(frozen=True)
class ValidationResult:
    """Every row with its ``status``, and the row count per status. The counts are also saved as JSON."""

    rows: DataFrame
    counts: dict[str, int]


def quarantine(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/quarantine")


def _count(validated: DataFrame, output: str) -> ValidationResult:
    counts = count_statuses(validated)
    write_report(validated.sparkSession, output, "counts", counts)
    return ValidationResult(validated, counts)


def validate_images(images: DataFrame, output: str) -> ValidationResult:
    """Validate an image table's schema and rows in one scan, and quarantine the rows that cannot be hashed."""
    without_valid_pixels = check_images(images).withColumn(
        "image", expr("if(status = 'ok', NULL, image)")
    )
    validated = materialize(without_valid_pixels, "checked")
    quarantine(images.sparkSession, output).replace(
        validated.filter("status != 'ok'").drop("pixels")
    )
    return _count(validated.drop("image"), output)


def migrate_hashes(images: DataFrame, output: str) -> ValidationResult:
    """Write each image's legacy and current standard hash to ``mapping``. Quarantine images with no legacy hash."""
    spark = images.sparkSession
    mapped = materialize(map_legacy_hashes(images), "mapped")
    StoredTable(spark, f"{output}/mapping").replace(
        mapped.filter("status = 'ok'").drop("status")
    )
    quarantine(spark, output).replace(
        mapped.filter("status != 'ok'").select("image_id", "status", "hash")
    )
    return _count(mapped, output)


def deduplicate_images(
    images: DataFrame, output: str, radius: int = EDIT_RADIUS
) -> ValidationResult:
    """Write the largest version of each image, unchanged, to ``images``, and map its duplicates to it in ``dropped``.

    Invalid rows are quarantined. Pixel data is shuffled only if there are too many dropped IDs to broadcast.
    """
    spark = images.sparkSession
    decisions = materialize(choose_images(images, radius), "decisions")
    dropped = decisions.filter("status = 'dropped'").drop("status")
    dropped_ids = dropped.select("image_id")
    dropped_ids = (
        broadcast(dropped_ids)
        if dropped_ids.count() <= MAX_BROADCAST_IDS
        else dropped_ids.hint("merge")
    )
    deduplicated = (
        images.filter(is_valid_image("image"))
        .join(dropped_ids, "image_id", "left_anti")
        .to(images.schema)
    )
    StoredTable(spark, f"{output}/dropped").replace(dropped)
    quarantine(spark, output).replace(
        check_images(images).filter("status != 'ok'").drop("pixels")
    )
    StoredTable(spark, f"{output}/images", settings={"radius": radius}).replace(
        deduplicated
    )
    return _count(decisions, output)


def clean_hash_log(log: DataFrame, output: str) -> ValidationResult:
    """Deduplicate the log, write the valid records to ``records``, and quarantine the rest with their raw values."""
    spark = log.sparkSession
    deduplicated = log.groupBy(*log.columns).agg(count("*").alias("deliveries"))
    validated = materialize(validate_records(deduplicated), "checked")
    StoredTable(spark, f"{output}/records").replace(
        validated.filter("status = 'ok'").drop("status", "hash_value")
    )
    quarantine(spark, output).replace(validated.filter("status != 'ok'").drop("hash"))
    return _count(validated, output)


def screen_hash_log(
    log: DataFrame, watchlist: DataFrame, output: str, radius: int = EDIT_RADIUS
) -> DataFrame:
    """Match the log against a watchlist. Invalid watchlist entries are quarantined with the reason."""
    quarantine(log.sparkSession, output).replace(
        validate_watchlist(watchlist).filter("status != 'ok'").drop("hash")
    )
    return watchlist_matches(log, watchlist, radius)


def _write_valid_records(parsed: DataFrame, output: str) -> DataFrame:
    parsed = materialize(parsed, "parsed")
    spark = parsed.sparkSession
    quarantine(spark, output).replace(
        parsed.filter("fault IS NOT NULL").select("source_file", "fault", "text")
    )
    return (
        StoredTable(spark, f"{output}/records")
        .replace(parsed.filter("fault IS NULL").drop("fault", "text"))
        .read()
    )


def import_csv_exports(
    spark: SparkSession, path: str | list[str], output: str, indexed: bool = True
) -> DataFrame:
    """Overwrite the ``records`` table with the valid records from CSV exports. Reruns are idempotent."""
    return _write_valid_records(read_csv_exports(spark, path, indexed), output)


def import_listings(
    spark: SparkSession, path: str | list[str], output: str
) -> DataFrame:
    """Overwrite the ``records`` table with the valid records from text listings. Reruns are idempotent."""
    return _write_valid_records(read_listings(spark, path), output)
