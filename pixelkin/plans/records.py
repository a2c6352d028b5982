"""Queries that clean, convert and summarise the hash log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelkin.functions import encoding
from pixelkin.jobs.catalogs import HashCatalog
from pixelkin.jobs.quality import clean_hash_log
from pixelkin.operators import bits, duplicates, estimates
from pixelkin.operators.records import distinct_hashes, hash_changes
from pixelkin.runtime import make_scratch_path
from pixelkin.sources.tables import read_table


def read_hash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hash_records")


def _read_record_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated = (
        read_hash_records(spark, data_dir).select("record_id", "hash_value").distinct()
    )
    return deduplicated.select(
        "record_id", encoding.normalize_hash("hash_value").alias("hash")
    )


def hash_bit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's hash as bit text and parse it back."""
    encoded = _read_record_hashes(spark, data_dir).withColumn(
        "bit_text", encoding.hash_to_bit_text("hash")
    )
    return encoded.select(
        "record_id",
        "bit_text",
        encoding.bit_text_to_hash("bit_text").alias("parsed_hash"),
    )


def hash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hash as 16 rows of 16 bits."""
    return _read_record_hashes(spark, data_dir).select(
        "record_id", encoding.hash_to_grid("hash").alias("grid")
    )


def hash_hex_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hash in canonical hex and as four 64-bit words, with its number of set bits."""
    words = {
        f"word_{index}": word for index, word in enumerate(encoding.hash_words("hash"))
    }
    return (
        _read_record_hashes(spark, data_dir)
        .withColumns(words)
        .withColumn("ones", encoding.count_set_bits(list(words)))
    )


def validate_hash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records and return each one's delivery count and its first validation error or normalized hash."""
    cleaned = clean_hash_log(
        read_hash_records(spark, data_dir), make_scratch_path(spark, "log-check")
    )
    return cleaned.rows.select("record_id", "deliveries", "status", "hash")


def upsert_hash_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log in arrival order and return the catalog of current hashes."""
    return (
        HashCatalog(spark, make_scratch_path(spark, "catalog"))
        .catch_up(read_hash_records(spark, data_dir))
        .read()
    )


def hash_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to a path's hash, with the Hamming distance from the previous hash."""
    return hash_changes(read_hash_records(spark, data_dir))


def duplicate_hash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes recorded for more than one path."""
    return duplicates.exact_duplicate_hash_groups(read_hash_records(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images shared by each pair of feeds."""
    return duplicates.feed_overlap(read_hash_records(spark, data_dir))


def bit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each bit is set across each profile's distinct hashes."""
    return bits.bit_balance(distinct_hashes(read_hash_records(spark, data_dir)))


def bit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise bit correlations across each profile's distinct hashes."""
    return bits.bit_correlation(distinct_hashes(read_hash_records(spark, data_dir)))


def approx_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct hash counts."""
    return estimates.daily_distinct_hashes(read_hash_records(spark, data_dir))


def approx_frequent_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes that account for at least 0.1% of all records, with estimated counts."""
    return estimates.frequent_hashes(read_hash_records(spark, data_dir))


def approx_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distribution of Hamming distances over all pairs of distinct hashes."""
    return estimates.distance_distribution(
        distinct_hashes(read_hash_records(spark, data_dir))
    )
