"""Validation and deduplication of the raw hash log.

A record is *valid* if it has a path, a timestamp, a known profile and a well-formed hash. The log may
deliver a record more than once; rows with the same ``record_id`` are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.functions.encoding import hash_distance, normalize_hash
from pixelkin.functions.hashing import PROFILES
from pixelkin.operators.ordering import with_previous_value, with_row_number
from pixelkin.operators.skew import ROWS_PER_SPLIT
from pixelkin.runtime import materialize

# Columns that identify an image in the log. Hashes of different profiles are never comparable.
IMAGE_COLUMNS = ["profile", "hash"]

# The same columns in key order. Spark sorts by a prefix of the first key, so the high-cardinality column is first.
IMAGE_KEY = ["hash", "profile"]

TIME_ORDER = ["hashed_at", "record_id"]

_HASH_VALIDATION_RULES = {
    "bad_profile": f"profile IS NULL OR profile NOT IN {PROFILES}",
    "no_hash": "hash_value IS NULL",
    "bad_hash": "hash IS NULL",
}
_RECORD_VALIDATION_RULES = {
    "no_path": "img_path IS NULL",
    "no_time": "hashed_at IS NULL",
    **_HASH_VALIDATION_RULES,
}


def _apply_validation_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{error_code}'"
        for error_code, condition in rules.items()
    )
    normalized = df.withColumn(
        "hash", with_pushdown_barrier(normalize_hash("hash_value"))
    )
    return normalized.withColumn("status", expr(f"CASE {cases} ELSE 'ok' END"))


def validate_records(log: DataFrame) -> DataFrame:
    """Add ``status`` (``ok`` or the first failed rule) and, for valid records, the normalised ``hash``."""
    return _apply_validation_rules(log, _RECORD_VALIDATION_RULES).withColumn(
        "hash", expr("if(status = 'ok', hash, NULL)")
    )


def validate_watchlist(entries: DataFrame) -> DataFrame:
    """Add ``status`` and ``hash`` to ``(entry_id, profile, hash_value)`` rows. Only ``ok`` entries can match."""
    return _apply_validation_rules(entries, _HASH_VALIDATION_RULES)


def get_valid_entries(entries: DataFrame) -> DataFrame:
    return (
        validate_watchlist(entries)
        .filter("status = 'ok'")
        .select("entry_id", *IMAGE_COLUMNS)
    )


def get_valid_deliveries(log: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, with ``hash`` replacing ``hash_value``. Requires no shuffle."""
    return (
        _apply_validation_rules(log, _RECORD_VALIDATION_RULES)
        .filter("status = 'ok'")
        .drop("status", "hash_value")
    )


def get_unique_valid_records(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid records with their ID, profile, hash and any additional ``columns``."""
    return (
        get_valid_deliveries(log)
        .select("record_id", *IMAGE_COLUMNS, *columns)
        .distinct()
    )


def distinct_hashes(log: DataFrame) -> DataFrame:
    return get_valid_deliveries(log).select(*IMAGE_COLUMNS).distinct()


def hash_counts(log: DataFrame) -> DataFrame:
    """Return ``(profile, hash, records)`` counts. Both shuffles pre-aggregate, so hot hashes cause no skew."""
    return (
        get_unique_valid_records(log)
        .groupBy(*IMAGE_COLUMNS)
        .agg(count("*").alias("records"))
    )


def earliest_record(*columns: str) -> Column:
    """Build an aggregate that returns the timestamp, ID and ``columns`` of a group's earliest record as a struct."""
    return F.min(struct(*TIME_ORDER, *columns))


def hash_changes(log: DataFrame, rows_per_piece: int = ROWS_PER_SPLIT) -> DataFrame:
    """Return records whose hash differs from that of the previous record with the same path and profile."""
    keys = ["img_path", "profile"]
    records = materialize(
        get_unique_valid_records(log, "img_path", "hashed_at"), "records"
    )
    lagged = with_previous_value(
        records,
        keys,
        TIME_ORDER,
        struct("record_id", "hash"),
        "previous",
        rows_per_piece,
    )
    changes = lagged.filter("hash != previous.hash").select(
        *keys,
        *TIME_ORDER,
        col("previous.record_id").alias("previous_record_id"),
        hash_distance("hash", "previous.hash").alias("distance"),
    )
    numbered = with_row_number(
        materialize(changes, "changes"), keys, TIME_ORDER, "change_no", rows_per_piece
    )
    return numbered.select(
        "record_id", *keys, "previous_record_id", "distance", "change_no"
    )
