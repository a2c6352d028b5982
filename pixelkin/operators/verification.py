"""Verify computed hashes against expected values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    when,
)

from pixelkin.functions.encoding import bit_text_to_hash, hash_distance, normalize_hash
from pixelkin.operators.skew import join_lookup

_CLAIM_COLUMNS = ("img_names", "img_path"), ("hash_value", "hash")


def compare_with_expected(hashed: DataFrame, expected: DataFrame) -> DataFrame:
    """Return ``(img_path, status)`` for each file that is expected or readable.

    ``hashed`` has ``(img_path, hash)`` for the files that exist, with a null hash if unreadable, and
    ``expected`` has ``(img_path, expected_hash)``. The status is ``match``, ``mismatch``, ``missing``,
    ``unreadable`` or ``unexpected``.
    """
    joined = hashed.selectExpr("img_path", "hash", "true AS present").join(
        expected, "img_path", "full"
    )
    return joined.filter("hash IS NOT NULL OR expected_hash IS NOT NULL").selectExpr(
        "img_path",
        """CASE WHEN expected_hash IS NULL THEN 'unexpected'
                WHEN present IS NULL THEN 'missing'
                WHEN hash IS NULL THEN 'unreadable'
                WHEN hash = expected_hash THEN 'match' ELSE 'mismatch' END AS status""",
    )


def normalize_claimed_hashes(df: DataFrame) -> DataFrame:
    """Normalize a table of file names (``img_names`` or ``img_path``) and hashes (``hash_value`` or ``hash``).

    The result has ``img_names``, ``claimed_hash`` and the table's other columns. A hash may be case-insensitive
    hex or bit text; anything else becomes null.
    """
    name_col, hash_col = (
        next((c for c in candidates if c in df.columns), None)
        for candidates in _CLAIM_COLUMNS
    )
    if name_col is None or hash_col is None:
        raise ValueError(
            f"A list of hashes needs one column of each of {_CLAIM_COLUMNS}, but has {df.columns}"
        )
    text = col(hash_col).cast("string")
    parsed = {
        "img_names": col(name_col),
        "claimed_hash": coalesce(normalize_hash(text), bit_text_to_hash(text)),
    }
    return df.withColumns(parsed).drop(
        "img_path", "hash_value", "hash", "status", "distance"
    )


def verify_claimed_hashes(hashed: DataFrame) -> DataFrame:
    """Compare recomputed hashes with claimed hashes and add their Hamming ``distance``.

    Rows with status ``ok`` become ``bad_hash``, ``mismatch`` or ``match``; other statuses are preserved.
    """
    status = """CASE WHEN status != 'ok' THEN status WHEN claimed_hash IS NULL THEN 'bad_hash'
                     WHEN hash = claimed_hash THEN 'match' ELSE 'mismatch' END"""
    return hashed.withColumns(
        {"status": expr(status), "distance": hash_distance("hash", "claimed_hash")}
    )


def identify_matching_hasher(
    hashed: DataFrame, hashes: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`verify_claimed_hashes`, but check several named ``hashes`` and add the first match as ``hasher``."""
    hasher = coalesce(
        *(when(hash == col("claimed_hash"), name) for name, hash in hashes.items())
    )
    error_status = when(col("status") != "ok", col("status")).when(
        isnull("claimed_hash"), "bad_hash"
    )
    status = error_status.when(hasher.isNull(), "mismatch").otherwise("match")
    distance = array_min(
        array(*(hash_distance(hash, "claimed_hash") for hash in hashes.values()))
    )
    return hashed.withColumns(
        {"status": status, "hasher": hasher, "distance": distance}
    )


def compare_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """For each name in multiple exports, report the maximum Hamming distance from the hash in its earliest export.

    ``records`` has ``(export_id, img_names, hash)`` and ``runs`` has ``(export_id, written_at)``.
    """
    records = records.select("export_id", "img_names", "hash")
    timestamped = join_lookup(
        records, runs.select("export_id", "written_at"), ["export_id"]
    )
    baselines = timestamped.groupBy("img_names").agg(
        count_distinct("export_id").alias("exports"),
        expr("min(struct(written_at, export_id, hash)).hash AS expected_hash"),
    )
    unique_hashes = records.drop("export_id").distinct()
    compared = join_lookup(
        unique_hashes, baselines.filter("exports > 1"), ["img_names"], sampled=records
    )
    summary = compared.groupBy("img_names", "exports", "expected_hash").agg(
        count("*").alias("distinct_hashes"),
        F.max(hash_distance("hash", "expected_hash")).alias("max_distance"),
    )
    status = "if(max_distance = 0, 'match', 'mismatch') AS status"
    return summary.selectExpr(
        "img_names",
        "exports",
        "distinct_hashes",
        "expected_hash",
        "max_distance",
        status,
    )


def count_statuses(df: DataFrame) -> dict[str, int]:
    """Count rows by ``status``, a low-cardinality column."""
    return dict(sorted(df.groupBy("status").count().collect()))
