"""Approximate statistics over the hash log, computed from sketches and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, theta_sketch_agg

from pixelkin.functions.encoding import HASH_BITS, hash_words
from pixelkin.operators.records import get_unique_valid_records
from pixelkin.operators.similarity import WORDS
from pixelkin.runtime import materialize

# A theta sketch of 2 ** 14 entries has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def daily_distinct_hashes(log: DataFrame) -> DataFrame:
    """Return exact daily record counts, with approximate daily and cumulative distinct hash counts.

    The running total merges one small sketch per day instead of rescanning earlier days. Theta
    sketches are used because, unlike HyperLogLog, their estimates do not depend on the order of rows.
    """
    records_by_day = get_unique_valid_records(log, "hashed_at").groupBy(
        "profile", expr("date(hashed_at) AS hashed_on")
    )
    sketches = records_by_day.agg(
        count("*").alias("records"),
        theta_sketch_agg("hash", _SKETCH_PRECISION).alias("sketch"),
    )
    cumulative_sketch = f"theta_union_agg(sketch, {_SKETCH_PRECISION}) OVER (PARTITION BY profile ORDER BY hashed_on)"
    return sketches.selectExpr(
        "profile",
        "hashed_on",
        "records",
        "theta_sketch_estimate(sketch) AS day_hashes",
        f"theta_sketch_estimate({cumulative_sketch}) AS total_hashes",
    )


def frequent_hashes(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every hash with a relative frequency of at least ``1 / one_in``, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the records. The sketch
    is sized to keep that within a quarter of the target frequency, and the cutoff is midway between the two bounds.
    """
    sketch = f"approx_top_k(profile || ' ' || hash, {2 * one_in}, {14 * one_in}) AS top"
    summary = get_unique_valid_records(log).selectExpr(
        "count(*) AS total_records", sketch
    )
    frequent = summary.selectExpr("total_records", "inline(top)").filter(
        f"count * {4 * one_in} >= 3 * total_records"
    )
    return frequent.selectExpr(
        "split_part(item, ' ', 1) AS profile",
        "split_part(item, ' ', 2) AS hash",
        "count AS estimated_records",
        "total_records",
    )


def distance_distribution(
    hashes: DataFrame, sampled_pairs: int = 1_000_000
) -> DataFrame:
    """Estimate the cumulative distribution of pairwise distances between distinct ``(profile, hash)`` rows.

    Hashes are assigned to random buckets, with the bucket count chosen so that about ``sampled_pairs``
    pairs share a bucket, each with equal probability. Buckets get smaller as the table grows. A million
    pairs give a standard error of at most 0.0007, and tables with fewer pairs are measured exactly.
    """
    hashes = materialize(hashes, "hashes")
    profile_counts = (
        hashes.groupBy("profile").agg(count("*").alias("hashes")).filter("hashes > 1")
    )
    profile_counts = materialize(profile_counts, "sizes")
    num_buckets = f"bigint(ceil(double(hashes) * (hashes - 1) / {2 * sampled_pairs}))"
    # Safe to broadcast: there is one row for each of the two profiles.
    bucketed = hashes.join(broadcast(profile_counts), "profile").withColumn(
        "lot", expr(f"pmod(xxhash64(hash), {num_buckets})")
    )
    bucketed = bucketed.select(
        "profile",
        "lot",
        *(word.alias(name) for word, name in zip(hash_words("hash"), WORDS)),
    )

    distance = " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in WORDS)
    pairs = (
        bucketed.alias("a")
        .join(bucketed.alias("b"), ["profile", "lot"])
        .withColumn("threshold", expr(distance))
    )
    pair_counts = pairs.filter("threshold > 0").groupBy("profile", "threshold").count()
    thresholds = profile_counts.selectExpr(
        "profile", f"explode(sequence(0, {HASH_BITS})) AS threshold", "hashes"
    )
    cumulative_count = (
        "sum(nvl(count, 0)) OVER (PARTITION BY profile ORDER BY threshold)"
    )
    return thresholds.join(pair_counts, ["profile", "threshold"], "left").selectExpr(
        "profile",
        "threshold",
        "hashes",
        f"{cumulative_count} / sum(count) OVER (PARTITION BY profile) AS share_within",
    )
