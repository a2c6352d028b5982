"""Per-bit and pairwise bit statistics for hashes. Bit 0 is the most significant."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from pixelkin.functions.batches import hashes_to_byte_matrix
from pixelkin.functions.encoding import HASH_BITS, WORD_COUNT, hash_words, words_to_hash
from pixelkin.runtime import ship_package

# Counts are exact in float32 for blocks of fewer than 2 ** 24 hashes.
_HASHES_PER_BLOCK = 16_384


def count_bits(df: DataFrame, by: Sequence[str], words: Sequence[Column]) -> DataFrame:
    """Count the rows per group that have each bit of ``words`` set, returning ``(*by, bit_no, rows, ones)``.

    Byte values are counted first and then expanded into bit counts, which takes an eighth of the work
    for large groups.
    """
    exploded = df.select(*by, posexplode(array(*words)).alias("word_no", "word"))
    byte_exprs = ", ".join(
        f"int(shiftright(word, {shift}) & 255)" for shift in range(56, -1, -8)
    )
    byte_counts = (
        exploded.selectExpr(
            *by, "word_no", f"posexplode(array({byte_exprs})) AS (byte_no, value)"
        )
        .groupBy(*by, "word_no", "byte_no", "value")
        .count()
    )
    return (
        byte_counts.selectExpr("*", "explode(sequence(0, 7)) AS place")
        .groupBy(*by, expr("64 * word_no + 8 * byte_no + place AS bit_no"))
        .agg(
            expr("sum(count) AS rows"),
            expr("sum(count * getbit(value, 7 - place)) AS ones"),
        )
    )


def bit_balance(hashes: DataFrame) -> DataFrame:
    """Compute the fraction of ``(profile, hash)`` rows with each bit set. An informative bit is close to 0.5."""
    counts = count_bits(hashes, ["profile"], hash_words("hash"))
    return counts.selectExpr(
        "profile", "bit_no", "rows AS hashes", "ones", "ones / rows AS share"
    )


def consensus_hashes(hashes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, members, consensus_hash)`` using a bitwise majority vote per group. Ties resolve to 0."""
    majority_bit = "shiftleft(bigint(2 * ones > rows), 63 - bit_no % 64)"
    words = [
        expr(f"bit_or({majority_bit}) FILTER (WHERE bit_no div 64 = {word_no})")
        for word_no in range(WORD_COUNT)
    ]
    grouped = count_bits(hashes, by, hash_words("hash")).groupBy(*by)
    return grouped.agg(
        F.max("rows").alias("members"), words_to_hash(words).alias("consensus_hash")
    )


def _count_bit_co_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's co-occurrence counts for every pair of bits, computed as ``bits.T @ bits``."""
    hash_counts = defaultdict(int)
    co_occurrences = defaultdict(lambda: np.zeros((HASH_BITS, HASH_BITS), np.int64))
    for batch in batches:
        for profile in batch["profile"].unique():
            packed = hashes_to_byte_matrix(
                batch["hash"].filter(pc.equal(batch["profile"], profile))
            )
            hash_counts[profile.as_py()] += len(packed)
            for start in range(0, len(packed), _HASHES_PER_BLOCK):
                bits = np.unpackbits(
                    packed[start : start + _HASHES_PER_BLOCK], axis=1
                ).astype(np.float32)
                co_occurrences[profile.as_py()] += (bits.T @ bits).astype(np.int64)
    bit_a, bit_b = np.array(np.triu_indices(HASH_BITS, 1), np.int32)
    for profile, counts in co_occurrences.items():
        yield pa.record_batch(
            {
                "profile": pa.repeat(profile, len(bit_a)),
                "bit_a": bit_a,
                "bit_b": bit_b,
                "n": np.full(len(bit_a), hash_counts[profile]),
                "a": counts[bit_a, bit_a],
                "b": counts[bit_b, bit_b],
                "ab": counts[bit_a, bit_b],
            }
        )


def bit_correlation(hashes: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each bit pair over ``(profile, hash)`` rows; null if either bit is constant.

    Each task shuffles one row per profile and bit pair, regardless of how many hashes it reads.
    """
    ship_package(hashes.sparkSession)
    partial_counts = hashes.selectExpr("profile", "unhex(hash) AS hash").mapInArrow(
        _count_bit_co_occurrences,
        "profile string, bit_a int, bit_b int, n bigint, a bigint, b bigint, ab bigint",
    )
    sums = [F.sum(name).alias(name) for name in ("n", "a", "b", "ab")]
    # Use decimals: products of counts can overflow 64 bits, and only exact arithmetic gives 0 for independent bits.
    covariance = "double(CAST(n AS DECIMAL(16)) * ab - CAST(a AS DECIMAL(16)) * b)"
    correlation = f"try_divide({covariance}, sqrt(double(a) * (n - a) * b * (n - b))) AS correlation"
    totals = partial_counts.groupBy("profile", "bit_a", "bit_b").agg(*sums)
    return totals.selectExpr("profile", "bit_a", "bit_b", "ab AS both_set", correlation)
