"""Salted joins that stay balanced when one key holds a large share of the rows.

Hot keys are detected in a sample and salted into splits. The sample only affects how work is
partitioned, never the join result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, pmod, xxhash64

ROWS_PER_SPLIT = 50_000

# Limits the broadcast list of the hottest keys (12 bytes each). Any other key has fewer rows than each listed
# key, so it holds under 1/100,000 of all rows, and is joined without salting.
MAX_HOT_KEYS = 100_000

_SAMPLES_PER_SPLIT = 40


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_piece: int = ROWS_PER_SPLIT
) -> DataFrame | None:
    """Return ``(_key, _pieces)`` for each key with more than about ``rows_per_piece`` rows, or None if none exist."""
    return find_hot_keys_in_sample(
        lambda fraction: rows.sample(fraction, seed=0), keys, rows_per_piece
    )


def find_hot_keys_in_sample(
    sample_fn: Callable[[float], DataFrame], keys: Sequence[str], rows_per_piece: int
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but use ``sample_fn`` to get a fraction of the rows without computing them all."""
    fraction = min(1.0, _SAMPLES_PER_SPLIT / rows_per_piece)
    sampled = sample_fn(fraction).groupBy(xxhash64(*keys).alias("_key"))
    split_counts = sampled.agg(
        expr(f"int(ceil(count(*) / {fraction * rows_per_piece})) AS _pieces")
    ).filter("_pieces > 1")
    hot_keys = split_counts.orderBy(desc("_pieces")).limit(MAX_HOT_KEYS).toArrow()
    return (
        split_counts.sparkSession.createDataFrame(hot_keys)
        if hot_keys.num_rows
        else None
    )


def with_split_counts(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Add the split count ``_pieces``, which is null for keys that are not hot. Requires no shuffle."""
    return (
        rows.withColumn("_key", xxhash64(*keys))
        .join(broadcast(hot), "_key", "left")
        .drop("_key")
    )


def salt_hot_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``salt_col`` to both sides so that each pair of rows with equal keys still joins exactly once.

    Each ``skewed`` row gets one salt, derived from its content; each ``replicated`` row gets every salt of its key.
    """
    salt = pmod(xxhash64(*skewed.columns), expr("nvl(_pieces, 1)")).cast("int")
    skewed = with_split_counts(skewed, keys, hot).withColumn(salt_col, salt)
    replicated = with_split_counts(replicated, keys, hot).withColumn(
        salt_col, expr("explode(sequence(0, nvl(_pieces, 1) - 1))")
    )
    return skewed.drop("_pieces"), replicated.drop("_pieces")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sampled: DataFrame | None = None,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup`` table that has few rows per key, salting any hot keys.

    Hot keys are detected by sampling ``rows``. If ``rows`` is expensive to compute, pass a scan with the
    same keys as ``sampled``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or left join, not {how!r}")
    hot = find_hot_keys(rows if sampled is None else sampled, keys, rows_per_piece)
    if hot is None:
        return rows.join(lookup, list(keys), how)
    rows, lookup = salt_hot_keys(rows, lookup, keys, hot, "_piece")
    return rows.join(lookup, [*keys, "_piece"], how).drop("_piece")
