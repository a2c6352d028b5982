"""Deterministic sampling of an exact number of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, lit, md5, row_number

from pixelkin.operators.ordering import with_row_number
from pixelkin.operators.skew import ROWS_PER_SPLIT
from pixelkin.runtime import materialize


def _filter_lowest_sample_keys(
    keyed_df: DataFrame, n: int, population: int
) -> DataFrame:
    """Keep rows whose sample key is below a threshold expected to leave slightly more than ``n``.

    In the rare case that fewer than ``n`` remain, retry with a higher threshold.
    """
    expected = n + 6 * math.sqrt(n)
    while expected < population:
        threshold = f"{int(expected * 2**128) // population:032x}"
        candidates = materialize(keyed_df.filter(col("_ticket") < threshold), "tickets")
        if candidates.count() >= n:
            return candidates
        expected *= 2
    return keyed_df


def sample_exact(
    df: DataFrame,
    n: int,
    seed: int | str = 0,
    key: str = "img_path",
    strict: bool = False,
    population: int | None = None,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, adding ``draw_no`` and ``population``.

    Each row's sample key is a digest of the seed and its unique ``key``, and the rows with the lowest
    sample keys are selected. A seed therefore yields the same rows in the same order regardless of
    partitioning or retries. If there are fewer than ``n`` rows, all are returned, or an error is raised
    when ``strict`` is set. Pass ``population`` if the row count is already known.
    """
    if n < 0:
        raise ValueError(f"Cannot draw {n} rows")
    population = df.count() if population is None else population
    if strict and n > population:
        raise ValueError(f"Cannot draw {n} rows from a population of {population}")

    order = ["_ticket", key]
    keyed_df = df.withColumn("_ticket", md5(concat_ws(":", lit(str(seed)), key)))
    keyed_df = keyed_df.withColumn("population", lit(population).cast("long"))
    if n <= rows_per_piece:
        # Each task keeps its n lowest sample keys, and only those rows are merged.
        top_n = keyed_df.orderBy(*order).limit(n)
        sampled = top_n.withColumn(
            "draw_no",
            row_number().over(Window.partitionBy("population").orderBy(*order)),
        )
    else:
        candidates = _filter_lowest_sample_keys(keyed_df, n, population)
        sampled = with_row_number(
            candidates, ["population"], order, "draw_no", rows_per_piece
        ).filter(f"draw_no <= {n}")
    return sampled.select(col("draw_no").cast("int"), *df.columns, "population")
