"""Resample the sources of a corpus to match target weights.

Each document gets a pseudo-random hash key, and a distributed prefix sum of word counts is computed
in source and key order. Each source's word budget is then met exactly, using as many full epochs as
fit and taking the remainder from the first documents in that order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pixelkin.llm.frames import temp_column_name
from pixelkin.llm.prefix_sums import with_prefix_sums
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# DuckDB reference query that the tests compare the operator against. Returns each document's word count with its
# source's total and target, for sources weighted 1, 2, 3, 1, ... in name order and capped at three epochs.
CYCLED_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcest - source_size))
        / (sum(weight) OVER () - sum(weight) OVER scarcest + weight) AS level
    FROM sources WINDOW scarcest AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "bigint"
    )


def first_words(text: Column | str, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    words = regexp_extract_all(
        text, lit(rf"\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    return array_join(F.slice(words, 1, count.cast("int")), "")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``weights`` round-robin in source name order, nulls last."""
    sources_df = materialize(
        docs.select(col(source_col).alias("source"), lit(1).alias("one")).distinct(),
        "sources",
    )
    ranked_df = with_prefix_sums(
        sources_df, [asc_nulls_last("source")], {"rank": "one"}
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class SourceMix:
    """A data mixture. ``weights`` is a source-to-weight mapping or a ``(source, weight)`` DataFrame of any size.

    ``total_words``, by default the corpus word count, is allocated to sources by weight. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Null is
    treated as a regular source, and sources without a positive weight contribute nothing.
    """

    weights: Mapping[str | None, float] | DataFrame
    total_words: int | None = None
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def _key(self) -> Column:
        return xxhash64(
            lit(self.seed),
            self.id_col,
            self.source_col,
            isnull(self.source_col),
            self.text_col,
        )

    def _weighted(self, sources_df: DataFrame) -> DataFrame:
        weights = self.weights
        if not isinstance(weights, DataFrame):
            names = pa.array(weights.keys(), pa.string())
            values = pa.array(weights.values(), pa.float64())
            weights = sources_df.sparkSession.createDataFrame(
                pa.table({"source": names, "weight": values})
            )
        weights = weights.groupBy(struct("source").alias("group")).agg(
            F.max("weight").alias("weight")
        )
        return sources_df.join(weights, "group", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
        cap = (self.max_epochs * col("source_size")).cast("double")
        level = 0.0
        while True:
            is_below_cap = col("weight") * level < cap
            capped_words, uncapped_weight = when(
                ~is_below_cap & (col("weight") > 0), cap
            ), when(is_below_cap, col("weight"))
            totals = sources_df.agg(
                *(
                    zeroifnull(F.sum(c))
                    for c in ("source_size", capped_words, uncapped_weight)
                )
            ).first()
            total_budget = totals[0] if self.total_words is None else self.total_words
            next_level = (total_budget - totals[1]) / totals[2] if totals[2] else level
            if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
                return sources_df.withColumn(
                    "target", least(cap, col("weight") * level)
                )
            level = next_level

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the number of words to sample from each row of ``docs``, without shuffling the texts.

        The output columns are the id, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words
        sampled across all epochs), ``source`` and the random ``key``. Per source, ``taken`` sums to the rounded
        target, which may require truncating one document. Null and empty texts have size 0. Duplicate rows are
        counted separately, and null ids are allowed. The plan is deterministic for a given input and seed. Texts of
        any length are counted in full, other columns are ignored, and empty input gives an empty plan.
        """
        sizes_df = docs.select(
            col(self.id_col).alias("id"),
            col(self.source_col).alias("source"),
            self._key().alias("key"),
            word_count(self.text_col).alias("size"),
        )
        offsets_df = with_prefix_sums(
            materialize(sizes_df, "sizes"),
            ["source", "key", "id", "size"],
            {"before": "size"},
        )
        # Wrap the source in a struct to make the join key null-safe.
        offsets_df = offsets_df.withColumn("group", struct("source"))
        sources_df = offsets_df.groupBy("group").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("start")
        )
        sources_df = self._with_targets(
            materialize(self._weighted(sources_df), "sources")
        )
        budget = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        cutoffs_df = sources_df.selectExpr(
            "*",
            f"{budget} div {epoch_size} AS epochs",
            f"start + {budget} % {epoch_size} AS cut",
        )
        sampled_words = expr(
            "epochs * size + greatest(0, least(size, cut - before))"
        ).alias("taken")
        plan_df = join_lookup(offsets_df, cutoffs_df, ["group"])
        return plan_df.select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "key",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document and zero-based ``epoch``, and its ``n_words`` sampled.

        In each source, the text that crosses the word budget is truncated. Rows without words are dropped. Rows
        with the same id, source and text are treated as interchangeable. Existing ``epoch`` and ``n_words``
        columns are overwritten, all others are preserved, and empty input gives an empty result.
        """
        join_key_col = temp_column_name()
        allocation_col = temp_column_name()
        join_key = struct(col(self.id_col).alias("id"), "key").alias(join_key_col)
        allocations_df = (
            self.plan(docs)
            .filter("taken > 0")
            .select(join_key, struct("size", "taken").alias(allocation_col))
        )
        keyed_df = docs.withColumn(
            join_key_col, struct(col(self.id_col).alias("id"), self._key().alias("key"))
        )
        size = col(allocation_col)["size"]
        sampled_words = col(allocation_col)["taken"]
        truncated_text = when(
            col("n_words") < size, first_words(self.text_col, col("n_words"))
        )
        return (
            keyed_df.dropDuplicates([join_key_col])
            .join(allocations_df, join_key_col)
            .withColumn(
                "epoch",
                explode(sequence(lit(0), (ceil(sampled_words / size) - 1).cast("int"))),
            )
            .withColumn("n_words", least(size, sampled_words - col("epoch") * size))
            .withColumn(self.text_col, truncated_text.otherwise(col(self.text_col)))
            .drop(join_key_col, allocation_col)
        )
