"""Importance resampling of a raw corpus to match a target corpus (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's log importance weight is the sum of its
n-grams' log-likelihood ratios, read from a small lookup array. Adding Gumbel noise and taking the top scores samples
without replacement in proportion to the weights. Scores are fixed-point integers (scaled by 1000), so a radix sort
can rank them exactly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pixelkin.llm.arrays import to_struct_array
from pixelkin.llm.frames import (
    clean_text,
    map_texts,
    temp_column_name,
    with_struct_fields,
)
from pixelkin.llm.radix_sort import with_radix_rank
from pixelkin.llm.words import Words, split_alphanumeric, text_slices
from pixelkin.runtime import materialize, configure_python_workers

# Limits the count and gain arrays (8 bytes per bucket), which are collected on the driver and sent to every task.
MAX_BUCKETS = 1 << 22

_WEIGHT_TYPE = "struct<n_words:bigint,n_features:bigint,weight:bigint>"


def _hash_ngram_features(
    words: Words, max_ngram: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram. Each distinct n-gram is hashed only once."""
    tokens, features = words.spelled(), []
    for size in range(1, max_ngram + 1):
        starts = np.flatnonzero(words.positions + size <= words.counts[words.rows])
        parts = (tokens.take(starts + offset) for offset in range(size))
        ngrams = (
            tokens if size == 1 else pc.binary_join_element_wise(*parts, b" ")
        ).dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, ngrams.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        features.append(
            [words.rows[starts], (checksums % buckets)[ngrams.indices.to_numpy()]]
        )
    return tuple(np.hstack(features))


def bucket_counts(
    docs: DataFrame, max_ngram: int, buckets: int, text_col: str = "text"
) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                np.add.at(
                    counts,
                    _hash_ngram_features(
                        split_alphanumeric(batch["text"][row_slice]), max_ngram, buckets
                    )[1],
                    1,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    configure_python_workers(docs.sparkSession)
    partial_counts_df = docs.select(clean_text(text_col).alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = partial_counts_df.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def gumbel_noise(doc_id: Column, seed: int | str) -> Column:
    """Return standard Gumbel noise as an integer scaled by 1000, determined only by the seed and the id.

    A null id is treated as an empty string.
    """
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(doc_id.cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-1000 * ln(-ln(uniform)))


@dataclass(frozen=True)
class ImportanceResampler:
    """Resamples documents using ``gains``, the target-to-raw log-likelihood ratio of each bucket, scaled by 1000.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text is treated
    as empty, with no features and weight 0. Rows are not deduplicated. Texts are never truncated; scoring one takes
    about twenty times its size in memory for each n-gram length.
    """

    gains: np.ndarray
    max_ngram: int

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        *,
        max_ngram: int = 2,
        buckets: int = 10_000,
        text_col: str = "text",
    ) -> ImportanceResampler:
        """Fit on all texts of both corpora. Uses add-one smoothing, so an empty corpus has a uniform distribution."""
        if max_ngram < 1 or not 1 <= buckets <= MAX_BUCKETS:
            raise ValueError(
                f"An n-gram needs a word, and there must be from 1 to {MAX_BUCKETS} buckets"
            )
        raw_counts, target_counts = (
            bucket_counts(docs, max_ngram, buckets, text_col) + 1
            for docs in (raw, target)
        )
        ratios = (
            target_counts
            * float(raw_counts.sum())
            / (raw_counts * float(target_counts.sum()))
        )
        return cls(
            np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios]),
            max_ngram,
        )

    def _weigh(self, texts: pa.Array) -> pa.StructArray:
        words = split_alphanumeric(texts)
        rows, buckets = _hash_ngram_features(words, self.max_ngram, len(self.gains))
        weights = np.bincount(rows, self.gains[buckets], len(texts)).astype(np.int64)
        return to_struct_array(
            n_words=words.counts,
            n_features=np.bincount(rows, minlength=len(texts)),
            weight=weights,
        )

    def weigh(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``n_words``, ``n_features`` and ``weight`` columns, without a shuffle."""
        return with_struct_fields(
            docs, map_texts("importance_weight", text_col, self._weigh, _WEIGHT_TYPE)
        )

    def draw(
        self,
        docs: DataFrame,
        share: float,
        *,
        min_words: int = 0,
        seed: int | str = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the id, ``text_hash``, the columns added by :meth:`weigh`, ``score`` and ``rank`` for every row.

        Samples the fraction ``share`` of the rows with at least ``min_words`` words, rounded down. Sampled rows are
        ranked from 1 by descending score, then by ascending id with nulls last; all others have a null rank. Ids
        must be integers. Rows tied on both score and id get consecutive ranks. Other columns are ignored, and an
        empty input gives an empty result.
        """
        if not 0 <= share <= 1 or not isinstance(
            docs.select(id_col).schema[0].dataType, IntegralType
        ):
            raise ValueError(
                f"The share must be from 0 to 1, and {id_col} must hold whole numbers"
            )
        texts_df = docs.select(id_col, xxhash64(text_col), text_col).toDF(
            "id", "text_hash", "text"
        )
        scored_df = (
            self.weigh(texts_df)
            .drop("text")
            .withColumn("score", col("weight") + gumbel_noise(col("id"), seed))
        )
        scored_df = materialize(scored_df, "scores")
        is_eligible = col("n_words") >= min_words
        sample_size = math.floor(
            Fraction(str(share)) * scored_df.filter(is_eligible).count()
        )
        ranked_df = with_radix_rank(
            scored_df.filter(is_eligible), [bitwise_not("score"), col("id")]
        )
        ranked_df = ranked_df.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        )
        return ranked_df.unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        ).withColumnRenamed("id", id_col)

    def resample(
        self,
        docs: DataFrame,
        share: float,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        **options,
    ) -> DataFrame:
        """Return the rows sampled by :meth:`draw`, unchanged.

        Rows with the same id and text are kept or dropped together.
        """
        key_col = temp_column_name()
        sampled_df = self.draw(docs, share, id_col=id_col, text_col=text_col, **options)
        sampled_df = sampled_df.filter("rank IS NOT NULL").select(
            struct(col(id_col).alias("id"), "text_hash").alias(key_col)
        )
        join_key = struct(
            col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")
        )
        return (
            docs.withColumn(key_col, join_key)
            .join(materialize(sampled_df, "drawn"), key_col, "left_semi")
            .drop(key_col)
        )
