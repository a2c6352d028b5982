"""Toxicity scoring with weak supervision.

Labeling functions (LFs) based on lexicons and regex patterns vote on every document. In addition to
the built-in lexicons, a word lexicon and a stem lexicon are mined from any available human labels to
cover abuse in other languages. A generative label model estimates the LFs' accuracies and correlations
over the whole corpus. Its posterior probabilities are used to train a linear classifier, which also
learns words that only co-occur with lexicon terms.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.llm.abuse_lexicons import LEXICONS, PATTERNS
from pixelkin.llm.arrays import count_pairs
from pixelkin.llm.frames import clean_text, map_texts, aggregate_text_slices
from pixelkin.llm.label_models import DependencyModel
from pixelkin.llm.linear import (
    LinearScorer,
    SampleLimit,
    CooMatrix,
    select_sample_keys,
    get_sampled_texts,
    collect_examples,
    sample_key_columns,
)
from pixelkin.llm.words import split_terms
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, scratch_scope

# Training sample limit per stratum: texts on which at least one LF fires, and texts on which none does.
TRAINING_SAMPLE = SampleLimit(texts=12_000, size=48 << 20)
MAX_MINED_LABELS = 25_000

# Limits the vote pattern table to 2 ** 16 rows per human label value.
MAX_LABELING_FUNCTIONS = 16

_STEM_BYTES = (4, 5, 6, 7)
_MIN_SUPPORT = 1.5


def _hit_density(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Normalize hits by text length so that 1 is too many to be incidental: two in 180 words, or ten in 4,400."""
    return hits / (0.15 * np.sqrt(np.maximum(word_counts, 50)))


class LookupKeys:
    """Lookup keys for each word in a batch of texts: the full-word hash and several shorter prefixes (stems)."""

    def __init__(self, texts: pa.Array):
        self.texts, self.terms = texts, split_terms(texts)
        first_bytes = self.terms.packed(self.terms.starts, self.terms.lengths)
        indices_by_stem_size = {
            size: np.flatnonzero(self.terms.lengths > size) for size in _STEM_BYTES
        }
        stems = [
            first_bytes[word_indices] & ((1 << 8 * size) - 1)
            for size, word_indices in indices_by_stem_size.items()
        ]
        self.keys = np.concatenate([self.terms.hashes | (1 << 63), *stems]).view(
            np.int64
        )
        self.words = np.concatenate(
            [np.arange(len(first_bytes)), *indices_by_stem_size.values()]
        )

    @staticmethod
    def is_stem(keys: np.ndarray) -> np.ndarray:
        return keys >= 0

    def find(self, keys: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and key index of every match against ``keys``."""
        key_indices = keys.get_indexer(self.keys)
        hits = np.flatnonzero(key_indices >= 0)
        return self.words[hits], key_indices[hits]

    def densities(self, keys: pd.Index) -> CooMatrix:
        """Return a sparse text-by-key matrix of hit densities, capped at 1."""
        word_indices, key_indices = self.find(keys)
        rows, columns, hits = count_pairs(
            self.terms.rows[word_indices], key_indices, len(keys)
        )
        return CooMatrix(
            rows,
            columns,
            np.minimum(_hit_density(hits, self.terms.counts[rows]), 1),
            len(self.texts),
        )


class LabelingFunctions:
    """One LF per lexicon or pattern, firing on any hit, plus a density LF so that incidental hits count less."""

    def __init__(self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]):
        self.names = [*lexicons, *patterns, "dense_hits"]
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"There may be at most {MAX_LABELING_FUNCTIONS} voters")
        self._patterns = list(patterns.values())
        self._keys = pd.Index(np.concatenate(list(lexicons.values()))).unique()
        self._members = [self._keys.isin(keys) for keys in lexicons.values()]

    def hits(self, lookup_keys: LookupKeys) -> np.ndarray:
        """Return a text-by-LF matrix with the number of matching words or regex matches."""
        word_indices, key_indices = lookup_keys.find(self._keys)

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return np.bincount(
                lookup_keys.terms.rows[np.unique(indices)],
                minlength=len(lookup_keys.texts),
            )

        pattern_hits = [
            pc.count_substring_regex(lookup_keys.texts, pattern, ignore_case=True)
            for pattern in self._patterns
        ]
        lexicon_hits = [
            count_per_text(word_indices[in_lexicon[key_indices]])
            for in_lexicon in self._members
        ]
        return np.column_stack(
            [*lexicon_hits, *pattern_hits, count_per_text(word_indices)]
        )

    def fired(self, lookup_keys: LookupKeys) -> np.ndarray:
        hits = self.hits(lookup_keys)
        is_dense = (hits[:, -1] > 1) & (
            _hit_density(hits[:, -1], lookup_keys.terms.counts) >= 0.75
        )
        return np.column_stack([hits[:, :-1] > 0, is_dense])


def _whole_word_keys(words: str) -> np.ndarray:
    keys = LookupKeys(pa.array([words])).keys
    return keys[~LookupKeys.is_stem(keys)]


def _find_toxic_terms(
    sample: DataFrame,
    label_fn: Callable[[pa.RecordBatch, LookupKeys], np.ndarray],
    precision: float,
) -> pa.Table:
    """Return ``(key, toxic, clean)`` for each word and stem in a bounded sample that occurs mostly in toxic texts."""

    def sum_densities(batch: pa.RecordBatch) -> pa.RecordBatch:
        lookup_keys = LookupKeys(batch["text"])
        keys = pd.Index(lookup_keys.keys).unique()
        densities = lookup_keys.densities(keys)
        toxic_weights = label_fn(batch, lookup_keys)[densities.rows] * densities.values
        # Round to integer thousandths so the sums are order-independent and reruns are deterministic.
        sums = [
            np.bincount(densities.columns, np.rint(1000 * weights), len(keys))
            for weights in (toxic_weights, densities.values - toxic_weights)
        ]
        return pa.record_batch(
            [keys.to_numpy(), *np.array(sums, np.int64)], ["key", "toxic", "clean"]
        )

    partial_sums = aggregate_text_slices(
        sample, sum_densities, "key bigint, toxic bigint, clean bigint"
    )
    totals = partial_sums.groupBy("key").agg(
        *((F.sum(column) / 1000).alias(column) for column in ("toxic", "clean"))
    )
    toxic_terms = totals.where(
        f"toxic >= {_MIN_SUPPORT} AND toxic >= {precision} * (toxic + clean)"
    )
    return toxic_terms.toArrow().sort_by(
        [("toxic", "descending"), ("key", "ascending")]
    )


def _greedy_set_cover(densities: CooMatrix, costs: np.ndarray) -> list[int]:
    """Greedily select columns that cover the toxic texts, excluding terms that only co-occur with selected ones."""
    uncovered = np.ones(densities.row_count)
    costs = costs.copy()
    selected = []
    # Require a gain of 1% of the texts to exclude spurious terms from mislabeled or duplicated texts.
    min_gain = max(_MIN_SUPPORT, densities.row_count / 100)
    while len(selected) < len(costs):
        gains = (
            np.bincount(
                densities.columns,
                np.minimum(densities.values, uncovered[densities.rows]),
                len(costs),
            )
            - costs
        )
        best = int(gains.argmax())
        if gains[best] < min_gain:
            break
        mask = densities.columns == best
        uncovered[densities.rows[mask]] = np.maximum(
            uncovered[densities.rows[mask]] - densities.values[mask], 0
        )
        costs[best] = np.inf
        selected.append(best)
    return selected


def _mine_lexicons(
    labeled_texts: DataFrame, sample_limit: SampleLimit
) -> dict[str, np.ndarray]:
    """Mine word and stem lexicons that separate toxic from clean ``(text, toxic)`` rows."""
    toxic_terms = _find_toxic_terms(
        labeled_texts, lambda batch, _: batch["toxic"].to_numpy(), precision=0.75
    )
    keys = toxic_terms["key"].to_numpy()
    costs = toxic_terms["clean"].to_numpy()
    toxic_texts = labeled_texts.where("toxic = 1")
    sample_keys = select_sample_keys(
        toxic_texts.select(sample_key_columns("text")), sample_limit
    )
    densities, _ = collect_examples(
        get_sampled_texts(toxic_texts, "text", sample_keys),
        lambda texts: (
            LookupKeys(texts).densities(pd.Index(keys)),
            np.ones(len(texts)),
        ),
    )
    lexicon_masks = {
        "mined_words": ~LookupKeys.is_stem(keys),
        "mined_stems": LookupKeys.is_stem(keys),
    }
    return {
        name: keys[_greedy_set_cover(densities, np.where(mask, costs, np.inf))]
        for name, mask in lexicon_masks.items()
    }


def _extract_features(
    lookup_keys: LookupKeys, lfs: LabelingFunctions, vocabulary: pd.Index
) -> CooMatrix:
    """Build the feature matrix: log hit count and hit density per LF, then the density of each ``vocabulary`` key."""
    hits = lfs.hits(lookup_keys)
    term_features = lookup_keys.densities(vocabulary)
    lf_features = np.hstack(
        [
            np.log1p(hits),
            np.minimum(_hit_density(hits, lookup_keys.terms.counts[:, None]), 1.5),
        ]
    )
    rows, columns = np.nonzero(lf_features)
    return CooMatrix(
        np.concatenate([rows, term_features.rows]),
        np.concatenate([columns, term_features.columns + lf_features.shape[1]]),
        np.concatenate([lf_features[rows, columns], term_features.values]),
        term_features.row_count,
    )


def _fit_label_model(
    votes: DataFrame, labels: DataFrame, num_lfs: int
) -> DependencyModel:
    votes_with_labels = join_lookup(
        votes.select("id", "pattern"), labels, ["id"], "left"
    )
    pattern_counts = votes_with_labels.groupBy("pattern", "toxic").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("toxic", "ascending")]
    )
    fired = (
        pattern_counts["pattern"].to_numpy()[:, None] >> np.arange(num_lfs)
    ) & 1 == 1
    return DependencyModel.fit(
        fired, pattern_counts["count"].to_numpy(), pattern_counts["toxic"].to_numpy()
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    voters: LabelingFunctions
    label_model: DependencyModel
    vocabulary: pd.Index
    scorer: LinearScorer

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        sample: SampleLimit = TRAINING_SAMPLE,
        max_mined_labels: int = MAX_MINED_LABELS,
    ) -> ToxicityClassifier:
        """Train on ``docs``, using optional 0/1 ``labels`` for a subset of their ids.

        The label model is fitted on all rows and labels. Lexicons are mined from at most ``max_mined_labels``
        labeled ids, and the classifier is fitted on at most twice ``sample``. Null labels and labels with
        a null id are ignored, and an id with conflicting labels is treated as toxic. With no rows or labels,
        the classifier falls back to the given lexicons and patterns.
        """
        spark = docs.sparkSession
        texts = docs.select(col(id_col).alias("id"), clean_text(text_col).alias("text"))
        if labels is None:
            labels = docs.select(id_col, lit(0).alias(label_col)).limit(0)
        labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("toxic")
        ).dropna()
        labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))

        with scratch_scope(spark):
            sampled_labels = labels.orderBy(xxhash64("id"), "id").limit(
                max_mined_labels
            )
            labeled_texts = (
                texts.join(broadcast(sampled_labels), "id")
                .groupBy("text")
                .agg(F.max("toxic").alias("toxic"))
            )
            mined_lexicons = _mine_lexicons(
                materialize(labeled_texts, "labelled"), sample
            )
            lfs = LabelingFunctions(
                {name: _whole_word_keys(words) for name, words in lexicons.items()}
                | mined_lexicons,
                patterns,
            )

            def compute_vote_bitmask(texts: pa.Array) -> pa.Array:
                return pa.array(
                    lfs.fired(LookupKeys(texts)) @ (1 << np.arange(len(lfs.names)))
                )

            vote_pattern = map_texts(
                "vote_on_toxicity", "text", compute_vote_bitmask, "bigint"
            ).alias("pattern")
            votes = materialize(
                texts.select("id", *sample_key_columns("text"), vote_pattern), "votes"
            )
            label_model = _fit_label_model(votes, labels, len(lfs.names))

            def compute_posterior(lookup_keys: LookupKeys) -> np.ndarray:
                return label_model.posterior(lfs.fired(lookup_keys))

            sample_keys = pa.concat_tables(
                select_sample_keys(votes.where(condition), sample)
                for condition in ("pattern > 0", "pattern = 0")
            )
            examples = materialize(
                get_sampled_texts(texts, "text", sample_keys), "examples"
            )
            toxic_terms = _find_toxic_terms(
                examples,
                lambda _, lookup_keys: compute_posterior(lookup_keys),
                precision=0.8,
            )
            vocabulary = pd.Index(toxic_terms["key"].to_numpy())

            def build_examples(texts: pa.Array) -> tuple[CooMatrix, np.ndarray]:
                lookup_keys = LookupKeys(texts)
                return _extract_features(
                    lookup_keys, lfs, vocabulary
                ), compute_posterior(lookup_keys)

            features, targets = collect_examples(examples, build_examples)

        # Start with positive weights for LF features and zero for all others, so only hits indicate toxicity by default.
        initial_scorer = LinearScorer(
            np.repeat([1.5, 0.0], [2 * len(lfs.names), len(vocabulary)]), bias=-4.0
        )
        return cls(
            lfs,
            label_model,
            vocabulary,
            initial_scorer.fitted_to(features, targets, penalty=0.3, steps=150),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``: 1 if ``score >= threshold``, else 0.

        Each score depends only on the row's full text. Null and empty texts score the same as a text with
        no hits. No shuffle is required, and existing columns with these two names are replaced. Texts are
        never truncated, and scoring one uses about 40 times its size in working memory.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.scorer.probabilities(
                    _extract_features(LookupKeys(texts), self.voters, self.vocabulary)
                )
            )

        scored = docs.withColumn(
            "score",
            with_pushdown_barrier(
                map_texts("score_toxicity", text_col, score_batch, "double")
            ),
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
