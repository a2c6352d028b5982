"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristic labeling functions vote on every document. Expectation-maximisation estimates
the accuracy of each from their agreement across the corpus. The resulting posterior probabilities
train a linear scorer on hashed word features, which replaces the heuristics' hard thresholds with a
single continuous score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.llm.arrays import count_pairs, expand_counts, splitmix64
from pixelkin.llm.frames import map_texts
from pixelkin.llm.label_models import AccuracyModel
from pixelkin.llm.linear import (
    LinearScorer,
    SampleLimit,
    CooMatrix,
    select_sample_keys,
    get_sampled_texts,
    collect_examples,
    sample_key_columns,
)
from pixelkin.llm.words import (
    LETTER,
    LOWER,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Words,
    classify_characters,
    ngram_hashes,
    split_words,
)
from pixelkin.runtime import materialize, scratch_scope

_HASHED_COLUMNS = 1 << 16
FEATURE_COUNT = _HASHED_COLUMNS + 1
TRAINING_SAMPLE = SampleLimit(texts=6_000, size=24 << 20)

# Caps the vote pattern table at 3 ** 12 rows.
MAX_LABELING_FUNCTIONS = 12

# Smoothing term added to the word count when averaging features, so a few unusual words don't reject a short text.
_PADDING_WORDS = 8

# Words longer than _LONGEST_WORD bytes are split into pieces of about _PIECE_BYTES, each treated as a word.
_LONGEST_WORD, _PIECE_BYTES = 64, 8

# Prior weight of the split-word feature: the log-odds penalty for a text made up entirely of ``unbroken`` pieces.
_SPLIT_WORD_WEIGHT = -8.0


def _split_long_words(words: Words) -> tuple[Words, np.ndarray]:
    """Split overlong words at UTF-8 character boundaries, and return the words with a mask marking the pieces."""
    is_long = words.lengths > _LONGEST_WORD
    if not is_long.any():
        return words, is_long
    word_idx, piece_idx = expand_counts(words.lengths[is_long] // _PIECE_BYTES)
    split_offsets = words.starts[is_long][word_idx] + piece_idx * _PIECE_BYTES
    while (is_continuation_byte := words.data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets += is_continuation_byte
    pieces, parent_indices = words.cut_at(split_offsets)
    return pieces, is_long[parent_indices]


class WordStats:
    """Per-word statistics for a batch of texts, shared by the labeling functions and feature extraction.

    Overlong words are split so that symbols and repeated characters are also detected in text without spaces.
    """

    def __init__(self, texts: pa.Array):
        self.words, self._is_piece = words, _ = _split_long_words(split_words(texts))
        ends = words.starts + words.lengths
        char_classes = classify_characters(words.data)
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self.final_mark = np.where(
            char_classes[ends - 1] & (PUNCTUATION | SYMBOL), words.data[ends - 1], 0
        )
        self.ends_in_double_mark = (self.final_mark != 0) & (
            self.final_mark == words.data[ends - 2]
        )
        self._within_text = words.hashes + splitmix64(words.rows)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``mask`` is true."""
        return self.words.total(mask) / np.maximum(self.words.counts, 1)

    @cached_property
    def occurrences(self) -> np.ndarray:
        """The number of times each word occurs in its text."""
        codes = pd.factorize(self._within_text)[0]
        return np.bincount(codes)[codes]

    @cached_property
    def repeats_last_word(self) -> np.ndarray:
        return (self.words.positions > 0) & (
            self._within_text == np.roll(self._within_text, 1)
        )

    @cached_property
    def ends_repeated_phrase(self) -> np.ndarray:
        """Whether each word ends a trigram that occurred earlier in the same text."""
        is_repeated = np.zeros(len(self.kinds), bool)
        is_repeated[2:] = pd.Series(ngram_hashes(self._within_text, 3)).duplicated()
        return is_repeated

    @cached_property
    def unbroken(self) -> np.ndarray:
        """Whether each word is a piece of an overlong word, excluding non-repeated text in scripts without spaces.

        All such scripts use at least three bytes per character in UTF-8.
        """
        return self._is_piece & (
            (self.words.data[self.words.starts] < 0xE0) | self.ends_repeated_phrase
        )


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold heuristic that votes good at or below ``good_up_to`` and junk at or above ``junk_from``.

    It abstains between the thresholds, and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[WordStats], np.ndarray]
    good_up_to: float
    junk_from: float
    min_words: int = 10

    def vote(self, facts: WordStats) -> np.ndarray:
        value = self.measure(facts)
        vote = (value <= self.good_up_to).astype(np.int8) - (value >= self.junk_from)
        return vote * (facts.words.counts >= self.min_words)


def _irregular_word_ratio(facts: WordStats) -> np.ndarray:
    return facts.share(
        (facts.kinds | UPPER | PUNCTUATION) != (LOWER | UPPER | PUNCTUATION)
    )


def _simpson_index(facts: WordStats) -> np.ndarray:
    """Compute Simpson's index: the probability that two words drawn from a text are the same."""
    return facts.share(facts.occurrences - 1) / np.maximum(facts.words.counts - 1, 1)


def _inverse_guiraud_index(facts: WordStats) -> np.ndarray:
    """Compute the inverse of Guiraud's index, a lexical diversity measure largely independent of text length."""
    return np.sqrt(facts.words.counts) / np.maximum(
        facts.words.total(1 / facts.occurrences), 1
    )


LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda facts: facts.share(facts.kinds & SYMBOL != 0), 0.1, 0.25
    ),
    LabelingFunction(
        "no_letters", lambda facts: facts.share(facts.kinds & LETTER == 0), 0.15, 0.3
    ),
    LabelingFunction("odd_words", _irregular_word_ratio, 0.2, 0.35),
    LabelingFunction(
        "capitals", lambda facts: facts.share(facts.kinds & LETTER == UPPER), 0.2, 0.4
    ),
    LabelingFunction(
        "exclamations",
        lambda facts: facts.share(facts.final_mark == ord("!")),
        0.1,
        0.3,
    ),
    LabelingFunction(
        "double_marks", lambda facts: facts.share(facts.ends_in_double_mark), 0.05, 0.25
    ),
    LabelingFunction(
        "stutter", lambda facts: facts.share(facts.repeats_last_word), 0.1, 0.25
    ),
    LabelingFunction(
        "repeated_phrases",
        lambda facts: facts.share(facts.ends_repeated_phrase),
        0.3,
        0.6,
    ),
    LabelingFunction("dominant_words", _simpson_index, 0.05, 0.1),
    LabelingFunction("few_different_words", _inverse_guiraud_index, 0.35, 0.55),
    LabelingFunction("unbroken", lambda facts: facts.share(facts.unbroken), 0.2, 0.6),
)


def _apply_labeling_functions(
    facts: WordStats, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.stack([lf.vote(facts) for lf in labeling_functions], axis=1)


def _hashed_features(facts: WordStats) -> CooMatrix:
    """Build hashed frequency features for words, word shapes, shape bigrams and repetition types.

    All ``unbroken`` pieces count as the same word, which has the last column reserved for it.
    """
    words = facts.words
    length_bucket = np.frexp(words.lengths)[1]
    shapes = (
        facts.kinds
        | facts.final_mark.astype(np.int64) << 8
        | facts.ends_in_double_mark << 16
    )
    previous_shapes = np.where(words.positions > 0, np.roll(shapes, 1), 0)
    is_dominant = (facts.occurrences > 3) & (
        4 * facts.occurrences > words.counts[words.rows]
    )
    repetition_flags = (
        facts.repeats_last_word | facts.ends_repeated_phrase << 1 | is_dominant << 2
    )
    feature_groups = (
        words.hashes,
        shapes,
        facts.kinds | length_bucket << 8,
        shapes | previous_shapes << 24,
        repetition_flags,
    )
    hashes = [
        splitmix64(values.astype(np.uint64) + (group_id << 56))
        for group_id, values in enumerate(feature_groups)
    ]
    columns = (np.concatenate(hashes) & (_HASHED_COLUMNS - 1)).astype(np.int64)
    columns[np.flatnonzero(facts.unbroken)] = _HASHED_COLUMNS
    rows, columns, counts = count_pairs(
        np.tile(words.rows, len(feature_groups)), columns, FEATURE_COUNT
    )
    return CooMatrix(
        rows, columns, counts / (words.counts[rows] + _PADDING_WORDS), len(words.counts)
    )


@dataclass(frozen=True)
class QualityClassifier:
    labellers: Sequence[LabelingFunction]
    label_model: AccuracyModel
    scorer: LinearScorer

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        sample_limit: SampleLimit = TRAINING_SAMPLE,
    ) -> QualityClassifier:
        """Fit the label model on the votes for all rows, and the scorer on a sample capped by ``sample_limit``.

        Null text is treated as empty. Empty input gives a classifier that rejects only texts with no words and
        texts dominated by overlong words.
        """
        if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"There may be at most {MAX_LABELING_FUNCTIONS} labellers")

        def compute_vote_patterns(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    bytes,
                    _apply_labeling_functions(WordStats(texts), labeling_functions),
                ),
                pa.binary(),
            )

        with scratch_scope(docs.sparkSession):
            pattern = map_texts(
                "vote_on_quality", text_col, compute_vote_patterns, "binary"
            ).alias("pattern")
            votes_df = materialize(
                docs.select(*sample_key_columns(text_col), pattern), "votes"
            )
            patterns, counts = (
                votes_df.groupBy("pattern").count().toArrow().sort_by("pattern").columns
            )
            sample_keys = select_sample_keys(votes_df, sample_limit)

        # Prior: a labeling function rarely flags good text, but detects only one type of junk.
        prior_model = AccuracyModel(
            0.9, np.repeat([[0.35], [0.99]], len(labeling_functions), axis=1)
        )
        votes = np.frombuffer(b"".join(patterns.to_pylist()), np.int8).reshape(
            -1, len(labeling_functions)
        )
        label_model = AccuracyModel.fit(votes, counts.to_numpy(), prior_model)

        def build_examples(texts: pa.Array) -> tuple[CooMatrix, np.ndarray]:
            stats = WordStats(texts)
            return _hashed_features(stats), label_model.posterior(
                _apply_labeling_functions(stats, labeling_functions)
            )

        features, labels = collect_examples(
            get_sampled_texts(docs, text_col, sample_keys), build_examples
        )
        prior_scorer = LinearScorer(
            np.append(np.zeros(_HASHED_COLUMNS), _SPLIT_WORD_WEIGHT), bias=2.0
        )
        return cls(
            labeling_functions,
            label_model,
            prior_scorer.fitted_to(features, labels, penalty=0.05),
        )

    @property
    def accuracies(self) -> dict[str, tuple[float, float]]:
        """The estimated accuracy of each labeling function's votes, as ``(on junk, on good documents)``."""
        return {
            lf.name: tuple(pair)
            for lf, pair in zip(self.labellers, self.label_model.accuracies.T)
        }

    def _score(self, text_col: str) -> Column:
        scorer = self.scorer

        def score_batch(texts: pa.Array) -> pa.Array:
            stats = WordStats(texts)
            return pa.array(
                scorer.probabilities(_hashed_features(stats)) * (stats.words.counts > 0)
            )

        return map_texts("score_quality", text_col, score_batch, "double")

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability that the whole text is good, and ``keep``, whether it reaches ``threshold``.

        Texts that are null or have no words score 0. Identical texts get the same score, no shuffle is needed, and
        existing columns with these two names are replaced. Texts are never truncated, and need working memory of
        about 60 times their size.
        """
        scored_df = docs.withColumn(
            "score", with_pushdown_barrier(self._score(text_col))
        )
        return scored_df.withColumn("keep", col("score") >= threshold)

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._score(text_col) >= threshold)
