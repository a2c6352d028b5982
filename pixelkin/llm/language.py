"""Language identification with unigram models marginalised over segmentations.

All languages share a fixed vocabulary of byte pieces, and each has its own piece probabilities.
A word's probability is the sum over all its segmentations, which the forward algorithm computes
without enumerating them (Kudo, 2018). The probabilities are trained by expectation-maximisation (EM)
on the word counts of all labelled texts: tasks compute expected piece counts with the forward-backward
algorithm, and Spark aggregates them.

A uniform background model represents everything outside the training languages. It fits unseen
scripts and gibberish better than any language model does, so it absorbs their posterior probability.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pixelkin.llm.arrays import (
    to_struct_array,
    counts_to_offsets,
    count_pairs,
    expand_counts,
    chunk_by_cost,
)
from pixelkin.llm.frames import (
    clean_text,
    map_texts,
    aggregate_text_slices,
    with_struct_fields,
)
from pixelkin.llm.words import Words, split_terms
from pixelkin.runtime import materialize, scratch_scope, compute_task_count

UNDETERMINED = "und"

# Limits the size of the model sent to every task: 400 kB per language for a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 300

# Path weights are scaled by ``_BYTE_SCALE`` per byte, which keeps them in float64 range for up to ``_SCALED_BYTES``.
_BYTE_SCALE, _SCALED_BYTES = 1e4, 48

_SLICE_BYTES = 2 << 20
_WORDS_PER_TASK = 500_000
_BYTES_PER_LATTICE = 1 << 16
_MAX_CACHED_SCORES = 3_000_000
_RESULT_TYPE = "struct<lang_pred:string,score:double,bits_per_byte:double>"


@dataclass(frozen=True)
class PieceVocabulary:
    """Trie of byte pieces. Node 0 is the root, and ``branches[n - 1]`` encodes the ``(parent, byte)`` edge to node n."""

    branches: pd.Index
    piece_at_node: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Collection[bytes]) -> PieceVocabulary:
        if not {bytes([byte]) for byte in range(256)} <= set(pieces):
            raise ValueError(
                "Every single byte must be a piece, so that every text has a segmentation"
            )
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_at_node = np.full(len(nodes), -1)
        piece_at_node[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        branches = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(branches, piece_at_node, len(pieces))

    @classmethod
    def load(cls, rank_file: Path | str) -> PieceVocabulary:
        """Load a byte-level ``.tiktoken`` file with one base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(rank_file).read_bytes().splitlines()
            ]
        )


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words, with byte boundaries as nodes and pieces as edges.

    Every segmentation passes through each boundary that no piece spans, so the sum over segmentations factorises
    over the *stretches* between such boundaries. Nearly all stretches are short, even in scripts without spaces, and
    are processed with vectorised operations. Long ones, such as a repeated letter, are summed edge by edge in log space.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        lengths = pc.binary_length(words).to_numpy() + 1
        symbols = np.frombuffer(
            b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""]), np.uint8
        )
        word_ids = np.repeat(np.arange(len(words)), lengths)
        word_ends = np.repeat(np.cumsum(lengths), lengths)

        edges = [np.empty((3, 0), np.int32)]
        sources = targets = np.arange(len(word_ids))
        nodes = np.zeros(len(word_ids), np.int64)
        max_targets = sources + 1
        while len(nodes):
            nodes = vocabulary.branches.get_indexer(nodes * 256 + symbols[targets]) + 1
            active = np.flatnonzero((nodes > 0) & (targets < word_ends[sources]))
            sources = sources[active]
            targets = targets[active] + 1
            nodes = nodes[active]
            pieces = vocabulary.piece_at_node[nodes]
            edges.append(
                np.array([sources, targets, pieces], np.int32).compress(
                    pieces >= 0, axis=1
                )
            )
            max_targets[edges[-1][0]] = edges[-1][1]
        sources, targets, self._pieces = np.concatenate(edges, axis=1)

        # A boundary between two stretches gets two indices: the end of one stretch and the start of the next.
        cut_points = np.append(
            0,
            np.flatnonzero(
                np.maximum.accumulate(max_targets) == np.arange(1, len(word_ids) + 1)
            )
            + 1,
        )
        self._word = word_ids[cut_points[:-1]]
        self._word_count = len(words)
        self._lengths = np.diff(cut_points)
        self._stretch = np.repeat(
            np.arange(len(self._lengths), dtype=np.int32), self._lengths
        )[sources]
        self._sources, self._targets = sources + self._stretch, targets + self._stretch
        self._first = cut_points[:-1] + np.arange(len(self._lengths))
        self._last = self._first + self._lengths

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, starts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a forward or backward pass over the lattice.

        The returned function maps piece probabilities to the log sum over all paths from ``starts`` to each boundary.
        """
        depths = np.abs(sources - starts[self._stretch])
        is_long = (self._lengths > _SCALED_BYTES)[self._stretch]
        short_edges, long_edges = np.flatnonzero(~is_long), np.flatnonzero(is_long)
        long_edges = long_edges[np.argsort(depths[long_edges], kind="stable")]
        # Edges with the same source depth have distinct targets, so each depth can be updated in one vectorised step.
        edges_by_depth = short_edges[
            np.argsort(depths[short_edges].astype(np.uint8), kind="stable")
        ]
        powers = _BYTE_SCALE ** np.arange(_SCALED_BYTES + 1)
        spans = self._targets - self._sources
        steps = [
            (sources[edges], targets[edges], self._pieces[edges], powers[spans[edges]])
            for edges in np.split(
                edges_by_depth, np.cumsum(np.bincount(depths[short_edges]))[:-1]
            )
        ]
        stretch_starts = np.repeat(starts, self._lengths + 1)
        long_pieces = self._pieces[long_edges]
        log_scales = np.abs(np.arange(len(stretch_starts)) - stretch_starts) * math.log(
            _BYTE_SCALE
        )

        def compute_log_sums(probabilities: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(log_scales))
            sums[starts] = 1
            for step_sources, step_targets, pieces, scales in steps:
                sums[step_targets] += (
                    sums[step_sources] * probabilities[pieces] * scales
                )
            with np.errstate(divide="ignore"):
                log_sums = memoryview(np.log(sums) - log_scales)
            log_weights = np.log(probabilities[long_pieces])
            for source, target, log_weight in zip(
                *map(
                    memoryview, (sources[long_edges], targets[long_edges], log_weights)
                )
            ):
                incoming = log_sums[source] + log_weight
                current = log_sums[target]
                log_sums[target] = max(incoming, current) + math.log1p(
                    math.exp(-abs(incoming - current))
                )
            return np.asarray(log_sums)

        return compute_log_sums

    @cached_property
    def _forward(self) -> Callable[[np.ndarray], np.ndarray]:
        return self._sweep(self._sources, self._targets, self._first)

    def log_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over its segmentations."""
        return np.bincount(
            self._word, self._forward(probabilities)[self._last], self._word_count
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting words by ``word_counts``."""
        forward = self._forward(probabilities)
        backward = self._sweep(self._targets, self._sources, self._last)(probabilities)
        context_weights = np.exp(
            forward[self._sources]
            + backward[self._targets]
            - forward[self._last][self._stretch]
        )
        weights = context_weights * word_counts[self._word][self._stretch]
        return probabilities * np.bincount(self._pieces, weights, len(probabilities))


def _iter_lattices(
    vocabulary: PieceVocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a slice and a lattice per chunk of words. Chunks fit in the CPU cache unless a single word exceeds it."""
    for chunk in chunk_by_cost(
        pc.binary_length(words).to_numpy() + 1, _BYTES_PER_LATTICE
    ):
        yield chunk, Lattice(vocabulary, words[chunk])


def _words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenise and dictionary-encode the texts, returning all words, their codes and the distinct words as bytes."""
    terms = split_terms(texts)
    codes, unique_hashes = pd.factorize(terms.hashes)
    term_indices = np.empty(len(unique_hashes), np.int64)
    term_indices[codes] = np.arange(len(codes))
    word_ids, byte_offsets = expand_counts(terms.lengths[term_indices])
    buffers = (
        counts_to_offsets(terms.lengths[term_indices]).astype(np.int32),
        terms.data[terms.starts[term_indices][word_ids] + byte_offsets],
    )
    return (
        terms,
        codes,
        pa.Array.from_buffers(
            pa.binary(), len(term_indices), [None, *map(pa.py_buffer, buffers)]
        ),
    )


def _count_words(batch: pa.RecordBatch, languages: list[str]) -> pa.RecordBatch:
    terms, codes, words = _words(batch["text"])
    language_ids = (
        pc.index_in(batch["language"], pa.array(languages)).to_numpy().astype(np.int64)
    )
    language, word, count = count_pairs(language_ids[terms.rows], codes, len(words))
    return pa.record_batch(
        {"language": language, "word": words.take(word), "count": count}
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: PieceVocabulary,
    probabilities: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros_like(probabilities)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["language"], language))
            for chunk, lattice in _iter_lattices(vocabulary, words["word"]):
                expected[language] += lattice.expected_counts(
                    probabilities[language], words["count"][chunk].to_numpy()
                )
    cells = np.flatnonzero(expected)
    yield pa.record_batch({"cell": cells, "expected": expected.flat[cells]})


def _run_em_step(
    words: DataFrame,
    vocabulary: PieceVocabulary,
    probabilities: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per language and piece to the driver."""
    e_step = partial(
        _compute_expected_counts, vocabulary=vocabulary, probabilities=probabilities
    )
    totals = (
        words.mapInArrow(e_step, "cell bigint, expected double")
        .groupBy("cell")
        .sum("expected")
        .toArrow()
    )
    counts = np.full_like(probabilities, 1 / vocabulary.size)
    # Round to float32 to mask differences in summation order across tasks, so that reruns are reproducible.
    counts.flat[totals[0].to_numpy()] += totals[1].to_numpy().astype(np.float32)
    return (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / vocabulary.size


class _WordScoreCache:
    """Bounded cache of each word's log probability per language. Most words recur, so this avoids rescoring them."""

    def __init__(self, vocabulary: PieceVocabulary, probabilities: np.ndarray):
        self._vocabulary = vocabulary
        self._probabilities = probabilities
        self._hashes = pd.Index([], np.uint64)
        self._scores = np.empty((len(probabilities), 0))

    def of(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return the log probabilities of the distinct ``words``, with a row per language and a column per word."""
        cache_indices = self._hashes.get_indexer(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        scores = np.empty((len(self._probabilities), len(words)))
        scores[:, cache_indices >= 0] = self._scores[
            :, cache_indices[cache_indices >= 0]
        ]
        for chunk, lattice in _iter_lattices(self._vocabulary, words.take(misses)):
            for language, probabilities in enumerate(self._probabilities):
                scores[language, misses[chunk]] = lattice.log_probabilities(
                    probabilities
                )
        if self._scores.size + 3 * len(self._hashes) < _MAX_CACHED_SCORES:
            self._hashes = self._hashes.append(pd.Index(hashes[misses]))
            self._scores = np.hstack([self._scores, scores[:, misses]])
        return scores


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one unigram model per language.

    ``probabilities[i]`` holds the piece probabilities of ``languages[i]``, trained on ``text_counts[i]`` texts.
    """

    vocabulary: PieceVocabulary
    languages: list[str]
    text_counts: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        vocabulary: PieceVocabulary,
        *,
        text_col: str = "text",
        language_col: str = "lang",
        iterations: int = 3,
        smoothing: float = 0.01,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageIdentifier:
        """Train on all rows with a non-null language and at least one letter. Duplicate rows each count.

        ``smoothing`` is the fraction of each language's probability mass spread uniformly over all pieces.
        If no row qualifies, the model has no languages and predicts ``und`` for every text. Raises ``ValueError``
        if there are more than ``max_languages`` languages, which usually indicates the wrong column.
        """
        spark = docs.sparkSession
        labelled = docs.select(
            col(language_col).cast("string").alias("language"),
            clean_text(text_col).alias("text"),
        )
        labelled = labelled.where(
            col("language").isNotNull() & col("text").rlike(r"\p{L}")
        )
        language_counts = dict(
            labelled.groupBy("language")
            .count()
            .orderBy("language")
            .limit(max_languages + 1)
            .collect()
        )
        if len(language_counts) > max_languages:
            raise ValueError(
                f"Column {language_col} has more than {max_languages} different languages"
            )

        probabilities = np.full(
            (len(language_counts), vocabulary.size), 1 / vocabulary.size
        )
        if language_counts:
            count_words = partial(_count_words, languages=list(language_counts))
            partial_counts = aggregate_text_slices(
                labelled,
                count_words,
                "language bigint, word binary, count bigint",
                _SLICE_BYTES,
            )
            with scratch_scope(spark):
                words = materialize(
                    partial_counts.groupBy("language", "word").agg(
                        F.sum("count").alias("count")
                    ),
                    "words",
                )
                words = words.coalesce(
                    compute_task_count(spark, words.count(), _WORDS_PER_TASK)
                )
                for _ in range(iterations):
                    sorted_words = words.sortWithinPartitions("language")
                    probabilities = _run_em_step(
                        sorted_words, vocabulary, probabilities, smoothing
                    )
        return cls(
            vocabulary,
            list(language_counts),
            np.array(list(language_counts.values())),
            probabilities,
        )

    @cached_property
    def _word_scores(self) -> _WordScoreCache:
        background = np.full(self.vocabulary.size, 1 / self.vocabulary.size)
        return _WordScoreCache(
            self.vocabulary, np.vstack([self.probabilities, background])
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        terms, codes, words = _words(texts)
        hashes = np.empty(len(words), np.uint64)
        hashes[codes] = terms.hashes
        log_likelihoods = np.array(
            [
                terms.total(scores[codes])
                for scores in self._word_scores.of(hashes, words)
            ]
        )

        # The last row is the background model, whose prior weight equals one training text.
        log_joint = log_likelihoods + np.log(np.append(self.text_counts, 1))[:, None]
        best_language = log_joint[: len(self.languages) or 1].argmax(axis=0)
        has_prediction = _has_letter(texts) & bool(self.languages)
        best_indices = best_language, np.arange(len(texts))
        bits = -log_likelihoods[best_indices] / np.log(2)
        odds = np.exp(log_joint - log_joint.max(axis=0))
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_prediction, best_language, len(self.languages))
            ),
            score=has_prediction * odds[best_indices] / odds.sum(axis=0),
            bits_per_byte=pa.array(
                bits / np.maximum(terms.total(terms.lengths + 1), 1),
                mask=~has_prediction,
            ),
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most likely trained language ``lang_pred``, its posterior ``score``, and ``bits_per_byte`` under it.

        Ties resolve to the language that sorts first. Gibberish and unseen scripts score near 0. A text that is null
        or has no letters gets ``und``, score 0 and null ``bits_per_byte``. Rows are scored independently without a
        shuffle, and existing columns with these three names are replaced. Texts are never truncated. Working memory
        is about thirty times the size of a text, and several hundred times the size of its longest word.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_batch(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._identify(texts)

        return with_struct_fields(
            docs,
            map_texts(
                "identify_language",
                text_col,
                identify_batch,
                _RESULT_TYPE,
                _SLICE_BYTES,
            ),
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        wanted: Collection[str] | None = None,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows identified as a ``wanted`` language (any by default) with a score of at least ``min_score``.

        No columns are added. A model with no languages cannot classify, so it drops only texts without letters.
        """
        allowed_languages = pa.array(
            list(self.languages if wanted is None else wanted), pa.string()
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def is_accepted(texts: pa.Array) -> pa.Array:
            if not broadcast_model.value.languages:
                return pa.array(_has_letter(texts))
            language, score, bits = broadcast_model.value._identify(texts).flatten()
            return pc.and_(
                pc.and_(bits.is_valid(), pc.is_in(language, allowed_languages)),
                pc.greater_equal(score, min_score),
            )

        return docs.where(
            map_texts("accept_language", text_col, is_accepted, "boolean", _SLICE_BYTES)
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
