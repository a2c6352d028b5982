"""Executor-side routines for repeated passage detection: split texts into excerpts and match them within a shard.

A *window* is a fixed number of consecutive words. Its *anchor* is the minimum hash of the shorter n-grams inside
it (winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical windows have the same anchor at any position.
An *excerpt* covers consecutive windows with the same anchor, and every window belongs to exactly one excerpt.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pixelkin.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    expand_counts,
    splitmix64,
    is_run_start,
)
from pixelkin.llm.words import Words, split_words

EXCERPTS_TYPE = (
    "array<struct<start:bigint,length:bigint,anchor:bigint,fingerprint:bigint>>"
)

# The base must be odd to be invertible modulo 2 ** 64. This value is floor(2 ** 64 / golden ratio).
_HASH_BASE = 0x9E3779B97F4A7C15


class _RollingHash:
    """Polynomial rolling hash that hashes any span of words in constant time."""

    def __init__(self, words: Words):
        powers, self._inverses = (
            np.cumprod(np.full(len(words.starts), factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.cumulative_sum(words.hashes * powers, include_initial=True)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)


def _window_start_indices(words: Words, window: int) -> np.ndarray:
    return np.flatnonzero(words.positions + window <= words.counts[words.rows])


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_excerpts(texts: pa.Array, window: int, anchor_words: int) -> pa.ListArray:
    """Split each text into excerpts, capped at the number of windows that can contain one ``anchor_words``-gram."""
    words = split_words(texts)
    max_windows = window - anchor_words + 1
    hasher = _RollingHash(words)
    starts = _window_start_indices(words, window)
    anchors = _sliding_window_min(
        hasher.of(np.arange(len(words.starts) - anchor_words + 1), anchor_words),
        max_windows,
    )[starts]
    group_starts = np.flatnonzero(
        is_run_start(anchors) | is_run_start(words.rows[starts])
    )
    group_idx, chunk_idx = expand_counts(
        -(-np.diff(group_starts, append=len(starts)) // max_windows)
    )
    first_windows = group_starts[group_idx] + chunk_idx * max_windows
    starts, lengths = (
        starts[first_windows],
        np.diff(first_windows, append=len(starts)) + window - 1,
    )
    excerpts = to_struct_array(
        start=words.positions[starts],
        length=lengths,
        anchor=anchors[first_windows],
        fingerprint=hasher.of(starts, lengths),
    )
    return to_list_array(words.rows[starts], len(texts), excerpts)


def spans_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text ``(start, length)`` spans to batch-wide start and exclusive end word indices."""
    rows = pc.list_parent_indices(spans).to_numpy()
    spans = spans.flatten()
    starts = counts_to_offsets(words.counts)[rows] + spans.field("start").to_numpy()
    return starts, starts + spans.field("length").to_numpy()


def extract_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the text of each word range, preserving its internal whitespace."""
    data, last_words = words.data.tobytes(), ends - 1
    byte_ranges = zip(
        words.starts[starts].tolist(),
        (words.starts[last_words] + words.lengths[last_words]).tolist(),
    )
    return pa.array([data[start:end] for start, end in byte_ranges], pa.binary()).view(
        pa.string()
    )


def _find_repeated_phrases(
    words: Words, copy_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of one occurrence of each repeated phrase.

    ``copy_counts`` holds the number of occurrences of each excerpt. A phrase is a maximal chain of repeated windows
    that always occur together. Every occurrence of a repeated window is therefore inside an occurrence of its
    phrase, and a duplicated excerpt needs one pattern instead of one per window.
    """
    starts = _window_start_indices(words, window)
    window_ids = pd.factorize(_RollingHash(words).of(starts, window))[0]
    window_counts = np.bincount(window_ids)[window_ids]
    pair_starts = np.flatnonzero(~is_run_start(words.rows[starts])[1:])
    pair_ids = pd.factorize(
        window_ids[pair_starts] * len(window_ids) + window_ids[pair_starts + 1]
    )[0]
    pair_counts = np.bincount(pair_ids)[pair_ids]
    is_phrase_start = np.ones(len(starts), bool)
    is_phrase_start[pair_starts + 1] = (pair_counts < window_counts[pair_starts]) | (
        pair_counts < window_counts[pair_starts + 1]
    )

    first_windows = np.flatnonzero(is_phrase_start)
    last_windows = np.append(first_windows[1:], len(starts)) - 1
    unique_ids, representatives = np.unique(
        window_ids[first_windows], return_index=True
    )
    representatives = representatives[
        np.bincount(window_ids, copy_counts[words.rows[starts]])[unique_ids] > 1
    ]
    return (
        starts[first_windows[representatives]],
        starts[last_windows[representatives]] + window,
    )


def find_phrases_in_shard(excerpts: pa.Table, window: int) -> pa.Table:
    """Return ``(key, start, length, first_id, copies)`` for each occurrence of a repeated phrase.

    ``excerpts`` has the columns ``(key, first_id, copies, text)``. The phrases are compiled into a word-level
    Aho-Corasick automaton that scans the excerpts. Only exact matches count towards a phrase's minimum
    ``first_id`` and total ``copies``.
    """
    words = split_words(excerpts["text"].combine_chunks())
    word_ids = tuple(words.numbered().tolist())
    starts, ends = _find_repeated_phrases(words, excerpts["copies"].to_numpy(), window)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for phrase_id, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        automaton.add_word(word_ids[start:end], phrase_id)
    automaton.make_automaton()

    last_words, phrase_ids = (
        np.array(list(automaton.iter(word_ids)) if len(starts) else [], np.int64)
        .reshape(-1, 2)
        .T
    )
    lengths = (ends - starts)[phrase_ids]
    matched_excerpts = excerpts.select(["key", "first_id", "copies"]).take(
        words.rows[last_words]
    )
    matches = pa.table(
        [
            *matched_excerpts.columns,
            words.positions[last_words] + 1 - lengths,
            lengths,
            phrase_ids,
        ],
        [*matched_excerpts.column_names, "start", "length", "phrase"],
    )
    # Drop matches with a negative start: they span excerpts that are only adjacent in the concatenated input.
    matches = matches.filter(pc.greater_equal(matches["start"], 0))
    totals = matches.group_by("phrase", use_threads=False).aggregate(
        [("first_id", "min"), ("copies", "sum")]
    )
    totals = totals.take(pc.index_in(matches["phrase"], totals["phrase"]))
    spans = matches.select(["key", "start", "length"])
    return spans.append_column("first_id", totals["first_id_min"]).append_column(
        "copies", totals["copies_sum"]
    )
