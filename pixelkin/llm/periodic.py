"""Detect and collapse periodic *runs* (tandem repeats) of words within a text.

Runs typically come from looping text generators, repeated menus and padding. Every run ends in a branching square,
which can be found with an enhanced suffix array. Rotating that square left for as long as it remains a square
recovers the full run. Passages that occur only once in a text cannot be part of a run, so each is replaced by a
single symbol before the array is built. Texts are processed within their input partition, with no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, sha2, size

from pixelkin.llm.arrays import (
    to_list_array,
    to_struct_array,
    spans_to_mask,
    expand_counts,
    splitmix64,
    is_run_start,
)
from pixelkin.llm.frames import map_texts, with_struct_fields, words_sha256
from pixelkin.llm.suffix_arrays import SuffixArray
from pixelkin.llm.words import Words, remove_word_spans, ngram_hashes, split_words

MIN_RUN_WORDS = 12

# Maximum n-gram size for the candidate filter. Longer n-grams prune very few additional words.
_MAX_PHRASE_WORDS = 8

_RESULT_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _rotate_left(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return each square's start after rotating it left while it remains a square, doubling the stride each round."""
    starts, active, stride = starts.copy(), np.arange(len(starts)), 1
    while len(active):
        steps = np.minimum(starts[active], stride)
        square_idx, offsets = expand_counts(steps)
        positions = starts[active][square_idx] - offsets - 1
        is_mismatch = (
            symbols[positions] != symbols[positions + periods[active][square_idx]]
        )
        np.minimum.at(steps, square_idx[is_mismatch], offsets[is_mismatch])
        starts[active] -= steps
        active = active[steps == stride]
        stride = 2 * stride
    return starts


def maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the start, end and smallest period of every run as a ``(3, n)`` array, sorted by start and period.

    The last symbol must be unique. Among squares with the same end, the shortest yields a run. Squares contained
    in that run have a multiple of its period, so they are merged into it without being rotated. The shortest
    remaining square yields the next run.
    """
    starts, periods = SuffixArray.of(symbols).branching_squares()
    squares = np.array([starts, starts + 2 * periods, periods])
    squares = squares[:, np.lexsort(squares[[2, 1]])]
    run_batches = [np.empty((3, 0), np.int64)]
    while squares.size:
        is_shortest = is_run_start(squares[1])
        starts, ends, periods = squares[:, is_shortest]
        starts = _rotate_left(symbols, starts, periods)
        run_batches.append([starts, ends, periods])
        squares = squares[:, squares[0] < starts[np.cumsum(is_shortest) - 1]]
    runs = np.hstack(run_batches)
    return runs[:, np.lexsort(runs[[2, 0]])]


def _find_candidate_words(words: Words, min_words: int) -> np.ndarray:
    """Return the indices of words that may be in a run: those covered by an n-gram that repeats within its text.

    The n-gram size is at most half the minimum run length, rounded up. No run is missed, because a run without
    its first period equals the run without its last period, and each covers at least half of the run.
    """
    ngram_size = min(max((min_words + 1) // 2, 1), _MAX_PHRASE_WORDS)
    starts = np.flatnonzero(words.positions + ngram_size <= words.counts[words.rows])
    ngram_keys = pd.Series(
        ngram_hashes(words.hashes, ngram_size)[starts] + splitmix64(words.rows[starts])
    )
    starts = starts[ngram_keys.duplicated(keep=False).to_numpy()]
    return np.flatnonzero(spans_to_mask(starts, starts + ngram_size, len(words.starts)))


def _encode_symbols(
    words: Words, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the candidate words as symbols, and return the symbols with the word index of each.

    A unique sentinel follows each contiguous span of candidates. Texts use disjoint symbols, so one suffix
    array can cover a whole batch.
    """
    rows = words.rows[candidates]
    word_ids = Words(
        words.data,
        words.starts[candidates],
        words.lengths[candidates],
        np.bincount(rows),
    ).numbered()
    span_ends = np.append(
        np.flatnonzero(np.diff(candidates + rows) > 1) + 1, len(candidates)
    )
    return np.insert(
        rows * len(rows) + word_ids, span_ends, -1 - np.arange(len(span_ends))
    ), np.insert(candidates, span_ends, -1)


def _analyse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = split_words(texts)
    symbols, word_indices = _encode_symbols(
        words, _find_candidate_words(words, min_words)
    )
    runs = maximal_runs(symbols)
    starts, ends, periods = runs[:, runs[1] - runs[0] >= min_words]
    starts = word_indices[starts]
    ends = word_indices[ends - 1] + 1
    rows = words.rows[starts]
    run_structs = to_struct_array(
        start=words.positions[starts], length=ends - starts, period=periods
    )
    collapsed = remove_word_spans(texts, words, starts + periods, ends)
    return to_struct_array(
        n_words=words.counts,
        runs=to_list_array(rows, len(texts), run_structs),
        collapsed=collapsed,
    )


def with_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``n_words``, ``runs`` (an array of ``(start, length, period)``) and ``collapsed``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has at least ``min_words``
    words, contains its smallest period at least twice, and cannot be extended with that period. Runs may nest
    and overlap, and are sorted by start, then period. ``collapsed`` is the text with every word after the first
    period of any run removed, along with the whitespace preceding that word.

    Null text is treated as empty: no words, no runs and an empty ``collapsed``. Rows are processed independently,
    including duplicates, and empty input gives empty output. Existing columns with these three names are replaced
    and all others are preserved. Texts are never truncated, and need about 100 bytes of working memory per word,
    or 300 if every word is repeated.
    """
    analyse_batch = partial(_analyse_runs, min_words=min_words)
    return with_struct_fields(
        docs, map_texts("periodic_runs", text_col, analyse_batch, _RESULT_TYPE)
    )


def build_run_report(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Summarise each row of :func:`with_runs` as its id, ``n_runs``, the longest run and two digests.

    The longest run (the earliest, on ties) is reported as ``start``, ``length``, ``period`` and ``exponent_milli``,
    its repetition count in thousandths. These are null if there is no run. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """
    runs_df = with_runs(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text")), min_words
    )
    longest_run = expr(
        "array_min(transform(runs, run -> struct(-run.length AS brevity, run AS run))).run"
    )
    run_lines = expr(
        "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    )
    return runs_df.withColumn("longest", longest_run).select(
        col("id").alias(id_col),
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        words_sha256("collapsed").alias("collapsed_sha256"),
    )
