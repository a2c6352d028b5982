"""Bitmap filter that prunes a tile's pairs using an upper bound on their overlap (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit of its set's *sketch*. Common shingles flip the same bits, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. The filter therefore has no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelkin.llm.arrays import counts_to_offsets

_CANDIDATE_FIELDS = ["node", "size", "remaining"]
CANDIDATE_PAIR_COLUMNS = [
    *_CANDIDATE_FIELDS,
    *(f"other_{name}" for name in _CANDIDATE_FIELDS),
]

# Minimum bits per shingle. A sketch's length in 64-bit words is rounded up to a power of two.
_BITS_PER_SHINGLE = 3

_PAIRS_PER_STEP = 1 << 17


def build_sketches(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build one sketch per set, with its length based on ``sizes``. ``rows`` maps each of ``hashes`` to its set."""
    word_counts = (sizes > 0) << np.frexp(
        (np.maximum(sizes, 1) * _BITS_PER_SHINGLE - 1) // 64
    )[1].astype(np.int64)
    offsets = counts_to_offsets(word_counts)
    bits = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bits, offsets[rows] + (hashes >> 6 & word_counts[rows] - 1), 1 << (hashes & 63)
    )
    buffers = (8 * offsets).astype(np.int32), bits
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _fold_sketches(sketches: pa.ChunkedArray, num_words: int) -> np.ndarray:
    """XOR-fold the sketches to ``num_words`` words, returning one row per word and one column per sketch.

    Folding a longer sketch gives the same result as building the shorter one from the same set.
    """
    segments = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, num_words
    )
    starts = counts_to_offsets(
        pc.binary_length(sketches).to_numpy() // (8 * num_words)
    )[:-1]
    return np.bitwise_xor.reduceat(segments, starts).T.copy()


def find_tile_candidates(
    probes: pa.Table, entries: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the pairs of a probe and a smaller entry from another group that may meet the similarity threshold.

    Both tables have ``node``, ``group``, ``size``, ``remaining``, and the ``sketch`` of their ``shared`` shingles.
    """
    numerator, denominator = threshold.as_integer_ratio()
    names = ("node", "group", "size", "shared")
    left, right = (
        {name: side[name].to_numpy() for name in names} for side in (probes, entries)
    )
    # For a matching pair, the symmetric difference of the shared shingles is at most the sum of the two allowances.
    for side in (left, right):
        side["allowance"] = (
            side["shared"]
            - 2 * numerator * side["size"] / (numerator + denominator)
            + 1e-6
        )
    probe_words, entry_words = (
        pc.binary_length(side["sketch"]).to_numpy() // 8 for side in (probes, entries)
    )

    candidates = [np.empty((2, 0), np.int64)]
    for num_words in np.unique(
        entry_words[entry_words <= probe_words.max(initial=0)]
    ).tolist():
        rows = np.flatnonzero(probe_words >= num_words)
        columns = np.flatnonzero(entry_words == num_words)
        probe_bits = _fold_sketches(probes["sketch"].take(rows), num_words)
        entry_bits = _fold_sketches(entries["sketch"].take(columns), num_words)
        batch_size = max(1, _PAIRS_PER_STEP // len(columns))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            distances = np.zeros((len(batch_rows), len(columns)), np.int32)
            for probe_word, entry_word in zip(
                probe_bits[:, start : start + batch_size], entry_bits
            ):
                distances += np.bitwise_count(probe_word[:, None] ^ entry_word)
            row, column = np.nonzero(
                distances
                <= left["allowance"][batch_rows, None] + right["allowance"][columns]
            )
            probe, entry = batch_rows[row], columns[column]
            size_diff = left["size"][probe] - right["size"][entry]
            is_larger = np.where(
                size_diff == 0,
                left["node"][probe] > right["node"][entry],
                size_diff > 0,
            )
            candidates.append(
                np.array([probe, entry])[
                    :, is_larger & (left["group"][probe] != right["group"][entry])
                ]
            )
    sides = (
        side.select(_CANDIDATE_FIELDS).take(indices)
        for side, indices in zip((probes, entries), np.hstack(candidates))
    )
    return pa.table(
        [column for side in sides for column in side.columns], CANDIDATE_PAIR_COLUMNS
    )
