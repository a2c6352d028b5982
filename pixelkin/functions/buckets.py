"""Bucketed Hamming distance search over the hashes within a single task.

*Keys* are a ``5 x n`` array of ``uint64``: the four words of each hash, followed by a group id. Hashes are only
paired within the same group, because every mask includes all bits of the group id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelkin.functions.encoding import WORD_COUNT

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pairs compared per chunk, sized to fit in the CPU cache, and the maximum neighbours per hash in a chunk.
_PAIRS_PER_CHUNK = 32_768
_NEIGHBOURS_PER_CHUNK = 128


def _mask_to_key(mask: int) -> np.ndarray:
    return np.frombuffer(
        mask.to_bytes(8 * WORD_COUNT, "big") + b"\xff" * 8, ">u8"
    ).astype(np.uint64)


def compute_bucket_ids(keys: np.ndarray, mask: int) -> np.ndarray:
    """Return a 32-bit digest of each hash's group id and masked bits."""
    digests = np.zeros(keys.shape[1], np.uint64)
    for word, word_mask in zip(keys, _mask_to_key(mask)):
        digests ^= digests >> 32
        digests ^= word & word_mask
        digests *= _HASH_MULTIPLIER
    return digests >> 32


def _sort_by_bucket(
    keys: np.ndarray, mask: int, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted bucket ids, with the original index and the *sketch* of each hash.

    A sketch is the hash XOR-folded into the fewest words that still keep unrelated hashes outside the radius.
    Folding never increases the Hamming distance, so filtering on sketches produces no false negatives.
    """
    packed = np.sort(
        compute_bucket_ids(keys, mask) << 32 | np.arange(keys.shape[1], dtype=np.uint64)
    )
    indices = (packed & 0xFFFFFFFF).view(np.int64)
    sketch_words = 1 if radius <= 18 else 2 if radius <= 44 else WORD_COUNT
    sketches = np.bitwise_xor.reduce(
        keys[:WORD_COUNT].reshape(-1, sketch_words, len(indices))
    )
    return packed >> 32, indices, sketches.take(indices, axis=1)


def _iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs for hashes that share a bucket and have sketches within ``radius``."""
    buckets_a, indices_a, sketches_a = sorted_left = _sort_by_bucket(left, mask, radius)
    buckets_b, indices_b, sketches_b = (
        sorted_left if right is left else _sort_by_bucket(right, mask, radius)
    )
    starts = (
        np.arange(1, len(indices_a) + 1)
        if right is left
        else buckets_b.searchsorted(buckets_a)
    )
    ends = buckets_b.searchsorted(buckets_a, "right")
    padded = np.pad(sketches_b, ((0, 0), (0, _NEIGHBOURS_PER_CHUNK)))
    pending = np.flatnonzero(starts < ends)
    candidates = []
    count = 0
    while pending.size:
        width = min(
            _NEIGHBOURS_PER_CHUNK, math.ceil(np.mean(ends[pending] - starts[pending]))
        )
        windows, step = (
            list(sliding_window_view(padded, width, axis=1)),
            _PAIRS_PER_CHUNK // width,
        )
        window_starts, probes = starts[pending], sketches_a[:, pending, None]
        for chunk_start in range(0, pending.size, step):
            rows = slice(chunk_start, chunk_start + step)
            distances = sum(
                np.bitwise_count(neighbours[window_starts[rows]] ^ word[rows])
                for word, neighbours in zip(probes, windows)
            )
            row, offset = np.divmod(np.flatnonzero(distances <= radius), width)
            a = pending[rows][row]
            b = window_starts[rows][row] + offset
            in_bucket = b < ends[a]
            candidates.append((indices_a[a[in_bucket]], indices_b[b[in_bucket]]))
            count += len(a) + 1
            if count >= _PAIRS_PER_CHUNK:
                yield np.hstack(candidates)
                candidates, count = [], 0
        starts[pending] += width
        pending = pending[window_starts + width < ends[pending]]
    if candidates:
        yield np.hstack(candidates)


def find_pairs_within_radius(
    left: np.ndarray,
    right: np.ndarray,
    mask: int,
    previous_masks: Sequence[int],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left indices, right indices and Hamming distances of pairs within ``radius`` bits.

    Pairs must match on ``mask`` and on none of ``previous_masks``. In a self-join (``right is left``), each
    unordered pair is emitted once.
    """
    mask_key, *previous_mask_keys = (
        _mask_to_key(bits)[:, None] for bits in (mask, *previous_masks)
    )
    for a, b in _iter_candidate_pairs(left, right, mask, radius):
        diff_bits = left.take(a, axis=1) ^ right.take(b, axis=1)
        distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
        matches = np.flatnonzero(
            (distances <= radius) & ~(diff_bits & mask_key).any(axis=0)
        )
        for bits in previous_mask_keys:
            matches = matches[
                np.bitwise_or.reduce(diff_bits.take(matches, axis=1) & bits) != 0
            ]
        if matches.size:
            yield a[matches], b[matches], distances[matches]
