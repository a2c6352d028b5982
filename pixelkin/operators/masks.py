"""Bit masks that turn a Hamming distance search into equi-joins.

Two hashes are compared only if they agree on all the bits of some mask. More masks mean more rows
to shuffle; narrower masks mean more false-positive candidates to compare. The best trade-off depends
on the number of hashes, so the masks are chosen per search.

Exact searches use covering masks (Pagh, "Locality-sensitive hashing without false negatives",
SODA 2016), whose simplest case is the pigeonhole bands of Manku, Jain and Das Sarma (WWW 2007).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

from pixelkin.functions.encoding import HASH_BITS

# Shuffling and sorting a row costs about as much as this many comparisons inside a join.
_COMPARISONS_PER_SHUFFLED_ROW = 60

_MAX_ERRORS_PER_PART = 7
_MAX_SAMPLED_MASKS = 4096
_BAND_WIDTHS = range(4, 65)


@lru_cache(maxsize=64)
def _shuffled_bits(seed: int) -> tuple[int, ...]:
    """Permute the bit positions deterministically. Adjacent bits are correlated and would skew the buckets."""
    return tuple(
        sorted(
            range(HASH_BITS),
            key=lambda bit: hashlib.sha256(f"{seed}:{bit}".encode()).digest(),
        )
    )


@lru_cache(maxsize=256)
def _linear_code_labels(digits: int, count: int) -> tuple[int, ...]:
    """Return ``count`` labels that form a linear code of high minimum weight.

    Every non-zero vector is orthogonal to only a few of the labels. Unrelated hashes collide on a w-bit mask with
    probability 2 ** -w, and each label is chosen greedily to minimize the sum of that probability over all masks.
    """
    labels = np.arange(1, 2**digits)
    parities = np.bitwise_count(labels[:, None] & labels) % 2
    widths = np.zeros(len(labels), np.int64)
    selected = []
    for _ in range(count):
        best_index = (parities @ (2**40 >> (widths - widths.min()))).argmax()
        widths += parities[best_index]
        selected.append(int(labels[best_index]))
    return tuple(selected)


def covering_masks(radius: int, errors_per_part: int = 0) -> list[int]:
    """Return masks such that any set of up to ``radius`` bits is disjoint from at least one of them.

    The bits are split into enough parts that at least one contains at most ``errors_per_part`` differences.
    Each bit in a part gets a non-zero label of ``errors_per_part + 1`` binary digits. The differing bits' labels
    are too few to span that space, so some non-zero vector is orthogonal to all of them. That vector's mask
    contains only the bits whose labels are not orthogonal to it.
    """
    digits = errors_per_part + 1
    part_count = radius // digits + 1
    labels = _linear_code_labels(digits, math.ceil(HASH_BITS / part_count))
    parts = [
        list(zip(_shuffled_bits(0)[part::part_count], labels))
        for part in range(part_count)
    ]
    return [
        sum(1 << bit for bit, label in part if (label & vector).bit_count() % 2)
        for vector in range(1, 2**digits)
        for part in parts
    ]


def compared_share(masks: Sequence[int]) -> float:
    """Return the expected number of comparisons for a pair of independent, uniformly random hashes."""
    return sum(0.5 ** mask.bit_count() for mask in masks)


def sampled_masks(width: int, shuffles: int) -> list[int]:
    """Return disjoint bands of ``width`` bits from each of ``shuffles`` independent bit permutations."""
    return [
        sum(1 << bit for bit in _shuffled_bits(seed)[start : start + width])
        for seed in range(shuffles)
        for start in range(0, HASH_BITS - width + 1, width)
    ]


@lru_cache(maxsize=1024)
def _miss_probability(width: int, distance: int) -> float:
    """Return the probability that ``distance`` random bits hit every band of a permutation (inclusion-exclusion)."""
    bands = HASH_BITS // width
    misses = sum(
        (-1) ** k * math.comb(bands, k) * math.comb(HASH_BITS - k * width, distance)
        for k in range(bands + 1)
    )
    return misses / math.comb(HASH_BITS, distance)


class _MaskPlan(NamedTuple):
    masks: int
    compared_share: float
    build: Callable[[], list[int]]


@lru_cache(maxsize=HASH_BITS)
def _exact_mask_plans(radius: int) -> list[_MaskPlan]:
    mask_sets = (
        covering_masks(radius, errors)
        for errors in range(min(radius, _MAX_ERRORS_PER_PART) + 1)
    )
    return [
        _MaskPlan(len(masks), compared_share(masks), masks.copy)
        for masks in mask_sets
        if all(masks)
    ]


def _sampled_mask_plans(radius: int, miss_rate: float) -> Iterator[_MaskPlan]:
    for width in _BAND_WIDTHS:
        miss_prob = _miss_probability(width, radius)
        bands = HASH_BITS // width
        if miss_prob ** (_MAX_SAMPLED_MASKS // bands) <= miss_rate:
            shuffles = (
                math.ceil(math.log(miss_rate) / math.log(miss_prob)) if miss_prob else 1
            )
            yield _MaskPlan(
                shuffles * bands,
                shuffles * bands / 2**width,
                partial(sampled_masks, width, shuffles),
            )


def choose_masks(
    radius: int, left_rows: int, right_rows: int, miss_rate: float = 0.0
) -> list[int]:
    """Return the lowest-cost masks for joining ``left_rows`` to ``right_rows`` hashes within ``radius`` bits.

    ``miss_rate`` is the allowed false-negative probability for a pair exactly at the radius; closer pairs
    are missed far less often. At 0, the search is exact.
    """
    if not 0 <= radius < HASH_BITS:
        raise ValueError(
            f"The distance limit must be from 0 to {HASH_BITS - 1}, not {radius}"
        )
    if not 0 <= miss_rate < 1:
        raise ValueError(f"miss_rate must be at least 0 and below 1, not {miss_rate}")
    shuffle_cost = _COMPARISONS_PER_SHUFFLED_ROW * (left_rows + right_rows + 1)

    def estimate_cost(plan: _MaskPlan) -> float:
        return plan.masks * shuffle_cost + left_rows * right_rows * plan.compared_share

    # Row counts select a plan within one method, never the method itself. No sampled plan supports
    # a radius near half the hash length, so those searches fall back to exact plans.
    sampled_plans = list(_sampled_mask_plans(radius, miss_rate)) if miss_rate else []
    return min(sampled_plans or _exact_mask_plans(radius), key=estimate_cost).build()
