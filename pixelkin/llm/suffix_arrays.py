"""Vectorized enhanced suffix arrays and detection of squares (tandem repeats).

An *LCP interval* of depth d is a maximal range of sorted suffixes that share d symbols but not d + 1. It splits into
*children* wherever two adjacent suffixes share exactly d symbols. Intervals correspond to the internal nodes of a
suffix tree, and are represented only as pairs of array indices (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pixelkin.llm.arrays import expand_counts, chunk_by_cost, is_run_start

# Limits the size of the temporary arrays used by the interval membership tests.
_SUFFIXES_PER_STEP = 1 << 18


def _next_smaller_or_equal(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each of ``indices``, return the next index with a smaller or equal value. The last value must be the minimum.

    Each search ascends a tree of block minima until it finds a small enough one, then descends into that block.
    """
    limits = values[indices]
    result = indices + 1
    active = np.arange(len(indices))
    levels = []
    while len(active):
        values = np.append(values, values[-1:]) if len(values) % 2 else values
        active = active[values[result[active]] > limits[active]]
        result[active] = (result[active] + 1) // 2
        levels.append((values, active))
        values = np.minimum(values[::2], values[1::2])
    for values, level_active in reversed(levels):
        left = 2 * result[level_active]
        result[level_active] = left + (values[left] > limits[level_active])
    return result


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with its inverse and longest common prefix (LCP) array.

    ``suffixes`` holds the start positions in sorted suffix order, and ``ranks`` is its inverse permutation.
    ``lcp[k]`` is the common prefix length of the suffixes with ranks k - 1 and k. It is 0 at both ends.
    """

    suffixes: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build by prefix doubling, re-sorting only the tied suffixes at each step. The last symbol must be unique."""
        size = len(symbols)
        suffixes = np.arange(size)
        ranks = np.empty(size, np.int64)
        rank_history = []
        tied = np.arange(size)
        keys = symbols
        tied_steps = np.zeros(size, np.int8)
        while len(tied):
            order = np.argsort(keys)
            starts = suffixes[tied[order]]
            is_group_start = is_run_start(keys[order])
            suffixes[tied], ranks[starts] = starts, np.maximum.accumulate(
                tied * is_group_start
            )
            tied_steps[tied[~is_group_start]] += 1
            still_tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            tied = tied[still_tied]
            starts = starts[still_tied]
            keys = ranks[starts] * size + ranks[starts + (1 << len(rank_history))]
            rank_history.append(ranks.astype(np.int32))

        # Suffixes tied after step s share 2 ** s symbols, so each LCP can be computed bit by bit (binary lifting).
        lcp = np.zeros(size + 1, np.int64)
        for step, step_ranks in reversed(list(enumerate(rank_history))):
            pairs = np.flatnonzero(tied_steps > step)
            prefix_len = lcp[pairs]
            lcp[
                pairs[
                    step_ranks[suffixes[pairs - 1] + prefix_len]
                    == step_ranks[suffixes[pairs] + prefix_len]
                ]
            ] += (1 << step)
        return cls(suffixes, ranks, lcp)

    def _children(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return all children's start and end ranks, grouped by interval, and each interval's first child and depth."""
        splits = np.flatnonzero(self.lcp)
        splits = splits[np.argsort(self.lcp[splits], kind="stable")]
        last = len(self.lcp) - 1
        left_bounds = last - _next_smaller_or_equal(self.lcp[::-1], last - splits)
        right_bounds = _next_smaller_or_equal(self.lcp, splits)
        first_splits = np.flatnonzero(self.lcp[left_bounds] < self.lcp[splits])
        starts = np.insert(splits, first_splits, left_bounds[first_splits])
        ends = np.insert(right_bounds, first_splits, splits[first_splits])
        return (
            starts,
            ends,
            first_splits + np.arange(len(first_splits)),
            self.lcp[splits[first_splits]],
        )

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and period of every square ``ww`` that is not followed by the first symbol of ``w``.

        The suffixes starting at the two halves are in different children of an interval of depth ``len(w)``. At least
        one is outside the largest child, so only suffixes in the smaller children are checked, forward and backward
        by that depth. This takes O(n log n) tests (Stoye and Gusfield, 2002).
        """
        starts, ends, first_child, depths = self._children()
        sizes = ends - starts
        child_counts = np.diff(first_child, append=len(starts))
        parents = np.repeat(np.arange(len(first_child)), child_counts)
        largest_child = np.maximum.reduceat(
            sizes * len(sizes) + np.arange(len(sizes)), first_child
        ) % max(len(sizes), 1)
        parent_ranges = (starts[first_child], ends[first_child + child_counts - 1])
        largest_ranges = (starts[largest_child], ends[largest_child])
        sizes[largest_child] = 0

        def in_range(
            ranks: np.ndarray,
            ranges: tuple[np.ndarray, np.ndarray],
            indices: np.ndarray,
        ) -> np.ndarray:
            return (ranges[0][indices] <= ranks) & (ranks < ranges[1][indices])

        squares = [np.empty((2, 0), np.int64)]
        for chunk in chunk_by_cost(sizes, _SUFFIXES_PER_STEP):
            child, offset = expand_counts(sizes[chunk])
            child += chunk.start
            parent = parents[child]
            position = self.suffixes[starts[child] + offset]
            depth = depths[parent]
            forward_rank = self.ranks[position + depth]
            backward_rank = self.ranks[position - depth]
            is_first_half = in_range(forward_rank, parent_ranges, parent) & ~in_range(
                forward_rank, (starts, ends), child
            )
            is_second_half = (position >= depth) & in_range(
                backward_rank, largest_ranges, parent
            )
            squares += [
                [position[is_first_half], depth[is_first_half]],
                [
                    position[is_second_half] - depth[is_second_half],
                    depth[is_second_half],
                ],
            ]
        return tuple(np.hstack(squares))
