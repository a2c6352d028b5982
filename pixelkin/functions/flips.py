"""Exact nearest-neighbour search, within a single task, over hashes grouped around a common centre.

The search matches query hashes to candidate hashes (``holders``). A hash's *flips* are the bits in which it differs
from the centre. If two hashes share no flip, their distance is the sum of their distances to the centre, so by the
triangle inequality the candidate nearest the centre is at least as good a match. Every other pair has a first shared
flip and belongs to the much smaller group around the centre with that bit flipped, where the same argument applies
recursively to the later flips.

Hashes are ``n x 4`` arrays of unsigned words, and bit b is bit ``b % 64`` of word ``b // 64``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pixelkin.functions.encoding import HASH_BITS

# Approximate cost of indexing one hash into a group, measured in hash comparisons.
INDEXING_COST = 4

_LOOKAHEAD_LEVELS = 12
_ROWS_PER_CHUNK = 1 << 18


def should_split(
    pairs: np.ndarray, rows: np.ndarray, child_pairs: np.ndarray, child_rows: np.ndarray
) -> np.ndarray:
    """Return whether splitting each group to some depth is cheaper than comparing all of its pairs.

    Costs are extrapolated from the first split. If a hash has m flips and a pair shares s, depth k has about
    m ** k / k! times as many rows and s ** k / k! times as many pairs.
    """
    depths = np.arange(1, _LOOKAHEAD_LEVELS + 1)[:, None]
    indexed_rows = rows * np.cumprod(
        child_rows / np.maximum(rows, 1) / depths, axis=0
    ).cumsum(axis=0)
    comparisons = pairs * np.cumprod(
        child_pairs / np.maximum(pairs, 1) / depths, axis=0
    )
    return (INDEXING_COST * indexed_rows + comparisons).min(axis=0) < pairs


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _chunk_by_cost(costs: np.ndarray) -> Iterator[np.ndarray]:
    """Return the indices of the positive costs, in chunks with a total cost of about ``_ROWS_PER_CHUNK`` each."""
    indices = np.flatnonzero(costs > 0)
    ends = np.flatnonzero(np.diff(np.cumsum(costs[indices]) // _ROWS_PER_CHUNK)) + 1
    return filter(len, np.split(indices, ends))


class _GroupedRows(NamedTuple):
    """Hashes by ``group``. ``member`` is the index within its side; ``left`` counts the remaining flips to split on."""

    group: np.ndarray
    member: np.ndarray
    left: np.ndarray

    def take(self, indices: np.ndarray) -> _GroupedRows:
        return _GroupedRows(*(column[indices] for column in self))


class _SearchSide:
    def __init__(self, hashes: np.ndarray, centre: np.ndarray, first_bit: int):
        flipped = np.unpackbits(
            (hashes ^ centre).astype("<u8").view(np.uint8), axis=1, bitorder="little"
        )
        self.words = hashes.T.copy()
        self.to_centre = flipped.sum(axis=1, dtype=np.int64)
        self.flip_counts = flipped[:, first_bit:].sum(axis=1, dtype=np.int64)
        self._flips, self._ends = np.nonzero(flipped[:, first_bit:])[1], np.cumsum(
            self.flip_counts
        )

    def children(self, rows: _GroupedRows, branch_counts: np.ndarray) -> _GroupedRows:
        """Explode each row over its next ``branch_counts`` flips, into the groups ``256 * parent + flip``."""
        group, member, _ = (np.repeat(column, branch_counts) for column in rows)
        indices = _concat_ranges(self._ends[rows.member] - rows.left, branch_counts)
        return _GroupedRows(
            group * HASH_BITS + self._flips[indices],
            member,
            self._ends[member] - indices - 1,
        )


class FlipSearch:
    """Find each query's nearest candidate between ``least_distance`` (0 or 1) and ``radius`` bits away.

    ``nearest`` holds the match's index in ``holders``, or -1 if there is none. Ties go to the lowest index. With a
    ``least_distance`` of 1, the candidates must be distinct. Pairs that share a flip before ``first_bit`` are covered
    by another search. If ``turns`` gives the ranks of the queries and of the candidates, a query matches only
    candidates ranked before it, at any distance from 0. ``work`` counts the comparisons plus the indexing cost.
    """

    def __init__(
        self,
        queries: np.ndarray,
        holders: np.ndarray,
        centre: np.ndarray,
        radius: int,
        least_distance: int = 0,
        first_bit: int = 0,
        turns: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self._askers = _SearchSide(queries, centre, first_bit)
        self._holders = _SearchSide(holders, centre, first_bit)
        # Each query's best match packs the distance into the high 32 bits and the candidate index into the low 32.
        self._offers = np.full(len(queries), (radius + 1 << 32) - 1)
        self._least_distance = least_distance
        self._turns = turns
        self.work = 0
        if len(queries) and len(holders):
            query_rows, candidate_rows = (
                _GroupedRows(
                    np.zeros_like(side.flip_counts),
                    np.arange(len(side.flip_counts)),
                    side.flip_counts,
                )
                for side in (self._askers, self._holders)
            )
            order = np.argsort(
                self._holders.to_centre if turns is None else turns[1], stable=True
            )
            self._search(query_rows, candidate_rows.take(order), depth=0)
        self.nearest, self.distances = self._offers.astype(np.int32), self._offers >> 32

    def _compare(
        self,
        queries: np.ndarray,
        holders: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Compare each query with the candidates ``holders[start:start + count]`` and update its best match."""
        for chunk in _chunk_by_cost(counts):
            candidates = holders[_concat_ranges(starts[chunk], counts[chunk])]
            repeats = counts[chunk]
            distances = np.zeros(len(candidates), np.int16)
            for query_words, candidate_words in zip(
                self._askers.words, self._holders.words
            ):
                distances += np.bitwise_count(
                    np.repeat(query_words[queries[chunk]], repeats)
                    ^ candidate_words[candidates]
                )
            distances[distances < self._least_distance] = HASH_BITS
            matches = np.minimum.reduceat(
                distances.astype(np.int64) << 32 | candidates,
                np.cumsum(repeats) - repeats,
            )
            np.minimum.at(self._offers, queries[chunk], matches)
            self.work += len(candidates)

    def _meet_leaders(
        self,
        query_rows: _GroupedRows,
        candidate_rows: _GroupedRows,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple:
        """Compare each query with the candidates nearest its group's centre.

        Returns the start and count of each query's remaining candidates.
        """
        if self._turns is None:
            # Compare two candidates because the nearest may be the query itself.
            self._compare(
                query_rows.member, candidate_rows.member, starts, np.minimum(counts, 2)
            )
            return starts + 2, np.maximum(counts - 2, 0)
        query_keys, candidate_keys = (
            rows.group << 32 | ranks[rows.member]
            for rows, ranks in zip((query_rows, candidate_rows), self._turns)
        )
        scores = (
            self._holders.to_centre[candidate_rows.member] << 32 | candidate_rows.member
        ) - (candidate_rows.group << 41)
        running_best = np.minimum.accumulate(scores) % 2**32
        ends = np.searchsorted(candidate_keys, query_keys)
        self._compare(
            query_rows.member, running_best, ends - 1, np.minimum(ends - starts, 1)
        )
        return starts, ends - starts

    def _search(
        self, query_rows: _GroupedRows, candidate_rows: _GroupedRows, depth: int
    ) -> None:
        """Recursively search groups whose members share ``depth`` flips.

        Every group must contain both queries and candidates, with its candidates sorted.
        """
        query_counts = np.bincount(query_rows.group)
        candidate_counts = np.bincount(candidate_rows.group)
        query_starts = np.cumsum(query_counts) - query_counts
        candidate_starts = np.cumsum(candidate_counts) - candidate_counts
        pending_starts, pending_counts = self._meet_leaders(
            query_rows,
            candidate_rows,
            candidate_starts[query_rows.group],
            candidate_counts[query_rows.group],
        )

        # A pair must share a minimum number of flips to beat the query's best match, so a row's last few flips
        # cannot be the first shared one and are pruned.
        slack = (self._offers[query_rows.member] >> 32) - self._askers.to_centre[
            query_rows.member
        ]
        centre_distances = self._holders.to_centre[candidate_rows.member]
        min_shared_flips = (
            np.maximum(
                (
                    np.minimum.reduceat(centre_distances, candidate_starts)[
                        query_rows.group
                    ]
                    - slack
                    + 1
                )
                // 2,
                -slack,
            ),
            (
                centre_distances
                - np.maximum.reduceat(slack, query_starts)[candidate_rows.group]
                + 1
            )
            // 2,
        )
        sides = (self._askers, query_rows, query_starts, query_counts), (
            self._holders,
            candidate_rows,
            candidate_starts,
            candidate_counts,
        )
        branch_counts = [
            np.clip(rows.left + depth + 1 - required, 0, rows.left)
            for rows, required in zip((query_rows, candidate_rows), min_shared_flips)
        ]
        pending_counts *= branch_counts[0] > 0
        pairs = np.bincount(query_rows.group, pending_counts)
        child_rows = np.bincount(query_rows.group, branch_counts[0]) + np.bincount(
            candidate_rows.group, branch_counts[1]
        )

        is_split = np.zeros(len(pairs), bool)
        for groups in _chunk_by_cost(
            (child_rows + HASH_BITS) * (pairs > INDEXING_COST * child_rows)
        ):
            children = []
            for (side, rows, starts, counts), side_branch_counts in zip(
                sides, branch_counts
            ):
                indices = _concat_ranges(starts[groups], counts[groups])
                new_group_ids = np.arange(len(groups))
                parents = rows.take(indices)._replace(
                    group=np.repeat(new_group_ids, counts[groups])
                )
                children.append(side.children(parents, side_branch_counts[indices]))
            child_sizes = (
                np.bincount(rows.group, minlength=len(groups) * HASH_BITS)
                for rows in children
            )
            child_pairs = np.multiply(*child_sizes)
            sizes = (
                pairs[groups],
                (query_counts + candidate_counts)[groups],
                child_pairs.reshape(len(groups), -1).sum(axis=1),
            )
            is_split[groups] = should_split(*sizes, child_rows[groups])
            self.work += INDEXING_COST * int(child_rows[groups].sum())
            if (
                is_active := (child_pairs > 0) & np.repeat(is_split[groups], HASH_BITS)
            ).any():
                self._search(
                    *(_filter_active_groups(rows, is_active) for rows in children),
                    depth + 1,
                )

        self._compare(
            query_rows.member,
            candidate_rows.member,
            pending_starts,
            pending_counts * ~is_split[query_rows.group],
        )


def _filter_active_groups(rows: _GroupedRows, is_active: np.ndarray) -> _GroupedRows:
    """Return the rows of the active groups, renumbering the groups and preserving the row order within each."""
    indices = np.flatnonzero(is_active[rows.group])
    active_rows = rows.take(indices[np.argsort(rows.group[indices], stable=True)])
    return active_rows._replace(group=np.cumsum(is_active)[active_rows.group] - 1)
