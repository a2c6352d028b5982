"""NumPy helpers for ragged arrays, where one flat array holds the items of many consecutive groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each item's group id and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any of the half-open spans."""
    order = np.argsort(starts, kind="stable")
    edges = np.full(2 * len(starts) + 2, size)
    edges[0], edges[1:-1:2], edges[2:-1:2] = 0, starts[order], ends[order]
    return np.repeat(
        np.arange(len(edges) - 1) & 1 == 1, np.diff(np.maximum.accumulate(edges))
    )


def count_pairs(
    group_ids: np.ndarray, items: np.ndarray, item_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(group_id, item)`` pairs in ascending order, and the count of each."""
    keys = np.sort(group_ids * item_count + items)
    run_starts = np.flatnonzero(is_run_start(keys))
    return *np.divmod(keys[run_starts], max(item_count, 1)), np.diff(
        run_starts, append=len(keys)
    )


def chunk_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``limit``. An item over the limit gets its own slice."""
    cumulative_costs = counts_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser, using its published constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def to_list_array(
    group_ids: np.ndarray, group_count: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with one list per group. ``values`` must be sorted by ascending group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(group_count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
