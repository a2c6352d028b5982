"""A BM25 inverted index that finds every entry scoring above a threshold, for a batch of queries.

The search is block-max WAND (Ding and Suel, 2011) with a fixed threshold. Blocks are aligned on entry
ids (Dimopoulos, Nepomnyachiy and Suel, 2013) so that the search can be vectorized across queries.
Pruning relies only on upper bounds, so the results are identical to exhaustive scoring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from pixelkin.llm.arrays import count_pairs, expand_counts, chunk_by_cost, is_run_start

_ENTRIES_PER_BLOCK = 4

# Limits the size of the intermediate arrays in each search step.
_CELLS_PER_CHUNK = 1 << 19


class CollectionStats(NamedTuple):
    """Global BM25 statistics: entry count, word count, and document frequency (``holders``) by term hash."""

    entries: int
    words: int
    holders: pd.Series


class BlockMaxIndex:
    """A block-max BM25 index. Scores are normalized so that a query with all of an entry's terms scores 1."""

    def __init__(
        self,
        entries: np.ndarray,
        hashes: np.ndarray,
        stats: CollectionStats | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        """Index the word ``hashes``. ``entries`` holds the zero-based entry id of each word.

        When indexing one shard of a collection, pass the global ``stats`` to get the same scores as a full index.
        """
        codes, vocabulary = pd.factorize(hashes)
        lengths = np.bincount(entries)
        terms, entries, term_freqs = count_pairs(codes, entries, len(lengths))
        stats = stats or CollectionStats(
            len(lengths), len(hashes), pd.Series(np.bincount(terms), vocabulary)
        )
        doc_freqs = stats.holders.reindex(vocabulary).to_numpy()[terms]
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = lengths[entries] * stats.entries / max(stats.words, 1)
        weights = (
            idf
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * relative_length))
        )
        weights /= np.bincount(entries, weights)[entries]

        # Assign term ids by ascending max weight, so sorting a query's terms orders its posting lists by upper bound.
        term_max = np.maximum.reduceat(weights, np.flatnonzero(is_run_start(terms)))
        term_order = np.argsort(term_max, kind="stable")
        self.vocabulary = pd.Index(vocabulary[term_order])
        self._term_max = term_max[term_order]
        self._block_count = len(lengths) // _ENTRIES_PER_BLOCK + 1
        keys = (
            np.argsort(term_order)[terms] * self._block_count
            + entries // _ENTRIES_PER_BLOCK
        )
        keys, slots = np.unique(keys, return_inverse=True)
        self._directory, self._blocks = pd.Index(keys), keys % self._block_count
        self._lists = np.searchsorted(
            keys // self._block_count, np.arange(len(vocabulary) + 1)
        )
        # The extra last row is an all-zero sentinel, returned when a term is missing from a block (index -1).
        self._weights = np.zeros((len(keys) + 1, _ENTRIES_PER_BLOCK))
        self._weights[slots, entries % _ENTRIES_PER_BLOCK] = weights
        self._block_max = self._weights.max(axis=1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return ``(query, entry, score)`` arrays for all scores of at least ``threshold``, which must be positive.

        ``terms`` holds indices into ``vocabulary``, and ``queries`` holds the query id of each term.
        Duplicate terms within a query count once.
        """
        queries, terms, _ = count_pairs(queries, terms, len(self.vocabulary))
        offsets = np.append(np.flatnonzero(is_run_start(queries)), len(queries))
        query_ids = queries[offsets[:-1]]
        queries = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

        # Posting lists before the pivot cannot reach the threshold on their own, so they yield no candidate blocks.
        # Pivoting at half the threshold leaves the other half for block-max pruning.
        cumulative_max = np.append(0, np.cumsum(self._term_max[terms]))
        before_pivot = (
            cumulative_max[1:] - cumulative_max[offsets[:-1]][queries] < threshold / 2
        )
        required_scores = (
            threshold
            - 1e-9
            - np.bincount(queries, self._term_max[terms] * before_pivot, len(query_ids))
        )
        can_match = np.diff(cumulative_max[offsets]) >= threshold - 1e-9
        candidate_counts = np.diff(self._lists)[terms] * (
            ~before_pivot & can_match[queries]
        )

        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_chunk in chunk_by_cost(
            np.bincount(queries, candidate_counts, len(query_ids)).astype(np.int64),
            _CELLS_PER_CHUNK,
        ):
            term_slice = slice(offsets[query_chunk.start], offsets[query_chunk.stop])
            live_queries, blocks = self._live_blocks(
                queries[term_slice],
                terms[term_slice],
                candidate_counts[term_slice],
                required_scores,
            )
            term_counts = offsets[live_queries + 1] - offsets[live_queries]
            for chunk in chunk_by_cost(term_counts, _CELLS_PER_CHUNK):
                pair_idx, term_pos = expand_counts(term_counts[chunk])
                keys = (
                    terms[offsets[live_queries[chunk]][pair_idx] + term_pos]
                    * self._block_count
                    + blocks[chunk][pair_idx]
                )
                scores = np.add.reduceat(
                    self._weights[self._directory.get_indexer(keys)],
                    np.flatnonzero(term_pos == 0),
                )
                pair_idx, entry_pos = np.nonzero(scores >= threshold - 1e-12)
                entries = blocks[chunk][pair_idx] * _ENTRIES_PER_BLOCK + entry_pos
                results.append(
                    (
                        query_ids[live_queries[chunk][pair_idx]],
                        entries,
                        scores[pair_idx, entry_pos],
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _live_blocks(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        candidate_counts: np.ndarray,
        required_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query, block)`` pairs whose summed block maxima reach the query's required score."""
        term_idx, block_pos = expand_counts(candidate_counts)
        slots = self._lists[terms][term_idx] + block_pos
        codes, pairs = pd.factorize(
            (queries * self._block_count)[term_idx] + self._blocks[slots]
        )
        query, block = np.divmod(pairs, self._block_count)
        is_live = (
            np.bincount(codes, self._block_max[slots], len(pairs))
            >= required_scores[query]
        )
        return query[is_live], block[is_live]
