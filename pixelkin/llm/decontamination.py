"""Detect benchmark test items that have leaked into training documents.

Item questions and answers are split into short excerpts and stored in a BM25 index that is broadcast to
the executors. Every passage of every document is run as a query. Each retrieved item is then verified
by the fraction of its question and of its answer that appears verbatim in the document.
For scripts without spaces, terms are character bigrams, and a character counts as a fraction of a word.
The search runs map-side, in the tasks that read the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    left,
    length,
    octet_length,
    pmod,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    count_pairs,
    expand_counts,
    splitmix64,
    is_run_start,
)
from pixelkin.llm.bm25 import BlockMaxIndex, CollectionStats
from pixelkin.llm.frames import (
    clean_text,
    map_texts,
    temp_column_name,
    with_struct_fields,
)
from pixelkin.llm.words import Words, ngram_hashes, split_units
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, configure_python_workers

# Limits how much is collected and broadcast at once. Larger benchmarks are searched one shard at a time.
INDEX_BYTES = 8 << 20

# Passages are twice as long as excerpts and overlap by half, so every copied excerpt fits entirely in one passage.
_EXCERPT_WORDS = 32

# Overlap is measured over runs of at least this many consecutive words.
_RUN_WORDS = 4

# Minimum number of matching words in a question and in an answer, respectively, to rule out a chance match.
_MIN_EVIDENCE_WORDS = np.array([[8], [13]])


def split_question_answer(text: Column | str) -> tuple[Column, Column]:
    """Split text into question and answer at the first ``Answer:``, or else after the last question mark.

    If neither is present, the entire text is the question.
    """
    text = clean_text(text)
    parts = split(text, r"(?i)\banswer\s*:", 2)
    fallback_answer = when(
        text.contains("?"), substring_index(text, "?", -1)
    ).otherwise("")
    fallback_question = left(text, length(text) - length(fallback_answer))
    question = when(F.size(parts) > 1, parts[0]).otherwise(fallback_question)
    return question.alias("question"), coalesce(get(parts, 1), fallback_answer).alias(
        "answer"
    )


def _hash_terms(tokens: Words, word_fractions: np.ndarray) -> np.ndarray:
    """Return the term hash of each token. A character token that follows another is hashed with it as a bigram."""
    terms = tokens.hashes.copy()
    is_character = word_fractions < 1
    bigram_ends = np.flatnonzero(
        is_character & np.roll(is_character, 1) & (tokens.positions > 0)
    )
    terms[bigram_ends] += splitmix64(tokens.hashes[bigram_ends - 1])
    return terms


class _ItemExcerpts:
    """Benchmark items split into excerpts. Part ``2 * i`` is item i's question, and part ``2 * i + 1`` its answer."""

    def __init__(self, items: pa.Table):
        texts = pa.concat_arrays(
            [
                *items["question"].chunks,
                *items["answer"].chunks,
                pa.array([], pa.string()),
            ]
        )
        parts, word_fractions = split_units(
            texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        )
        self.hashes = parts.hashes
        self.bounds = counts_to_offsets(parts.counts)
        self.words = parts.total(word_fractions).round(6)

        # Skip parts that are too short to identify their item, except for each item's longer part.
        lengths = self.words.reshape(-1, 2).T
        is_indexed = (lengths >= _MIN_EVIDENCE_WORDS) | (
            lengths >= np.maximum(lengths.max(axis=0), _RUN_WORDS)
        )
        excerpt_counts = -(-parts.counts // _EXCERPT_WORDS) * is_indexed.T.ravel()
        token_idx = np.flatnonzero(excerpt_counts[parts.rows])
        part_ids = parts.rows[token_idx]
        positions = parts.positions[token_idx]
        self.excerpts = (
            counts_to_offsets(excerpt_counts)[part_ids]
            + positions * excerpt_counts[part_ids] // parts.counts[part_ids]
        )
        self.terms = _hash_terms(parts, word_fractions)[token_idx]
        self.item_of_excerpt = expand_counts(excerpt_counts)[0] // 2


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per shard and term: occurrences, excerpts containing it, and excerpts starting with it."""
    for batch in batches:
        items = _ItemExcerpts(pa.table(batch))
        shard_ids = batch["share"].to_numpy()[items.item_of_excerpt[items.excerpts]]
        terms_pdf = pd.DataFrame(
            {
                "share": shard_ids,
                "term": items.terms.view(np.int64),
                "excerpt": items.excerpts,
            }
        )
        terms_pdf = terms_pdf.assign(
            words=1,
            holders=~terms_pdf.duplicated(),
            entries=is_run_start(items.excerpts),
        )
        totals_pdf = (
            terms_pdf.drop(columns="excerpt")
            .groupby(["share", "term"], as_index=False)
            .sum()
        )
        yield pa.record_batch(totals_pdf.astype(np.int64))


class _ItemIndexShard:
    """A searchable index over one benchmark shard, scored with the global ``stats``."""

    def __init__(self, share: pa.Table, stats: CollectionStats):
        items = _ItemExcerpts(share)
        self._ids = share["item_id"].combine_chunks()
        self._hashes = items.hashes
        self._bounds = items.bounds
        self._words = items.words
        self._index = BlockMaxIndex(items.excerpts, items.terms, stats)
        self._item_of_excerpt = items.item_of_excerpt

    def _retrieve(
        self, words: Words, hashes: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(text, item)`` pairs where a passage retrieves one of the item's excerpts."""
        passage_counts = np.maximum(-(-words.counts // _EXCERPT_WORDS) - 1, 1)
        passage_offsets = counts_to_offsets(passage_counts)
        terms = self._index.vocabulary.get_indexer(hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        rows = words.rows[in_vocab]
        stride_idx = words.positions[in_vocab] // _EXCERPT_WORDS
        passages = passage_offsets[rows] + np.clip(
            [stride_idx - 1, stride_idx], 0, passage_counts[rows] - 1
        )
        passages, excerpts, _ = self._index.search(
            passages.ravel(), np.tile(terms[in_vocab], 2), min_score
        )
        rows = np.searchsorted(passage_offsets, passages, "right") - 1
        return count_pairs(rows, self._item_of_excerpt[excerpts], len(self._ids))[:2]

    def find(
        self, texts: pa.Array, min_score: float, min_overlap: float
    ) -> pa.ListArray:
        tokens, word_fractions = split_units(texts)
        rows, items = self._retrieve(
            tokens, _hash_terms(tokens, word_fractions), min_score
        )
        text_offsets = counts_to_offsets(tokens.counts)

        @cache
        def get_ngrams(row: int, size: int) -> set[int]:
            return set(
                ngram_hashes(
                    tokens.hashes[text_offsets[row] : text_offsets[row + 1]], size
                ).tolist()
            )

        def count_matched_tokens(row: int, part: int) -> int:
            hashes = self._hashes[self._bounds[part] : self._bounds[part + 1]]
            size = round(len(hashes) * _RUN_WORDS / max(self._words[part], _RUN_WORDS))
            starts = [
                start
                for start, ngram in enumerate(ngram_hashes(hashes, size).tolist())
                if ngram in get_ngrams(row, size)
            ]
            return len({start + offset for start in starts for offset in range(size)})

        parts = np.array([2 * items, 2 * items + 1])
        token_counts = np.diff(self._bounds)[parts]
        word_counts = self._words[parts]
        match_counts = np.array(
            [
                list(map(count_matched_tokens, rows.tolist(), part_ids))
                for part_ids in parts.tolist()
            ],
            np.int64,
        )
        overlaps = match_counts / np.maximum(token_counts, 1)
        is_significant = (overlaps >= min_overlap) & (
            match_counts * word_counts
            >= _MIN_EVIDENCE_WORDS * np.maximum(token_counts, 1)
        )
        is_full_match = (match_counts == token_counts).all(axis=0) & (
            word_counts.max(axis=0) >= _RUN_WORDS
        )
        is_leak = is_significant.any(axis=0) | is_full_match
        question, answer = (
            pa.array(overlaps[i, is_leak], mask=token_counts[i, is_leak] == 0)
            for i in (0, 1)
        )
        leaks = to_struct_array(
            item_id=self._ids.take(items[is_leak]),
            question_overlap=question,
            answer_overlap=answer,
        )
        return to_list_array(rows[is_leak], len(texts), leaks)


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for ``items``, a table ``(item_id, question, answer)``. Case and punctuation are ignored.

    A passage retrieves every excerpt for which it scores at least ``min_score`` of that excerpt's maximum BM25
    score. A retrieved item has leaked if the document contains ``min_overlap`` of its question (at least 8 words),
    ``min_overlap`` of its answer (at least 13 words), or both parts in full. Null parts are treated as empty, items
    are deduplicated, and an item with no part of at least four words never matches.

    A benchmark larger than ``index_bytes`` is searched one shard at a time. The result is the same, because all
    shards are scored with global statistics. Only the leaks are materialized between shards, and they are joined
    back to the documents at the end.
    """

    items: DataFrame
    min_score: float = 0.4
    min_overlap: float = 0.5
    index_bytes: int = INDEX_BYTES

    def _shares(self) -> tuple[DataFrame, int]:
        """Return the deduplicated items, with their shard id in the ``share`` column, and the number of shards."""
        items_df = self.items.select(
            "item_id",
            *(clean_text(part).alias(part) for part in ("question", "answer")),
        )
        total_bytes = items_df.select(
            F.sum(octet_length("question") + octet_length("answer") + 16)
        ).first()[0]
        shard_count = math.ceil((total_bytes or 1) / self.index_bytes)
        return (
            items_df.distinct().withColumn(
                "share", pmod(xxhash64(*items_df.columns), shard_count)
            ),
            shard_count,
        )

    def _search(self, index: Broadcast, text_col: str) -> Column:
        id_type = self.items.schema["item_id"].dataType.simpleString()
        thresholds = (self.min_score, self.min_overlap)
        leaks_type = f"array<struct<item_id:{id_type},question_overlap:double,answer_overlap:double>>"
        leaks = map_texts(
            "find_leaks",
            text_col,
            lambda texts: index.value.find(texts, *thresholds),
            leaks_type,
        )
        return with_pushdown_barrier(leaks)

    def with_leaks(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "leaks"
    ) -> DataFrame:
        """Add a sorted array of ``(item_id, question_overlap, answer_overlap)``, with one element per leaked item.

        The overlap of an empty part is null. The array is empty for null or empty texts, or if there are no items.
        Duplicate rows get identical arrays, and an existing ``output_col`` is replaced. Texts are never truncated;
        searching one takes about forty times its size in memory.
        """
        spark, (items_df, shard_count) = docs.sparkSession, self._shares()
        configure_python_workers(spark)
        counts_df = items_df.mapInArrow(
            _count_terms,
            "share long, term long, words long, holders long, entries long",
        )
        counts_df = materialize(counts_df, "terms")
        totals = counts_df.agg(
            *(zeroifnull(F.sum(column)) for column in ("entries", "words"))
        ).first()

        def broadcast_index(share: int) -> Broadcast:
            shard_terms_df = counts_df.join(
                counts_df.where(col("share") == share), "term", "left_semi"
            )
            terms, doc_freqs = (
                column.to_numpy()
                for column in shard_terms_df.groupBy("term").sum("holders").toArrow()
            )
            shard_items = (
                items_df.where(col("share") == share).toArrow().sort_by("question")
            )
            stats = CollectionStats(
                *totals, pd.Series(doc_freqs, terms.view(np.uint64))
            )
            return spark.sparkContext.broadcast(_ItemIndexShard(shard_items, stats))

        leaks_col = temp_column_name()
        prior_leaks_col = temp_column_name()
        digest_col = temp_column_name()
        leak_dfs = []
        keyed_df = docs.withColumn(digest_col, unhex(sha2(clean_text(text_col), 256)))
        for shard_id in range(1, shard_count):
            index = broadcast_index(shard_id)
            leaks = keyed_df.select(
                digest_col, self._search(index, text_col).alias(leaks_col)
            ).where(F.size(leaks_col) > 0)
            leak_dfs.append(materialize(leaks.distinct(), "leaks"))
            index.destroy()
        leaks = col(leaks_col)
        if leak_dfs:
            by_digest = reduce(DataFrame.union, leak_dfs).groupBy(digest_col)
            prior_leaks_df = materialize(
                by_digest.agg(flatten(collect_list(leaks_col)).alias(prior_leaks_col)),
                "all-leaks",
            )
            docs = join_lookup(keyed_df, prior_leaks_df, [digest_col], "left")
            leaks = concat(leaks, coalesce(prior_leaks_col, array()))
        searched_df = docs.withColumn(
            leaks_col, self._search(broadcast_index(0), text_col)
        )
        return searched_df.withColumn(output_col, sort_array(leaks)).drop(
            leaks_col, prior_leaks_col, digest_col
        )

    def report(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the ``item_id`` and overlaps of the leaked item with the lowest id.

        Existing columns with those names are replaced.
        """
        leaks_col = temp_column_name()
        leaks = col(leaks_col)
        first_leak = [
            get(leaks, 0)[field].alias(field)
            for field in ("item_id", "question_overlap", "answer_overlap")
        ]
        summary = struct(
            (F.size(leaks) > 0).alias("contaminated"),
            F.size(leaks).alias("n_items"),
            *first_leak,
        )
        return with_struct_fields(
            self.with_leaks(docs, text_col, leaks_col), summary
        ).drop(leaks_col)

    def keep_clean(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that contain no leaked items, unchanged."""
        leaks_col = temp_column_name()
        return (
            self.with_leaks(docs, text_col, leaks_col)
            .where(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )
