"""Build the shingle sets of a corpus, each sorted by ascending document frequency.

Distinct texts are hash-partitioned into chunks of a few megabytes. Each chunk sends one partial count
per shingle to the bucket selected by the shingle's hash, and receives the corpus-wide totals in the
same order. Only packed arrays are shuffled, and a shingle that occurs in every text adds just one entry
per chunk to its bucket. If that is still too much for one task, the partial counts (``reports``) are
first pre-aggregated by merge group, a range of chunks identified by the ``shelf`` column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from pixelkin.llm.arrays import counts_to_offsets, splitmix64, is_run_start
from pixelkin.llm.words import ngram_hashes, split_words
from pixelkin.runtime import (
    default_settings,
    materialize,
    configure_python_workers,
    compute_task_count,
)

CHUNK_BYTES = 3 << 20
_CHUNKS_PER_TASK = 8

# Maximum number of partial-count rows aggregated in one group.
_CHUNKS_PER_MERGE_GROUP = 1 << 16

_SHINGLE_COUNTS_SCHEMA = "bucket bigint, chunk bigint, codes binary, counts binary"
_SHINGLE_TOTALS_SCHEMA = "bucket bigint, chunk bigint, totals binary"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest that identifies a text. Null is treated as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


@dataclass(frozen=True)
class SharedShingles:
    """A batch of texts, with their shingle set ``sizes`` and the shingles that may also occur in other texts.

    Shingles are sorted by text (``rows``), then ``frequencies``, then ``hashes``. A frequency may be
    slightly overestimated, but is consistent across all occurrences of its shingle.
    """

    digests: pa.Array
    sizes: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    frequencies: np.ndarray


def _build_postings(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(shingle hash, row)`` pairs. A text under ``size`` words is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    starts = np.flatnonzero(words.positions + size <= words.counts[words.rows])
    hashes = [ngram_hashes(words.hashes, size)[starts]]
    rows = [words.rows[starts]]
    for word_count in range(1, size):
        rows.append(np.flatnonzero(words.counts == word_count))
        word_indices = counts_to_offsets(words.counts)[rows[-1], None] + np.arange(
            word_count
        )
        hashes.append(
            ngram_hashes(words.hashes[word_indices.ravel()], word_count)[::word_count]
        )
    hashes = splitmix64(np.concatenate(hashes))
    rows = np.concatenate(rows)
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    is_distinct = is_run_start(hashes) | is_run_start(rows)
    return hashes[is_distinct], rows[is_distinct]


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value into binary strings, split at ``offsets``."""
    buffers = (4 * offsets).astype(np.int32), values.astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_uint32(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<u4")


def _count_chunk_shingles(
    chunk_id: int, texts: pa.Array, size: int, bucket_count: int
) -> pa.RecordBatch:
    """Count a chunk's shingles by bucket. A hash's high 32 bits select the bucket, and its low 32 bits are the code."""
    hashes, _ = _build_postings(texts, size)
    run_starts = np.flatnonzero(is_run_start(hashes))
    buckets = ((hashes[run_starts] >> 32) * np.uint64(bucket_count) >> 32).astype(
        np.int64
    )
    offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
    key_columns = {
        "bucket": buckets[offsets[:-1]],
        "chunk": np.full(len(offsets) - 1, chunk_id),
    }
    counts = np.diff(run_starts, append=len(hashes))
    return pa.record_batch(
        key_columns
        | {
            "codes": _pack_uint32(hashes[run_starts], offsets),
            "counts": _pack_uint32(counts, offsets),
        }
    )


def _sums(reports: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum partial counts by code. Return the sorted distinct codes, their totals, and each entry's index into them."""
    codes, inverse = np.unique(_unpack_uint32(reports["codes"]), return_inverse=True)
    return (
        codes,
        np.minimum(np.bincount(inverse, _unpack_uint32(reports["counts"])), 2**32 - 1),
        inverse,
    )


def _resolve_bucket_totals(reports: pa.Table, from_above: pa.Table | None) -> pa.Table:
    """Replace a bucket's partial counts with their totals, or with the parent level's (``from_above``) if given."""
    _, totals, inverse = _sums(reports)
    totals = totals if from_above is None else _unpack_uint32(from_above["totals"])
    offsets = counts_to_offsets(pc.binary_length(reports["codes"]).to_numpy() // 4)
    return reports.select(["bucket", "chunk"]).append_column(
        "totals", _pack_uint32(totals[inverse], offsets)
    )


def _merge(reports: pa.Table) -> pa.Table:
    """Combine a merge group's partial counts into one row, using the group id as its chunk id."""
    codes, counts = (
        _pack_uint32(values, np.array([0, len(values)]))
        for values in _sums(reports)[:2]
    )
    return pa.table(
        {
            "bucket": reports["bucket"][:1],
            "chunk": reports["shelf"][:1],
            "codes": codes,
            "counts": counts,
        }
    )


def _aggregate_shingle_totals(reports: DataFrame, chunk_count: int) -> DataFrame:
    if chunk_count <= _CHUNKS_PER_MERGE_GROUP:
        return reports.groupBy("bucket").applyInArrow(
            lambda bucket: _resolve_bucket_totals(bucket, None), _SHINGLE_TOTALS_SCHEMA
        )
    with_group_id = materialize(
        reports.withColumn("shelf", expr(f"chunk div {_CHUNKS_PER_MERGE_GROUP}")),
        "reports",
    )
    merged = materialize(
        with_group_id.groupBy("bucket", "shelf").applyInArrow(
            _merge, _SHINGLE_COUNTS_SCHEMA
        ),
        "merged-reports",
    )
    parent_totals = _aggregate_shingle_totals(
        merged, -(-chunk_count // _CHUNKS_PER_MERGE_GROUP)
    ).groupBy("bucket", "chunk")
    return (
        with_group_id.groupBy("bucket", "shelf")
        .cogroup(parent_totals)
        .applyInArrow(_resolve_bucket_totals, _SHINGLE_TOTALS_SCHEMA)
    )


def _select_shared_shingles(
    texts: pa.Array, totals: np.ndarray, size: int
) -> SharedShingles:
    hashes, rows = _build_postings(texts, size)
    frequencies = totals[np.cumsum(is_run_start(hashes)) - 1].astype(np.int64)
    shared = np.flatnonzero(frequencies > 1)
    shared = shared[np.argsort(rows[shared] << 32 | frequencies[shared], kind="stable")]
    digests = pa.array(
        [hashlib.sha256(text).digest() for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )
    sizes = np.bincount(rows, minlength=len(texts))
    return SharedShingles(
        digests, sizes, rows[shared], hashes[shared].view(np.int64), frequencies[shared]
    )


def map_shingle_sets(
    texts: DataFrame,
    total_bytes: int,
    shingle_words: int,
    map_fn: Callable[[SharedShingles], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to the shingle sets of the distinct ``text`` values and materialize the result.

    Each output row gets a unique ``node`` id. Words are split on ASCII whitespace, with only A to Z
    lowercased. Shingles are 64-bit hashes.
    """
    spark = texts.sparkSession
    configure_python_workers(spark)
    chunk_count = compute_task_count(spark, total_bytes, chunk_bytes)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk_texts in zip(
                batch["chunk"].to_pylist(), batch["texts"]
            ):
                yield _count_chunk_shingles(
                    chunk_id, chunk_texts.values, shingle_words, chunk_count
                )

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_texts, totals in zip(batch["texts"], batch["totals"]):
                yield map_fn(
                    _select_shared_shingles(
                        chunk_texts.values, _unpack_uint32(totals.values), shingle_words
                    )
                )

    text = coalesce("text", lit(""))
    chunks = texts.groupBy(pmod(xxhash64(text), chunk_count).alias("chunk")).agg(
        collect_set(text).alias("texts")
    )
    chunk_totals = _aggregate_shingle_totals(
        chunks.mapInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA), chunk_count
    )
    chunk_totals = chunk_totals.groupBy("chunk").agg(
        expr("sort_array(collect_list(struct(bucket, totals))).totals AS totals")
    )
    joined = chunks.join(chunk_totals.hint("merge"), "chunk", "left").selectExpr(
        "texts", "nvl(totals, array()) AS totals"
    )

    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": compute_task_count(
            spark, chunk_count, _CHUNKS_PER_TASK
        ),
        # Above this many chunks a task falls back to sort-based aggregation, so it never holds many in memory.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2
        * _CHUNKS_PER_TASK,
    }
    with default_settings(
        spark, {name: str(value) for name, value in settings.items()}
    ):
        mapped = joined.mapInArrow(map_chunks, schema)
        return materialize(
            mapped.withColumn("node", monotonically_increasing_id()), "shingle-sets"
        )
