"""Hamming distance joins for tables that are too large to shuffle as postings.

Larger tables need more masks, so one posting per mask would make the shuffle grow faster than the table. Instead,
Spark only partitions hashes into groups of bounded size, and each task buckets its own group locally (see
:mod:`pixelkin.functions.buckets`). Both strategies bound the replication of each hash, regardless of table size:

*Tiles*
    Both sides of each ``by`` group are divided into splits, and every left split is searched against every right
    split under all masks. This is cheapest when the groups are small or one side has few rows.
*Cells*
    Otherwise, the buckets of each mask in a fixed set are hash-partitioned into cells. A task's rows for one cell
    are shuffled as one compressed bundle. Oversized buckets are subdivided by secondary masks within the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelkin.functions.batches import coalesce_batches
from pixelkin.functions.buckets import compute_bucket_ids, find_pairs_within_radius
from pixelkin.functions.encoding import HASH_BITS, WORD_COUNT
from pixelkin.operators.masks import choose_masks, compared_share
from pixelkin.operators.skew import MAX_HOT_KEYS
from pixelkin.runtime import configure_python_workers, compute_task_count

WORDS = [f"w{index}" for index in range(WORD_COUNT)]

ROWS_PER_CELL = 250_000

# Maximum size of a split, as a multiple of the normal cell size. A group holds at most two splits.
_CELLS_PER_SPLIT = 4

# Sorting a hash under one extra mask costs about as much as comparing it with this many more hashes in its bucket.
_PARTNERS_PER_MASK = 100

# Target number of rows per bundle, large enough to make the header overhead negligible.
_ROWS_PER_BUNDLE = 4_000

_SAMPLES_PER_CELL = 200

# Bit flags of the ``_kind`` column. Two rows that share a flag are never paired.
_LEFT = 1
_RIGHT = 2
_CROWDED = 4
_FIRST_PIECE = 8
_SECOND_PIECE = 16

_KEYS = [*WORDS, "_group"]


def _keys(rows: pa.Table | pa.RecordBatch | Mapping[str, pa.Array]) -> np.ndarray:
    return np.stack([rows[name].to_numpy() for name in _KEYS]).view(np.uint64)


@dataclass(frozen=True)
class _PairSearch:
    """Pair search within one group. ``sources`` maps each output column to its side (0 or 1) and source column."""

    masks: Sequence[int]
    radius: int
    sources: Mapping[str, tuple[int, str]]
    schema: StructType

    def pairs(
        self, rows: pa.Table, mask_indices: Sequence[int], sub_masks: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        rows, arrow_schema = dict(
            zip(rows.column_names, rows.columns)
        ), to_arrow_schema(self.schema)
        for name in rows:
            rows[name] = rows[name].combine_chunks()
        kinds = rows["_kind"].to_numpy()
        indices_by_kind = {
            kind: np.flatnonzero(kinds == kind)
            for kind in np.flatnonzero(np.bincount(kinds))
        }
        keys = {
            kind: _keys({name: rows[name].take(idx) for name in _KEYS})
            for kind, idx in indices_by_kind.items()
        }
        kind_pairs = [
            (kind_a, kind_b)
            for kind_a, kind_b in combinations_with_replacement(indices_by_kind, 2)
            if not kind_a & kind_b
        ]
        for (kind_a, kind_b), mask_idx, sub_idx in product(
            kind_pairs, mask_indices, range(len(sub_masks))
        ):
            left, right = (kind_b, kind_a) if kind_a & _RIGHT else (kind_a, kind_b)
            mask = self.masks[mask_idx] | sub_masks[sub_idx]
            prev_masks = [*self.masks[:mask_idx], *sub_masks[:sub_idx]]
            for a, b, distances in find_pairs_within_radius(
                keys[left], keys[right], mask, prev_masks, self.radius
            ):
                row_indices = indices_by_kind[left][a], indices_by_kind[right][b]
                columns = {
                    name: rows[source].take(row_indices[side])
                    for name, (side, source) in self.sources.items()
                }
                yield pa.record_batch(columns | {"distance": distances}, arrow_schema)


def _find_pairs_by_tile(
    rows: DataFrame, count: int, search: _PairSearch, rows_per_cell: int
) -> DataFrame | None:
    """Find pairs between two sides using tiles, or return None if the cell strategy is cheaper.

    Shuffling a plain row costs about twice as much as shuffling a row in a bundle.
    """
    spark = rows.sparkSession
    split_size = math.ceil(
        count / compute_task_count(spark, count, _CELLS_PER_SPLIT * rows_per_cell)
    )
    is_left = col("_kind").bitwiseAND(_LEFT) != 0
    group_sizes = rows.groupBy("_group").agg(
        count_if(is_left).alias("_lefts"), count_if(~is_left).alias("_rights")
    )
    largest_groups = (
        group_sizes.orderBy(expr("-(_lefts + _rights)")).limit(MAX_HOT_KEYS).toArrow()
    )
    left_counts = largest_groups["_lefts"].to_numpy()
    right_counts = largest_groups["_rights"].to_numpy()
    shuffle_rows = count + int(
        left_counts @ (np.ceil(right_counts / split_size) - 1)
        + right_counts @ (np.ceil(left_counts / split_size) - 1)
    )
    if 2 * shuffle_rows > count * len(search.masks):
        return None

    tiles = rows.join(
        broadcast(spark.createDataFrame(largest_groups)), "_group", "left"
    )
    tiles = tiles.where("nvl(least(_lefts, _rights), 1) > 0")
    for tile_col, is_salted_side, size_col in (
        ("_tile_row", is_left, "_lefts"),
        ("_tile_column", ~is_left, "_rights"),
    ):
        num_splits = expr(f"ceil(nvl({size_col}, 1) / {split_size})")
        salt = array(pmod(xxhash64(*rows.columns), num_splits))
        all_salts = sequence(lit(0), num_splits - 1)
        tiles = tiles.withColumn(
            tile_col, explode(when(is_salted_side, salt).otherwise(all_salts))
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search.pairs(
            pa.Table.from_batches(batches), range(len(search.masks)), [0]
        )

    keys = ["_group", "_tile_row", "_tile_column"]
    partitioned = tiles.drop("_lefts", "_rights").repartition(
        compute_task_count(spark, shuffle_rows, split_size), *keys
    )
    return partitioned.groupBy(keys).applyInArrow(search_tile, search.schema)


def _assign_cells(
    keys: np.ndarray, masks: Sequence[int], cells: int
) -> Iterator[np.ndarray]:
    """Yield the cell ID of every hash for each mask in turn. Each mask has its own range of ``cells`` IDs."""
    return (
        i * cells + compute_bucket_ids(keys, mask).view(np.int64) % cells
        for i, mask in enumerate(masks)
    )


def _find_hot_cells(
    rows: DataFrame, masks: Sequence[int], cells: int, rows_per_cell: int
) -> dict[int, int]:
    """Detect skewed cells from a sample and return the number of splits each one needs."""
    if cells <= _CELLS_PER_SPLIT:
        return {}

    def emit_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"cell": cell_ids})
                for cell_ids in _assign_cells(_keys(batch), masks, cells)
            )

    fraction = min(1.0, _SAMPLES_PER_CELL / rows_per_cell)
    sampled = (
        rows.select(_KEYS)
        .sample(fraction, seed=0)
        .mapInArrow(emit_cell_ids, "cell bigint")
        .groupBy("cell")
    )
    split_counts = sampled.agg(
        ceil(F.count("*") / (fraction * _CELLS_PER_SPLIT * rows_per_cell)).alias(
            "pieces"
        )
    )
    return dict(
        split_counts.where("pieces > 1")
        .orderBy(desc("pieces"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _build_bundles(
    batches: Iterator[pa.RecordBatch],
    masks: Sequence[int],
    cells: int,
    hot: Mapping[int, int],
    rows_at_once: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into bundles by cell and split. The assignment is deterministic, so task retries are safe."""
    split_counts = np.ones(cells * len(masks), np.int64)
    split_counts[list(hot)] = list(hot.values())
    for rows in map(pa.Table.combine_chunks, coalesce_batches(batches, rows_at_once)):
        keys = _keys(rows)
        digests = compute_bucket_ids(keys, 2**HASH_BITS - 1).view(np.int64)
        for cell_ids in _assign_cells(keys, masks, cells):
            bundle_keys = cell_ids << 32 | digests % split_counts[cell_ids]
            order = bundle_keys.argsort(stable=True)
            starts = np.flatnonzero(np.diff(bundle_keys[order], prepend=-1))
            cell, split = np.divmod(bundle_keys[order[starts]], 1 << 32)
            bundles = [
                _serialize_rows(rows.take(indices))
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch(
                {
                    "cell": cell,
                    "piece": split,
                    "pieces": split_counts[cell],
                    "bundle": bundles,
                }
            )


def _deserialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for bundle, kind in zip(batch["bundle"], batch["kind"].to_pylist()):
            rows = pa.ipc.open_stream(
                bundle.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_all()
            yield rows.drop_columns("_kind").append_column(
                "_kind", pa.array(rows["_kind"].to_numpy() | kind)
            )


def _find_pairs_by_cell(
    rows: DataFrame, count: int, search: _PairSearch, rows_per_cell: int
) -> DataFrame:
    """Find pairs in any input using cells. Hot cells are searched within each split and across each pair of splits."""
    masks = search.masks
    cells = math.ceil(count / rows_per_cell)
    bucket_size = min(
        round(count * compared_share(masks) / len(masks)),
        _CELLS_PER_SPLIT * rows_per_cell,
    )
    sub_masks = choose_masks(search.radius, bucket_size, bucket_size)
    if (
        _PARTNERS_PER_MASK * len(sub_masks) + bucket_size * compared_share(sub_masks)
        > bucket_size
    ):
        sub_masks = [0]

    hot_cells = _find_hot_cells(rows, masks, cells, rows_per_cell)
    buffer_rows = min(rows_per_cell, cells * _ROWS_PER_BUNDLE)
    build_bundles = partial(
        _build_bundles,
        masks=masks,
        cells=cells,
        hot=hot_cells,
        rows_at_once=buffer_rows,
    )
    bundles = rows.mapInArrow(
        build_bundles, "cell bigint, piece bigint, pieces bigint, bundle binary"
    )
    replicated = bundles.withColumn(
        "other", expr("explode(sequence(0, pieces - 1))")
    ).selectExpr(
        "cell",
        "least(piece, other) AS first",
        "greatest(piece, other) AS second",
        f"CASE WHEN piece < other THEN {_FIRST_PIECE} WHEN piece > other THEN {_SECOND_PIECE} ELSE 0 END AS kind",
        "bundle",
    )

    def search_cell(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from search.pairs(
            pa.concat_tables(_deserialize_bundles(batches)),
            [key[0].as_py() // cells],
            sub_masks,
        )

    keys = ["cell", "first", "second"]
    partitioned = replicated.repartition(
        compute_task_count(rows.sparkSession, count * len(masks), 2 * rows_per_cell),
        *keys,
    )
    return partitioned.groupBy(keys).applyInArrow(search_cell, search.schema)


def find_pairs_in_bulk(
    sides: Sequence[DataFrame],
    count: int,
    radius: int,
    by: Sequence[str] = (),
    miss_rate: float = 0.0,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Find pairs within Hamming distance ``radius`` by joining two ``sides`` or self-joining a single one.

    ``count`` is the total number of rows across all sides. Each side must have the hash word columns and a
    ``_crowded`` flag; two crowded rows are never paired. A self-join returns each pair once, in arbitrary order.
    The output has the same columns as ``MaskJoin.pairs``.
    """
    configure_python_workers(sides[0].sparkSession)
    is_self_join = len(sides) == 1
    tagged_dfs = []
    word_sources = {}
    payload_sources = {}
    for side, (df, suffix, kind) in enumerate(
        zip((sides[0], sides[-1]), "ab", (0 if is_self_join else _LEFT, _RIGHT))
    ):
        payload_cols = [
            name for name in df.columns if name not in (*by, *WORDS, "_crowded")
        ]
        word_sources |= {f"{word}_{suffix}": (side, word) for word in WORDS}
        payload_sources |= {
            f"{name}_{suffix}": (side, f"{name}_{'a' if is_self_join else suffix}")
            for name in payload_cols
        }
        tags = (
            f"xxhash64({', '.join(by) or 0}) AS _group",
            f"tinyint({kind} + {_CROWDED} * int(_crowded)) AS _kind",
        )
        tagged_dfs.append(
            df.selectExpr(
                *WORDS,
                *tags,
                *by,
                *(f"{name} AS {name}_{suffix}" for name in payload_cols),
            )
        )
    rows = (
        tagged_dfs[0]
        if is_self_join
        else tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    )

    sources = {name: (0, name) for name in by} | word_sources | payload_sources
    schema_df = rows.selectExpr(
        "0 AS distance",
        *(f"{source} AS {name}" for name, (_, source) in sources.items()),
    )
    masks = choose_masks(radius, ROWS_PER_CELL, ROWS_PER_CELL, miss_rate)
    search = _PairSearch(
        masks,
        radius,
        sources,
        schema_df.select(*by, *word_sources, "distance", *payload_sources).schema,
    )
    tile_pairs = (
        None
        if is_self_join
        else _find_pairs_by_tile(rows, count, search, rows_per_cell)
    )
    return (
        _find_pairs_by_cell(rows, count, search, rows_per_cell)
        if tile_pairs is None
        else tile_pairs
    )
