"""Nearest-neighbour search at any distance, using a learned coarse quantiser (Jégou, Douze and Schmid, 2011).

Mask-based search becomes inefficient once a quarter of the bits may differ. Instead, spherical k-means partitions
the N reference hashes into about sqrt(N) *cells*. Each reference hash is assigned to its nearest cell, and a query
is compared with all members of its nearest cells. The number of cells to probe is estimated when the quantiser is
fitted: few if the hashes have structure, and most of them if they are uniformly random.

Bits are encoded as -1 and 1 and centroids as small integers, so matrix products are exact and results reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, lower, struct, unhex, xxhash64

from pixelkin.functions.batches import hashes_to_byte_matrix
from pixelkin.functions.encoding import HASH_BITS
from pixelkin.operators.skew import (
    find_hot_keys,
    find_hot_keys_in_sample,
    salt_hot_keys,
)
from pixelkin.runtime import materialize, configure_python_workers, compute_task_count

# Caps the size of the centroid broadcast, which takes one kilobyte per cell.
MAX_CELLS = 16_384

# Approximate training sample size per cell. All hashes are assigned to a cell, whether sampled or not.
SAMPLE_PER_CELL = 256

# A cell with more members or queries than this is split into tiles.
TILE_SIDE = 50_000

# Number of hashes collected to seed the centroids, and how many of those are used to estimate the probe count.
_FETCHED_HASHES, _TRIALS = 2 * MAX_CELLS, 1_024

_CENTROID_NORM = 4_096
_PRODUCTS_PER_STEP = 1 << 22


def _to_sign_vectors(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.unpackbits(hashes_to_byte_matrix(hashes), axis=1) * np.float32(2) - 1


def _blockwise_inner_products(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the inner products of all rows with all columns in bounded-size blocks. Yields at least one block."""
    block_size = max(1, _PRODUCTS_PER_STEP // len(columns))
    return (
        rows[start : start + block_size] @ columns.T
        for start in range(0, len(rows) or 1, block_size)
    )


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return np.rint(_CENTROID_NORM * sums / norms).astype(np.float32)


def _nearest_cells(signs: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` nearest cells for each row, nearest first. Ties are broken by lowest cell index."""
    if count == 1:
        return np.vstack(
            [
                block.argmax(axis=1, keepdims=True)
                for block in _blockwise_inner_products(signs, centroids)
            ]
        )
    return np.vstack(
        [
            np.argsort(-block, stable=True)[:, :count].astype("i2")
            for block in _blockwise_inner_products(signs, centroids)
        ]
    )


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits partial sums per cell, and empty cells keep their centroid."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids_bc.value.shape, np.int64)
        for batch in batches:
            signs = _to_sign_vectors(batch["hash"])
            np.add.at(
                sums,
                _nearest_cells(signs, centroids_bc.value, 1)[:, 0],
                signs.astype(np.int64),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums != 0]})

    flat_indices, totals = (
        sample.mapInArrow(sum_by_cell, "place bigint, total bigint")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    centroids_bc.unpersist()
    sums = np.bincount(
        flat_indices.to_numpy(), totals.to_numpy(), centroids.size
    ).reshape(centroids.shape)
    return np.where(
        sums.any(axis=1, keepdims=True), _normalize_centroids(sums), centroids
    )


def random_neighbour_distance(hash_count: int) -> int:
    """Return the typical distance from a hash to the nearest of ``hash_count`` uniformly random hashes."""
    ball_volumes = accumulate(
        math.comb(HASH_BITS, distance) for distance in range(HASH_BITS + 1)
    )
    return next(
        distance
        for distance, volume in enumerate(ball_volumes)
        if 2 * hash_count * volume >= 2**HASH_BITS
    )


def _estimate_probe_count(
    reference: np.ndarray, centroids: np.ndarray, distance: int, recall: float
) -> int:
    """Estimate the number of cells to probe to reach ``recall`` on the harder of two trials.

    The first searches for a reference hash after flipping ``distance`` random bits. The second searches for a
    reference hash's nearest non-duplicate neighbour, which lies in a direction in which the data actually varies.
    """
    trial_vectors = np.resize(reference[:_TRIALS], (_TRIALS, HASH_BITS))
    flip_mask = (
        np.random.default_rng(0).random(trial_vectors.shape).argsort(axis=1) < distance
    )
    neighbour_indices = [
        np.where(block > HASH_BITS / 2, -np.inf, block).argmax(axis=1)
        for block in _blockwise_inner_products(trial_vectors, reference)
    ]

    def required_probes(queries: np.ndarray, targets: np.ndarray) -> int:
        ranks = (
            _nearest_cells(queries, centroids, len(centroids))
            == _nearest_cells(targets, centroids, 1)
        ).argmax(1)
        return int(np.quantile(ranks, recall, method="higher")) + 1

    return max(
        required_probes(
            np.where(flip_mask, -trial_vectors, trial_vectors), trial_vectors
        ),
        required_probes(trial_vectors, reference[np.concatenate(neighbour_indices)]),
    )


def _assign_to_cells(
    df: DataFrame, centroids: np.ndarray, cells: Sequence[int], count: int
) -> DataFrame:
    """Explode each row into ``count`` rows, with ``cell`` set to each of its nearest ``cells``."""
    cell_ids = np.array(cells, np.int32)
    chunk_size = max(1, _PRODUCTS_PER_STEP // len(cells))
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids[cell_ids])

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            nearest = cell_ids[
                _nearest_cells(
                    _to_sign_vectors(chunk["hash"]), centroids_bc.value, count
                )
            ]
            yield chunk.append_column(
                "cell", pa.array(list(nearest), pa.list_(pa.int32()))
            )

    schema = df.withColumn("cell", lit(None).cast("array<int>")).schema
    return df.mapInArrow(add_nearest_cells, schema).withColumn("cell", explode("cell"))


def _nearest_in_tile(
    queries: pa.Table, members: pa.Table, ties: Sequence[str]
) -> pa.Table:
    members = members.select([*ties, "hash"]).sort_by(
        [(name, "ascending") for name in (*ties, "hash")]
    )
    query_hashes = queries["hash"] if len(members) else queries["hash"][:0]
    nearest, inner_products = np.empty((2, 0), np.int64)
    if len(query_hashes):
        blocks = _blockwise_inner_products(
            _to_sign_vectors(query_hashes), _to_sign_vectors(members["hash"])
        )
        nearest, inner_products = np.hstack(
            [[block.argmax(axis=1), block.max(axis=1)] for block in blocks]
        ).astype(np.int64)
    distances = ((HASH_BITS - inner_products) // 2).astype(np.int32)
    return pa.table(
        [query_hashes, distances, *members.take(nearest).columns],
        ["hash", "distance", *ties, "match_hash"],
    )


@dataclass(frozen=True)
class CoarseQuantiser:
    """A fitted quantiser. ``centroids`` has one row per cell, and ``probes`` is the number searched per query."""

    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, reference: DataFrame, recall: float = 0.99, iterations: int = 3
    ) -> CoarseQuantiser:
        """Fit centroids to the ``hash`` column, with enough probes to reach ``recall`` even for distant neighbours.

        Fitting uses no queries, so one query's result never depends on the others. An empty table gives one cell.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        configure_python_workers(reference.sparkSession)
        hashes = materialize(
            reference.select(unhex("hash").alias("hash")).dropna().distinct(), "hashes"
        )
        count = hashes.count()
        sample_key = xxhash64("hash")
        if not count:
            return cls(np.zeros((1, HASH_BITS), np.float32), 1)

        def sample_hashes(target_size: int) -> DataFrame:
            return hashes.filter(sample_key % math.ceil(count / target_size) == 0)

        seed_vectors = _to_sign_vectors(
            sample_hashes(4 * _FETCHED_HASHES)
            .orderBy(sample_key)
            .limit(_FETCHED_HASHES)
            .toArrow()["hash"]
        )
        centroids = _normalize_centroids(
            seed_vectors[-min(math.isqrt(count), MAX_CELLS) :]
        )
        sample = sample_hashes(SAMPLE_PER_CELL * len(centroids))
        for _ in range(iterations):
            centroids = _update_centroids(sample, centroids)
        probes = (
            len(centroids)
            if recall == 1
            else _estimate_probe_count(
                seed_vectors, centroids, random_neighbour_distance(count), recall
            )
        )
        return cls(centroids, probes)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the quantiser as ``(cell, centroid, probes)`` rows."""
        cells = pa.table(
            {"cell": np.arange(len(self.centroids)), "centroid": list(self.centroids)}
        )
        return spark.createDataFrame(cells).withColumn("probes", lit(self.probes))

    @classmethod
    def from_table(cls, table: DataFrame) -> CoarseQuantiser:
        cells = table.toArrow().sort_by("cell")
        return cls(np.stack(cells["centroid"].to_numpy()), cells["probes"][0].as_py())

    def nearest(
        self,
        queries: DataFrame,
        reference: DataFrame,
        ties: Sequence[str] = (),
        tile_side: int = TILE_SIDE,
    ) -> DataFrame:
        """Return the nearest reference hash in the probed cells of each distinct query.

        The result has columns ``(hash, match_hash, distance, *ties)``. Ties are broken by the smallest ``ties``
        columns, then the smallest hash. Empty cells are never probed, so every query gets a match unless
        ``reference`` is empty. Null hashes are ignored. Inputs should be plain scans, as they may be read repeatedly.
        """
        spark = queries.sparkSession
        configure_python_workers(spark)
        queries = queries.select(unhex("hash").alias("hash")).dropna()
        reference = reference.select(unhex("hash").alias("hash"), *ties).dropna(
            subset="hash"
        )
        members = materialize(
            _assign_to_cells(reference, self.centroids, range(len(self.centroids)), 1),
            "members",
        )
        cell_sizes = dict(members.groupBy("cell").count().collect())
        non_empty_cells = sorted(cell_sizes) or [0]
        probes = min(self.probes, len(non_empty_cells))

        def assign_probes(df: DataFrame) -> DataFrame:
            return _assign_to_cells(df, self.centroids, non_empty_cells, probes)

        query_count, query_probes, keys = (
            queries.count(),
            assign_probes(queries),
            ["cell"],
        )
        if (
            max(cell_sizes.values(), default=0) > tile_side
            and (hot_keys := find_hot_keys(members, ["cell"], tile_side)) is not None
        ):
            members, query_probes = salt_hot_keys(
                members, query_probes, ["cell"], hot_keys, "tile_column"
            )
            keys.append("tile_column")
        if query_count > tile_side:
            hot_keys = find_hot_keys_in_sample(
                lambda fraction: assign_probes(queries.sample(fraction, seed=0)),
                ["cell"],
                tile_side,
            )
            if hot_keys is not None:
                query_probes, members = salt_hot_keys(
                    query_probes, members, ["cell"], hot_keys, "tile_row"
                )
                keys.append("tile_row")

        num_partitions = compute_task_count(
            spark, query_count * probes + sum(cell_sizes.values())
        )
        schema = members.selectExpr(
            "hash", "int(NULL) AS distance", *ties, "hash AS match_hash"
        ).schema
        query_probes, members = (
            side.repartition(num_partitions, *keys).groupBy(*keys)
            for side in (query_probes, members)
        )
        candidates = query_probes.cogroup(members).applyInArrow(
            lambda left, right: _nearest_in_tile(left, right, ties), schema
        )
        best = candidates.groupBy("hash").agg(
            F.min(struct("distance", *ties, "match_hash")).alias("offer")
        )
        hex_columns = [
            lower(F.hex(name)).alias(name) for name in ("hash", "match_hash")
        ]
        return best.select("hash", "offer.*").select(*hex_columns, "distance", *ties)
