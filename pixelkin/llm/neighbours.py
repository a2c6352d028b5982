"""Approximate maximum inner product search using shifted Hilbert curves.

Every vector gets a key on each of several curves. A range-partitioned sort converts the keys to
ranks, which split each curve into equal-sized blocks. Each query is scored exactly against the vectors
in its own and adjacent blocks, and the top matches from all curves are merged.

The number of curves and the window size depend on the data, so both are calibrated: a sample of queries
is answered by brute force, and the cheapest configuration that reaches the target recall is selected.
Curves are searched two at a time, so shuffle disk usage does not grow with the number of curves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from pixelkin.llm.frames import shuffle_cleanup
from pixelkin.llm.hilbert import HilbertCurves
from pixelkin.llm.prefix_sums import with_prefix_sums
from pixelkin.operators.skew import find_hot_keys, salt_hot_keys
from pixelkin.runtime import (
    materialize,
    configure_python_workers,
    make_scratch_path,
    scratch_scope,
    compute_task_count,
)

# Sample sizes: vectors used to fit the curves, and queries used to calibrate the window.
FIT_SAMPLE_SIZE = 4_096
CALIBRATION_QUERIES = 256

# Approximate cost, in inner products, of ranking a vector on one curve and shuffling it to its block.
_COMPARISONS_PER_SHUFFLED_ROW = 500

# Caps the broadcast list of blocks that queries visit on one curve, at 12 bytes per entry.
_MAX_LISTED_VISITS = 250_000

_MIN_CURVES = 4
_CURVES_PER_PASS = 2
_MAX_BLOCK_ROWS = 8_192
_QUERIES_PER_GROUP = 4_096
_SCORES_PER_CHUNK = 1 << 21
_COMPONENTS_PER_TASK = 8_000_000
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, entry bigint, score double"


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    return vectors_df.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    truncated = (
        vectors
        if lengths.max(initial=0) <= dimensions
        else pc.list_slice(vectors, 0, dimensions)
    )
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(truncated)
    return matrix


def _to_aligned_matrices(*arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert arrays to matrices of their shared dimensions. Extra components do not affect the inner product."""
    dimensions = min(
        pc.max(pc.list_value_length(array)).as_py() or 1 for array in arrays
    )
    return [_to_matrix(array, dimensions) for array in arrays]


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    sorted_matches = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = sorted_matches["query_id"].to_numpy()
    return sorted_matches.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _compare(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query by inner product. ``candidates`` must not be empty."""
    query_matrix, candidate_matrix = _to_aligned_matrices(
        queries["vector"], candidates["vector"]
    )
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
    )
    pairs = [np.empty((0, 2), np.int64)]
    chunk_size = max(_SCORES_PER_CHUNK // len(candidate_matrix), 1)
    for start in range(0, len(query_matrix), chunk_size):
        chunk = slice(start, start + chunk_size)
        not_self = query_ids[chunk, None] != candidate_ids
        approx_scores = np.where(
            not_self, query_matrix[chunk] @ candidate_matrix.T, -np.inf
        )
        cutoffs = (
            np.partition(approx_scores, -min(k, len(candidate_matrix)))[
                :, -min(k, len(candidate_matrix))
            ]
            - tolerance[chunk]
        )
        pairs.append(
            np.argwhere(not_self & (approx_scores >= cutoffs[:, None])) + [start, 0]
        )

    # Matrix product rounding varies by position. Sum in a fixed order so a pair scores the same in every block.
    query_idx, candidate_idx = np.concatenate(pairs).T.copy()
    scores = sum(
        left[query_idx] * right[candidate_idx]
        for left, right in zip(query_matrix.T.copy(), candidate_matrix.T.copy())
    )
    columns = {
        "query_id": query_ids[query_idx],
        "vec_id": candidate_ids[candidate_idx],
        "entry": candidates["entry"].take(candidate_idx),
    }
    return _top_k_per_query(pa.table(columns | {"score": scores}), k)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Rank matches and keep the top ``k`` per query. Spark also applies this limit per task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(col("rank") <= k)


def _to_key_matrix(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert key lists to a matrix of shape ``(curves, entries)``. ``keys`` must not be empty."""
    return pc.list_flatten(keys).to_numpy().reshape(len(keys), -1).T


def count_preceding(indexed_df: DataFrame, targets: pa.Table) -> np.ndarray:
    """Count the rows of ``indexed_df`` that precede each target on each curve, ordered by key and then id.

    Both inputs have the columns ``id`` and ``keys``, and ``targets`` should be small. ``indexed_df`` is not
    sorted: a single scan builds a histogram with the targets as bucket boundaries.
    """
    target_keys = _to_key_matrix(targets["keys"])
    target_ids = targets["id"].to_numpy()
    sorted_keys = np.sort(target_keys)
    sorted_ids = np.sort(target_ids)

    def encode_sort_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode each ``(key, id)`` pair as one integer that preserves its order relative to the targets."""
        key_ranks = np.array(
            [
                np.searchsorted(reference, values)
                for reference, values in zip(sorted_keys, keys)
            ]
        )
        is_tied = (
            np.take_along_axis(
                sorted_keys, np.minimum(key_ranks, len(sorted_ids) - 1), axis=1
            )
            == keys
        )
        return key_ranks * (len(sorted_ids) + 1) + is_tied * np.searchsorted(
            sorted_ids, ids, "right"
        )

    target_codes = encode_sort_keys(target_keys, target_ids)
    bounds = np.sort(target_codes)
    shape = (len(target_codes), len(sorted_ids) + 1)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            for curve, codes in enumerate(
                encode_sort_keys(_to_key_matrix(batch["keys"]), batch["id"].to_numpy())
            ):
                histogram[curve] += np.bincount(
                    np.searchsorted(bounds[curve], codes, "right"), minlength=shape[1]
                )
        yield pa.record_batch(
            {"gap": np.flatnonzero(histogram), "rows": histogram[histogram > 0]}
        )

    counts_df = indexed_df.select("id", "keys").mapInArrow(
        build_histogram, "gap bigint, rows bigint"
    )
    totals = counts_df.groupBy("gap").agg(F.sum("rows").alias("rows")).toArrow()
    histogram = np.zeros(shape, np.int64)
    histogram.flat[totals["gap"].to_numpy()] = totals["rows"].to_numpy()
    target_buckets = np.array(
        [
            np.searchsorted(reference, values)
            for reference, values in zip(bounds, target_codes)
        ]
    )
    return np.take_along_axis(histogram.cumsum(axis=1), target_buckets, axis=1).T


@dataclass(frozen=True)
class KeyWindow:
    """The search window of a query along the curves.

    On each of ``curves`` curves, a query searches its own block of ``block_rows`` ranks and ``reach`` blocks
    on either side. ``recall`` is the fraction of true neighbours inside these windows during calibration.
    """

    curves: int
    block_rows: int
    reach: int
    recall: float

    @classmethod
    def narrowest(
        cls,
        query_ranks: np.ndarray,
        neighbour_ranks: np.ndarray,
        min_rows: int,
        recall: float,
    ) -> KeyWindow:
        """Grow the window until it reaches ``recall``.

        Both rank arrays have one row per (query, true neighbour) pair and one column per curve.
        """
        block_rows, reach = min_rows, 1
        while True:
            hits = (
                np.abs(query_ranks // block_rows - neighbour_ranks // block_rows)
                <= reach
            ).any(axis=1)
            if hits.sum() >= recall * len(hits):
                return cls(
                    query_ranks.shape[1],
                    block_rows,
                    reach,
                    hits.mean() if len(hits) else 1.0,
                )
            block_rows, reach = (
                (math.ceil(1.05 * block_rows), 1)
                if block_rows < _MAX_BLOCK_ROWS
                else (block_rows, math.ceil(1.05 * reach))
            )

    def visits(self, queries: int) -> int:
        """Return the number of block visits on one curve for the given query count, including repeat visits."""
        return queries * (2 * self.reach + 1)

    def cost(self, vectors: int, queries: int) -> int:
        """Estimate the search cost in comparisons. More curves allow narrower windows, but each shuffles all vectors."""
        visits = self.visits(queries)
        return self.curves * (
            _COMPARISONS_PER_SHUFFLED_ROW * (vectors + visits)
            + visits * self.block_rows
        )


class HilbertCurveSearch:
    """Approximate top-``k`` inner product search that excludes vectors with the query's own id.

    The constructor calibrates ``window``, using at most ``curves`` curves, and indexes all vectors and queries.
    Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or non-finite component.
    Shorter vectors are zero-padded, rows are deduplicated, and other columns are ignored. The dimensionality of
    the curves is the 99th percentile of vector length. Longer vectors are truncated for indexing but scored on
    all components. The result is empty if there are no vectors or no queries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int = 20,
        *,
        curves: int = 24,
        recall: float = 0.95,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ):
        if not 0 <= recall <= 1 or min(k, curves) < 1:
            raise ValueError(
                "The recall must be between 0 and 1, and k and the number of curves at least 1"
            )
        self._spark, self._k = vectors.sparkSession, k
        configure_python_workers(self._spark)
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can appear in a result.
        duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        vectors_df = (
            _filter_valid_vectors(vectors, id_col, vector_col)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )
        queries_df = _filter_valid_vectors(queries, id_col, vector_col)
        entries_df = (
            vectors_df.distinct()
            .selectExpr("*", "0L AS asks")
            .union(queries_df.distinct().selectExpr("*", "1L AS asks"))
        )

        index_path = make_scratch_path(self._spark, "curve-index")
        with scratch_scope(self._spark), shuffle_cleanup(self._spark):
            entries_df = materialize(
                entries_df.withColumn("entry", monotonically_increasing_id()), "vectors"
            )
            self._count, self._query_count, self._dimensions, radius = (
                entries_df.selectExpr(
                    "count_if(asks = 0)",
                    "count_if(asks = 1)",
                    "int(percentile(size(vector), 0.99) FILTER (WHERE asks = 0))",
                    "max(aggregate(vector, 0D, (norm, x) -> hypot(norm, x))) FILTER (WHERE asks = 0)",
                ).first()
            )
            self.window = KeyWindow(0, k + 1, 1, 1.0)
            if self._count and self._query_count:
                sample = _to_matrix(
                    self._sample(entries_df.filter("asks = 0"), FIT_SAMPLE_SIZE)[
                        "vector"
                    ],
                    self._dimensions,
                )
                keyed_df = self._curve_keys(
                    entries_df, HilbertCurves.fit(sample, radius, curves, seed)
                )
                self.window = self._calibrate(entries_df, keyed_df, curves, recall)
                index_df = entries_df.join(self._ranks(keyed_df), "entry")
                index_df.write.parquet(index_path)
                self._index = self._spark.read.schema(index_df.schema).parquet(
                    index_path
                )

    @staticmethod
    def _sample(entries_df: DataFrame, size: int) -> pa.Table:
        return entries_df.orderBy(xxhash64("id", "vector")).limit(size).toArrow()

    @staticmethod
    def _curve_keys(entries_df: DataFrame, curves: HilbertCurves) -> DataFrame:
        """Replace the ``vector`` column with ``keys``, the entry's position on each curve."""

        @arrow_udf("array<bigint>")
        def curve_keys(vectors: pa.Array, query_flags: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, curves.dimensions)
            is_query = query_flags.to_numpy() == 1
            chunks = np.array_split(np.arange(len(matrix)), len(matrix) // 1_000 + 1)
            keys = np.concatenate(
                [curves.keys(matrix[rows], is_query[rows]) for rows in chunks]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel()
            )

        return materialize(
            entries_df.withColumn("keys", curve_keys("vector", "asks")).drop("vector"),
            "curve-keys",
        )

    def _calibrate(
        self, entries_df: DataFrame, keyed_df: DataFrame, curves: int, recall: float
    ) -> KeyWindow:
        """Select the cheapest curve count and window size that reach ``recall`` on a sample of queries."""
        k = self._k
        sample_queries = self._sample(
            entries_df.filter("asks = 1"), CALIBRATION_QUERIES
        )

        def brute_force_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_matches = []
            for batch in batches:
                top_matches = [
                    _top_k_per_query(
                        pa.concat_tables(
                            [*top_matches, _compare(sample_queries, pa.table(batch), k)]
                        ),
                        k,
                    )
                ]
            for table in top_matches:
                yield from table.to_batches()

        ground_truth = _rank_matches(
            entries_df.filter("asks = 0").mapInArrow(brute_force_top_k, _MATCH_SCHEMA),
            k,
        ).toArrow()
        target_entries_df = self._spark.createDataFrame(
            pa.table(
                {"entry": np.union1d(sample_queries["entry"], ground_truth["entry"])}
            )
        )
        targets = keyed_df.join(broadcast(target_entries_df), "entry").toArrow()
        ranks = count_preceding(keyed_df.filter("asks = 0"), targets)
        pair_entries = (
            sample_queries["entry"].take(
                pc.index_in(ground_truth["query_id"], sample_queries["id"])
            ),
            ground_truth["entry"],
        )
        query_ranks, neighbour_ranks = (
            ranks[pc.index_in(entries, targets["entry"]).to_numpy()]
            for entries in pair_entries
        )
        curve_counts = range(min(_MIN_CURVES, curves), curves + 1)
        windows = (
            KeyWindow.narrowest(
                query_ranks[:, :count], neighbour_ranks[:, :count], k + 1, recall
            )
            for count in curve_counts
        )
        return min(
            windows, key=lambda window: window.cost(self._count, self._query_count)
        )

    def _ranks(self, keyed_df: DataFrame) -> DataFrame:
        """Return ``(entry, ranks)``: the number of indexed vectors preceding the entry on each selected curve."""
        keys = posexplode(F.slice("keys", 1, self.window.curves)).alias("curve", "key")
        points_df = keyed_df.select("entry", "id", expr("1 - asks AS indexed"), keys)
        prefix_sums_df = with_prefix_sums(
            points_df, ["curve", "key", "id", "indexed"], {"before": "indexed"}
        )
        rank = struct(
            "curve",
            (col("before") - col("curve").cast("bigint") * self._count).alias("rank"),
        )
        return prefix_sums_df.groupBy("entry").agg(
            sort_array(collect_list(rank))["rank"].alias("ranks")
        )

    def _blocks(self, curves: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Assign each query to every ``(curve, block)`` in its window, and each vector to its own block."""
        reach = self.window.reach
        last_block = (self._count - 1) // self.window.block_rows
        blocks_df = self._index.withColumn("curve", explode(lit(list(curves))))
        blocks_df = blocks_df.withColumn(
            "block", expr(f"ranks[curve] div {self.window.block_rows}")
        ).drop("ranks")
        window_blocks = expr(
            f"explode(sequence(greatest(block - {reach}, 0), least(block + {reach}, {last_block})))"
        )
        queries_df = blocks_df.filter("asks = 1").withColumn("block", window_blocks)
        vectors_df = blocks_df.filter("asks = 0")
        if self.window.visits(self._query_count) <= min(last_block, _MAX_LISTED_VISITS):
            # There are too few queries to visit every block, so prune unvisited blocks before the shuffle.
            vectors_df = vectors_df.join(
                broadcast(queries_df.select("curve", "block")),
                ["curve", "block"],
                "left_semi",
            )
        return queries_df, vectors_df

    def _search(self, curves: Sequence[int]) -> DataFrame:
        """Materialize the top matches for each query within its windows on the given curves."""
        k, keys, (queries_df, vectors_df) = (
            self._k,
            ["curve", "block"],
            self._blocks(curves),
        )
        # Vectors are spread evenly across blocks, but queries can be skewed, so salt the hot keys.
        if (
            hot_keys := find_hot_keys(queries_df, keys, _QUERIES_PER_GROUP)
        ) is not None:
            queries_df, vectors_df = salt_hot_keys(
                queries_df, vectors_df, keys, hot_keys, "piece"
            )
            keys = [*keys, "piece"]
        num_partitions = compute_task_count(
            self._spark,
            self._count * len(curves) * self._dimensions,
            _COMPONENTS_PER_TASK,
        )
        # Both sides derive from the same table. Re-alias their columns, or Spark would prune the right side's.
        queries_df, vectors_df = (
            df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
            for df in (queries_df, vectors_df)
        )
        matches_df = queries_df.cogroup(vectors_df).applyInArrow(
            lambda left, right: _compare(left, right, k), _MATCH_SCHEMA
        )
        return materialize(
            _rank_matches(matches_df, k)
            .select("query_id", "vec_id", "score")
            .distinct(),
            "matches",
        )

    def neighbours(self) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` with ``k`` rows per query, or fewer if there are too few vectors.

        ``score`` is the exact inner product in double precision. Ranks start at 1, with ties broken by smallest id.
        """
        if not self.window.curves:
            return self._spark.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score double"
            )
        curves = range(self.window.curves)
        with shuffle_cleanup(self._spark):
            pass_dfs = [
                self._search(curves[start : start + _CURVES_PER_PASS])
                for start in curves[::_CURVES_PER_PASS]
            ]
        merged_df = _rank_matches(reduce(DataFrame.union, pass_dfs), self._k)
        return merged_df.select("query_id", "rank", "vec_id", "score").distinct()
