from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pixelkin.llm import queries
from pixelkin.llm.hilbert import hilbert_keys
from pixelkin.llm.neighbours import HilbertCurveSearch, KeyWindow, count_preceding
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_rows, read_stored_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(np.multiply(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        nearest = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected pairs retrieved, counting a pair only if its score matches exactly."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (5, 2), (12, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_count_preceding_matches_sort_ranks(spark):
    rng = np.random.default_rng(0)
    rows = list(
        zip(
            rng.integers(-40, 40, 300).tolist(),
            (rng.integers(0, 12, (300, 3)) + (1 << 59)).tolist(),
        )
    )
    probes = [*rows[:8], rows[0], (-99, [0, 0, 0]), (99, [1 << 60, 0, rows[1][1][2]])]
    keys_df = make_df(spark, rows, "id bigint, keys array<bigint>")
    counts = count_preceding(
        keys_df, pa.table(list(map(list, zip(*probes))), ["id", "keys"])
    )
    for actual, (probe_id, probe_keys) in zip(counts.tolist(), probes, strict=True):
        assert actual == [
            sum(
                (keys[curve], row_id) < (probe_keys[curve], probe_id)
                for row_id, keys in rows
            )
            for curve in range(3)
        ]


def test_more_curves_reduce_cost_only_when_saving_many_comparisons():
    def estimate_cost(curves: int, block_rows: int, block_radius: int) -> int:
        return KeyWindow(curves, block_rows, block_radius, 0.95).cost(
            vectors=10**8, queries=10**7
        )

    assert estimate_cost(4, 400, 1) < estimate_cost(24, 21, 1)
    assert estimate_cost(4, 8_192, 30) > estimate_cost(24, 8_192, 1)


def test_unqueried_blocks_are_not_shuffled(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((150, 16)).repeat(
        20, axis=0
    ) + 0.02 * rng.standard_normal((3_000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_df(spark, enumerate(points.tolist()), SCHEMA)
    search = HilbertCurveSearch(
        vectors, vectors.filter("vec_id % 1000 = 0"), k=5, recall=1
    )
    _, shuffled_df = search._blocks(range(search.window.curves))
    assert shuffled_df.count() < len(points) / 2
    assert sorted(collect_rows(search.neighbours())) == brute_force_knn(
        dict(enumerate(points)), range(0, 3_000, 1_000), 5
    )


def test_single_vector_has_no_neighbours(spark):
    single_row_df = make_df(spark, [(1, [1.0, 2.0])], SCHEMA)
    assert HilbertCurveSearch(single_row_df, single_row_df).neighbours().collect() == []


def test_edge_cases_match_brute_force(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, -1.0],
        3: [-1.0, 0.0],
        -4: [2.0, 1.0],
        5: [3.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *(valid_vectors | {5: [3.0]}).items(),
        (1, valid_vectors[1]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    assert sorted(
        collect_rows(HilbertCurveSearch(vectors, vectors, k=8).neighbours())
    ) == sorted(brute_force_knn(valid_vectors, valid_vectors, 8))


def test_oversized_vector_does_not_increase_dimensionality(spark):
    # The vectors are nearly parallel, and their norms span six orders of magnitude.
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal(8) + 1e-5 * rng.standard_normal((300, 8))
    ) * rng.choice([1e-3, 1, 1e3], (300, 1))
    valid_vectors = dict(enumerate(points.tolist()))
    vectors = make_df(
        spark,
        (valid_vectors | {7: valid_vectors[7] + [1e-9] * 200_000}).items(),
        SCHEMA,
    )
    search = HilbertCurveSearch(
        vectors, vectors.filter("vec_id % 10 = 0"), k=5, curves=3, recall=1
    )
    assert search._dimensions == 8
    assert sorted(collect_rows(search.neighbours())) == sorted(
        brute_force_knn(valid_vectors, range(0, 300, 10), 5)
    )


def test_empty_tables(spark):
    non_empty_df = make_df(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert (
        HilbertCurveSearch(empty_df, non_empty_df).neighbours().collect()
        == HilbertCurveSearch(non_empty_df, empty_df).neighbours().collect()
        == []
    )


def test_narrow_windows_reach_target_recall_on_skewed_clusters(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((200, 32)).repeat(
        30, axis=0
    ) + 0.15 * rng.standard_normal((6_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[::3] = points[0]
    vectors = make_df(spark, enumerate(points.tolist()), SCHEMA)
    search = HilbertCurveSearch(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, curves=8
    )
    assert 8 * 3 * search.window.block_rows < len(points) / 10
    assert (
        compute_recall(
            collect_rows(search.neighbours()),
            brute_force_knn(dict(enumerate(points)), range(0, 6_000, 100), 10),
        )
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(str(data_root / "sf0.1"), "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert compute_recall(actual, expected) >= 0.9
