"""Tests that compare the coarse quantiser with brute-force nearest-neighbour search."""

from __future__ import annotations

import random
from statistics import fmean

import numpy as np
import pytest

from pixelkin.operators.cells import CoarseQuantiser, random_neighbour_distance
from pixelkin.operators.learning import predict_families
from tests.support import (
    assert_same_rows,
    flip_bits,
    make_df,
    random_hash,
    collect_rows,
)


def flip_random_bits(hash: str, num_bits: int, seed) -> str:
    return flip_bits(hash, random.Random(f"{hash}{seed}").sample(range(256), num_bits))


def nearest(query: str, candidates: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Return the smallest ``(distance, tiebreaker, hash)`` over ``(hash, tiebreaker)`` rows with integer hashes."""
    query_int = int(query, 16)
    return min(
        ((query_int ^ hash).bit_count(), tiebreaker, hash)
        for hash, tiebreaker in candidates
    )


def test_probing_every_cell_is_exact_with_ties_and_tiles(spark):
    cluster = [flip_random_bits(random_hash(0), 3, seed) for seed in range(300)]
    candidates = [
        (hash, i % 3)
        for i, hash in enumerate(
            cluster + cluster[:100] + list(map(random_hash, range(99)))
        )
    ]
    queries = cluster[:50] + [
        flip_random_bits(random_hash(seed % 5), 4 + seed % 90, seed)
        for seed in range(150)
    ]
    candidates_df = make_df(spark, [*candidates, (None, 0)], "hash string, age int")
    quantiser = CoarseQuantiser.from_table(
        CoarseQuantiser.fit(candidates_df, recall=1).as_table(spark)
    )
    actual = quantiser.nearest(
        make_df(spark, zip([*queries, None, queries[0]]), "hash string"),
        candidates_df,
        ["age"],
        40,
    )
    int_candidates = [(int(hash, 16), age) for hash, age in candidates]
    expected = {query: nearest(query, int_candidates) for query in queries}
    assert_same_rows(
        actual,
        [
            (query, f"{hash:064x}", dist, age)
            for query, (dist, age, hash) in expected.items()
        ],
    )


def test_clustered_hashes_need_few_probes(spark):
    candidates = [flip_random_bits(random_hash(i % 40), 35, i) for i in range(6_400)]
    candidates_df = make_df(spark, zip(candidates), "hash string")
    quantiser = CoarseQuantiser.fit(candidates_df)
    assert len(quantiser.centroids) == 80 and quantiser.probes < 50
    np.testing.assert_array_equal(
        CoarseQuantiser.fit(candidates_df.repartition(3)).centroids, quantiser.centroids
    )

    queries = [flip_random_bits(hash, 70, 0) for hash in candidates[:200]]
    int_candidates = [(int(hash, 16), 0) for hash in candidates]
    actual = collect_rows(
        quantiser.nearest(make_df(spark, zip(queries), "hash string"), candidates_df)
    )
    assert len(actual) == len(queries)
    assert (
        fmean(dist == nearest(query, int_candidates)[0] for query, _, dist in actual)
        >= 0.99
    )


def test_handles_empty_inputs_and_cells(spark):
    hashes_df = make_df(spark, zip(map(random_hash, range(50))), "hash string")
    empty_df = make_df(spark, [], "hash string")
    assert CoarseQuantiser.fit(empty_df).nearest(hashes_df, empty_df).collect() == []
    single_probe = CoarseQuantiser(CoarseQuantiser.fit(hashes_df).centroids, 1)
    assert single_probe.nearest(empty_df, hashes_df).collect() == []
    assert (
        single_probe.nearest(
            hashes_df, make_df(spark, [(random_hash(0),)], "hash string")
        ).count()
        == 50
    )


def test_random_neighbour_distance_decreases_with_hash_count():
    assert [random_neighbour_distance(count) for count in (1, 4_000, 10**9)] == [
        128,
        99,
        80,
    ]


@pytest.mark.parametrize("families", [30, 4_000])
def test_accuracy_on_distant_copies_is_close_to_brute_force(spark, families):
    prototypes = [(random_hash(family), family, 1) for family in range(families)]
    int_prototypes = [(int(hash, 16), family) for hash, family, _ in prototypes]
    sampled = [prototypes[i * 13 % families] for i in range(300)]
    queries = [
        (flip_random_bits(h, bits, n), f, bits)
        for bits in (20, 84, 90, 100)
        for n, (h, f, _) in enumerate(sampled)
    ]
    predictions = predict_families(
        make_df(spark, prototypes, "hash string, family_id bigint, support bigint"),
        make_df(spark, queries, "hash string, family bigint, bits int"),
    ).collect()
    assert len(predictions) == len(queries)
    for bits in (20, 84, 90, 100):
        rows = [row for row in predictions if row.bits == bits]
        baseline_accuracy = fmean(
            nearest(row.hash, int_prototypes)[1] == row.family for row in rows
        )
        assert (
            fmean(row.predicted_family == row.family for row in rows)
            >= baseline_accuracy - 0.03
        )
