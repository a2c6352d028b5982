"""Tests that the optimisations for dense clusters of near-duplicates match brute-force results."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from pixelkin.operators import crowds, reach
from pixelkin.operators.reach import watchlist_reach
from pixelkin.plans import load_reference_sql
from pixelkin.sources.tables import read_table
from tests.brute_force import components, distance
from tests.support import (
    assert_same_rows,
    flip_bits,
    make_df,
    random_hash,
    make_record,
    collect_rows,
    run_sql,
    write_tables,
)

SCHEMA = "node bigint, hash string, age int"
SMALL_TILES = {"tile_side": 30, "max_broadcast": 0}


def make_nearby_hashes(
    rng: random.Random, centre: str, count: int, flip_counts: list[int]
) -> list[str]:
    return [
        flip_bits(centre, rng.sample(range(256), rng.choice(flip_counts)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def nodes() -> list[tuple[int, str, int]]:
    """Return two dense clusters that share buckets but no edges, outliers around one of them, and unrelated hashes."""
    rng, centre = random.Random(0), random_hash(0)
    hashes = make_nearby_hashes(rng, centre, 400, [2, 5]) + make_nearby_hashes(
        rng, flip_bits(centre, range(26)), 150, [2]
    )
    hashes += make_nearby_hashes(rng, centre, 100, [9, 12, 14, 16, 20]) + [
        random_hash(seed) for seed in range(1, 20)
    ]
    return [
        (node, hash, rng.randrange(300))
        for node, hash in enumerate(sorted(set(hashes)))
    ]


@pytest.fixture(scope="module")
def all_pairs(nodes) -> list[tuple]:
    return [
        (a, b, dist)
        for a in nodes
        for b in nodes
        if (dist := distance(a[1], b[1])) <= 15
    ]


@pytest.fixture(autouse=True)
def few_elders(monkeypatch):
    monkeypatch.setattr(crowds, "ELDERS_PER_BUCKET", 2)


def test_linking_edges_preserve_components_with_far_fewer_edges(
    spark, nodes, all_pairs
):
    edges = collect_rows(
        crowds.linking_edges(make_df(spark, nodes, SCHEMA), 15, **SMALL_TILES)
    )
    assert components(edges) == components(
        (a[0], b[0]) for a, b, dist in all_pairs if dist
    )
    assert len(edges) < len(all_pairs) / 50


@pytest.mark.parametrize("limits", [{}, SMALL_TILES])
def test_min_neighbour_values_match_brute_force(spark, nodes, all_pairs, limits):
    expected = {}
    for a, b, dist in all_pairs:
        if b[0] % 3:
            expected[a[0]] = min(expected.get(a[0], (b[2], dist)), (b[2], dist))
    nodes_df = make_df(spark, nodes, SCHEMA)
    actual = crowds.min_neighbour_values(
        nodes_df, nodes_df.filter("node % 3 > 0"), "age", 15, **limits
    )
    assert_same_rows(
        actual.drop("distance"), [(node, age) for node, (age, _) in expected.items()]
    )


@pytest.mark.parametrize("limits", [{}, SMALL_TILES])
def test_nearest_neighbours_match_brute_force(spark, nodes, all_pairs, limits):
    ranked = sorted(
        ((a[1], dist, b[1]) for a, b, dist in all_pairs if dist), reverse=True
    )
    hashes_df = make_df(spark, nodes, SCHEMA).select("hash")
    actual = crowds.nearest_neighbours(
        hashes_df, hashes_df, 15, least_distance=1, **limits
    )
    assert_same_rows(
        actual.select("hash", "distance", "match_hash"),
        {row[0]: row for row in ranked}.values(),
    )


@pytest.mark.parametrize("hashes_per_task", [10_000, 320])
def test_watchlist_reach_traverses_dense_cluster_and_chain(
    spark, nodes, tmp_path, hashes_per_task
):
    rng, chain = random.Random(1), [random_hash(99)]
    for _ in range(299):
        chain += make_nearby_hashes(rng, chain[-1], 1, [12, 15])
    hashes = [hash for _, hash, _ in nodes] + chain
    watched = [
        chain[0],
        chain[200],
        flip_bits(random_hash(0), range(100, 115)),
        flip_bits(random_hash(0), range(200, 215)),
    ]
    data_dir = write_tables(
        tmp_path,
        hash_records=[make_record(i, hash) for i, hash in enumerate(hashes)],
        watched_hashes=[(-i, "fast", hash) for i, hash in enumerate(watched)],
    )
    tables = (
        read_table(spark, data_dir, name) for name in ("hash_records", "watched_hashes")
    )
    expected = run_sql(load_reference_sql("watchlist_reach"), data_dir)
    assert expected.num_rows > 700 and max(expected["hops"].to_pylist()) >= 100
    assert_same_rows(
        watchlist_reach(*tables, hashes_per_task=hashes_per_task), expected
    )


def test_chain_attached_to_dense_cluster_does_not_need_one_pass_per_hop(
    spark, tmp_path, monkeypatch
):
    rng, chain = random.Random(2), [random_hash(0)]
    for _ in range(60):
        chain += make_nearby_hashes(rng, chain[-1], 1, [14])
    hashes = chain + make_nearby_hashes(rng, chain[0], 300, [3])
    data_dir = write_tables(
        tmp_path,
        hash_records=[make_record(i, hash) for i, hash in enumerate(hashes)],
        watched_hashes=[(1, "fast", flip_bits(chain[0], range(14)))],
    )
    monkeypatch.setattr(
        reach, "linking_edges", edges_spy := Mock(wraps=crowds.linking_edges)
    )
    tables = (
        read_table(spark, data_dir, name) for name in ("hash_records", "watched_hashes")
    )
    expected = run_sql(load_reference_sql("watchlist_reach"), data_dir)
    assert_same_rows(watchlist_reach(*tables, hashes_per_task=100), expected)
    assert max(expected["hops"].to_pylist()) > 50 and edges_spy.call_count == 3
