"""Tests that bulk joins, which avoid shuffling one posting per mask for large tables, match brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, product
from unittest.mock import patch

import pytest

from pixelkin.operators import bulk, crowds
from pixelkin.operators.repeats import best_earlier_copies
from pixelkin.operators.similarity import (
    MaskJoin,
    split_hash_into_words,
    near_join,
    near_pairs,
)
from tests.brute_force import components, distance
from tests.support import (
    assert_same_rows,
    hours_after_start,
    flip_bits,
    make_df,
    get_physical_plan,
    random_hash,
    collect_rows,
)
from tests.test_repeats import brute_force_best_matches, find_candidates

SCHEMA = "profile string, hash string, node bigint"
BULK_OPTIONS = {"max_broadcast": 0, "max_shuffled": 0, "rows_per_cell": 100}
BULK_TILED_OPTIONS = {**BULK_OPTIONS, "tile_side": 30}


@pytest.fixture(scope="module")
def rows() -> list[tuple[str, str, int]]:
    """Return a dense cluster with outliers, several small clusters, and hashes around all zeros and all ones."""
    rng = random.Random(0)
    centres = (
        [random_hash(0)] * 160
        + [random_hash(rng.randrange(20)) for _ in range(120)]
        + ["0" * 64, "f" * 64] * 8
    )
    profiles = ["fast", "fast", "standard"]
    flip_counts = [0, 2, 3, 8, 15, 31]
    hashes = {
        (
            rng.choice(profiles),
            flip_bits(centre, rng.sample(range(256), rng.choice(flip_counts))),
        )
        for centre in centres
    }
    return [(*row, node) for node, row in enumerate(sorted(hashes))]


@pytest.fixture
def posted():
    """Spy on ``MaskJoin.pairs`` to record the posting joins that a test triggers."""
    with patch.object(
        MaskJoin, "pairs", autospec=True, side_effect=MaskJoin.pairs
    ) as pairs_spy:
        yield pairs_spy


def filter_pairs_within(radius: int, pairs) -> list[tuple]:
    return [
        (a, b, dist)
        for a, b in pairs
        if a[0] == b[0] and (dist := distance(a[1], b[1])) <= radius
    ]


def make_join_input(spark, rows: list[tuple]):
    return split_hash_into_words(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "node % 3 = 0 AS _crowded"
    )


@pytest.mark.parametrize(
    ("radius", "rows_per_cell", "in_cells"),
    [(15, 100, False), (50, 100, False), (3, 9, True)],
)
def test_two_table_join_matches_brute_force_with_tiles_and_cells(
    spark, rows, radius, rows_per_cell, in_cells
):
    sides = [make_join_input(spark, rows), make_join_input(spark, rows[::2])]
    row_count = len(rows + rows[::2])
    actual = bulk.find_pairs_in_bulk(
        sides, row_count, radius, ["profile"], rows_per_cell=rows_per_cell
    )
    expected = [
        (a[2], b[2], dist)
        for a, b, dist in filter_pairs_within(radius, product(rows, rows[::2]))
        if a[2] % 3 or b[2] % 3
    ]
    assert_same_rows(actual.select("node_a", "node_b", "distance"), expected)
    assert ("bundle" in get_physical_plan(actual)) == in_cells


def test_hot_cells_and_finer_masks_find_each_pair_once(spark, rows, monkeypatch):
    monkeypatch.setattr(bulk, "_PARTNERS_PER_MASK", 0)
    df = make_join_input(spark, rows)
    assert bulk._find_hot_cells(
        df.selectExpr("*", "xxhash64(profile) AS _group"),
        bulk.choose_masks(15, 1, 1),
        20,
        12,
    )
    actual = bulk.find_pairs_in_bulk([df], len(rows), 15, ["profile"], rows_per_cell=12)
    expected = [
        (a[2], b[2], dist)
        for a, b, dist in filter_pairs_within(15, combinations(rows, 2))
        if a[2] % 3 or b[2] % 3
    ]
    assert_same_rows(
        actual.selectExpr(
            "least(node_a, node_b)", "greatest(node_a, node_b)", "distance"
        ),
        expected,
    )


@pytest.mark.parametrize("limits", [BULK_OPTIONS, BULK_TILED_OPTIONS])
def test_earlier_copies_use_posting_join_only_for_dense_clusters(
    spark, rows, posted, limits
):
    rng = random.Random(1)
    records = [
        (record_id, hours_after_start(rng.randrange(50)), rng.choice(rows)[1])
        for record_id in range(400)
    ]
    actual = best_earlier_copies(find_candidates(spark, records, **limits))
    assert_same_rows(
        actual.drop("earlier_hashed_at"), brute_force_best_matches(records, 24)
    )
    assert posted.called == (limits is BULK_TILED_OPTIONS)


@pytest.mark.parametrize("limits", [BULK_OPTIONS, BULK_TILED_OPTIONS])
def test_linking_edges_use_posting_join_only_for_dense_clusters(
    spark, rows, posted, limits
):
    edges = collect_rows(
        crowds.linking_edges(make_df(spark, rows, SCHEMA), 15, ["profile"], **limits)
    )
    assert components(edges) == components(
        (a[2], b[2]) for a, b, _ in filter_pairs_within(15, combinations(rows, 2))
    )
    assert posted.called == (limits is BULK_TILED_OPTIONS)


def test_joining_table_to_batch_skips_posting_join(spark, rows, posted):
    table_df = make_df(spark, rows, SCHEMA)
    batch_df = make_df(spark, rows[::9], SCHEMA).withColumnRenamed("node", "age")
    candidates = sorted(
        (
            (a[2], b[2], dist)
            for a, b, dist in filter_pairs_within(15, product(rows, rows[::9]))
        ),
        reverse=True,
    )
    actual = crowds.min_neighbour_values(
        table_df, batch_df, "age", 15, ["profile"], **BULK_OPTIONS
    )
    assert_same_rows(actual, {row[0]: row for row in candidates}.values())
    assert not posted.called


@pytest.mark.parametrize("limits", [BULK_OPTIONS, BULK_TILED_OPTIONS])
def test_nearest_neighbours_use_posting_join_only_for_dense_clusters(
    spark, rows, posted, limits
):
    df = make_df(spark, rows, SCHEMA).drop("node")
    candidates = sorted(
        (
            (*a[:2], dist, b[1])
            for a, b, dist in filter_pairs_within(15, product(rows, rows))
            if dist
        ),
        reverse=True,
    )
    actual = crowds.nearest_neighbours(
        df, df, 15, ["profile"], least_distance=1, **limits
    )
    assert_same_rows(
        actual["profile", "hash", "distance", "match_hash"],
        {row[:2]: row for row in candidates}.values(),
    )
    assert posted.called == (limits is BULK_TILED_OPTIONS)


@pytest.mark.parametrize("limits", [BULK_OPTIONS, BULK_TILED_OPTIONS])
def test_min_neighbour_values_self_join_runs_in_one_pass(spark, rows, limits):
    df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "struct(-node AS age, string(NULL) AS feed) AS first"
    )
    candidates = sorted(
        (
            (a[2], -b[2], dist)
            for a, b, dist in filter_pairs_within(15, product(rows, rows))
        ),
        reverse=True,
    )
    actual = crowds.min_neighbour_values(df, df, "first", 15, ["profile"], **limits)
    assert_same_rows(
        actual.select("node", "first.age", "distance"),
        {row[0]: row for row in candidates}.values(),
    )
    assert get_physical_plan(actual).count("MapInArrow") == 1


@pytest.mark.parametrize("limits", [BULK_OPTIONS, BULK_TILED_OPTIONS])
def test_bulk_approximate_pairs_match_default_strategy(spark, rows, posted, limits):
    df = make_df(spark, rows, SCHEMA)
    actual = near_pairs(df, 31, ["profile"], 0.02, **limits)
    assert posted.called == (limits is BULK_TILED_OPTIONS)
    assert_same_rows(actual, near_pairs(df, 31, ["profile"], 0.02))


@pytest.mark.parametrize("with_itself", [False, True])
def test_bulk_near_join_matches_default_strategy(spark, rows, posted, with_itself):
    left = make_df(spark, rows + rows[:9] + [(None, None, -1)], SCHEMA)
    right = (
        left
        if with_itself
        else left.filter("node % 4 = 0").selectExpr("hash", "string(node) AS node")
    )
    actual = near_join(left, right, 15, **BULK_OPTIONS)
    assert not posted.called
    assert_same_rows(actual, near_join(left, right, 15))
