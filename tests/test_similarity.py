"""Distance joins must match a brute-force comparison under every join strategy."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelkin.operators.masks import choose_masks, compared_share, covering_masks
from pixelkin.operators.search import top_matches
from pixelkin.operators.similarity import (
    MaskJoin,
    words_to_hex_sql,
    symmetrize_pairs,
    near_join,
    near_pairs,
    side_words,
)
from tests.brute_force import distance
from tests.support import (
    assert_same_rows,
    flip_bits,
    make_df,
    get_physical_plan,
    random_hash,
)

SCHEMA = "profile string, hash string, label int"
STRATEGIES = {
    "broadcast": {},
    "shuffle": {"max_broadcast": 0},
    "tiles": {"max_broadcast": 0, "tile_side": 20},
}


@pytest.fixture(scope="module")
def rows() -> list[tuple[str, str, int]]:
    """Skewed data: one cluster with a third of the hashes, small clusters, and the all-zeros and all-ones hashes."""
    rng = random.Random(1)
    centres = (
        [random_hash(0)] * 100
        + [random_hash(rng.randrange(30)) for _ in range(180)]
        + ["0" * 64, "f" * 64] * 10
    )
    hashes = {
        (
            rng.choice(["fast", "standard"]),
            flip_bits(
                centre, rng.sample(range(256), rng.choice([0, 1, 3, 8, 15, 16, 31]))
            ),
        )
        for centre in centres
    }
    return [(*row, label) for label, row in enumerate(sorted(hashes))]


def brute_force_pairs(rows: list[tuple], radius: int) -> list[tuple]:
    pairs = [
        (a[0], a[1], b[1], distance(a[1], b[1]), a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    ]
    return [pair for pair in pairs if pair[3] <= radius]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 255), max_size=48), st.integers(0, 7))
def test_covering_masks_include_one_disjoint_from_flipped_bits(bits, errors_per_part):
    flipped = sum(1 << bit for bit in bits)
    assert any(
        mask & flipped == 0 for mask in covering_masks(len(bits), errors_per_part)
    )


def test_mask_width_increases_with_table_size():
    widths = [
        min(mask.bit_count() for mask in choose_masks(15, size, size))
        for size in (10**4, 10**8, 10**11)
    ]
    assert widths[0] == 16 and widths == sorted(widths) and widths[-1] >= 30


@pytest.mark.parametrize("radius", [7, 15, 31])
def test_compared_share_never_increases_with_table_size(radius):
    mask_sets = [
        choose_masks(radius, size, size)
        for size in (round(10 ** (step / 4)) for step in range(16, 45))
    ]
    shares = list(map(compared_share, mask_sets))
    assert (
        all(map(all, mask_sets))
        and shares == sorted(shares, reverse=True)
        and shares[-1] < 1e-5
    )


@pytest.mark.parametrize("size", [10**4, 10**9])
def test_sampled_masks_respect_miss_rate(size):
    rng = random.Random(0)
    masks = choose_masks(40, size, size, miss_rate=0.05)
    flips = [sum(1 << bit for bit in rng.sample(range(256), 40)) for _ in range(4000)]
    assert sum(
        all(mask & flipped for mask in masks) for flipped in flips
    ) <= 0.06 * len(flips)
    assert len(masks) < len(choose_masks(40, size, size))


@pytest.mark.parametrize(
    ("radius", "miss_rate"), [(-1, 0), (256, 0), (15, 1), (15, -0.1)]
)
def test_rejects_invalid_radius_or_miss_rate(radius, miss_rate):
    with pytest.raises(ValueError, match="must be"):
        choose_masks(radius, 1, 1, miss_rate)


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("radius", [15, 31])
def test_pairs(spark, rows, radius, strategy):
    result_df = near_pairs(
        make_df(spark, rows, SCHEMA), radius, ["profile"], **STRATEGIES[strategy]
    )
    assert_same_rows(result_df, brute_force_pairs(rows, radius))
    plan = get_physical_plan(result_df)
    assert ("_tile_row" in plan) == (strategy == "tiles")
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_pairs_with_masks_chosen_for_large_table(spark, rows):
    join = MaskJoin(choose_masks(31, 10**9, 10**9), 31, ["profile"])
    postings = join.post(make_df(spark, rows, SCHEMA), len(rows))
    assert len(join.masks) > 100
    hash_exprs = [words_to_hex_sql(side_words(side)) for side in "ab"]
    result_df = join.pairs(postings, postings, ordered=True)
    assert_same_rows(
        result_df.selectExpr("profile", *hash_exprs, "distance", "label_a", "label_b"),
        brute_force_pairs(rows, 31),
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(("left_step", "right_step", "radius"), [(1, 3, 15), (2, 1, 0)])
def test_near_join_matches_brute_force(
    spark, rows, left_step, right_step, radius, strategy
):
    left = rows[::left_step]
    right = rows[::right_step]
    pairs = [
        (a[1], b[1], distance(a[1], b[1]), a[0], a[2], b[0], b[2])
        for a in left
        for b in right
    ]
    result_df = near_join(
        make_df(spark, left, SCHEMA),
        make_df(spark, right, SCHEMA),
        radius,
        **STRATEGIES[strategy],
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= radius])


def test_large_side_is_filtered_by_semi_join_before_shuffle(spark, rows):
    small_side = rows[::20]
    result_df = near_join(
        make_df(spark, small_side, SCHEMA),
        make_df(spark, rows, SCHEMA),
        15,
        ["profile"],
        max_broadcast=20,
    )
    pairs = [
        (a[0], a[1], b[1], distance(a[1], b[1]), a[2], b[2])
        for a in small_side
        for b in rows
        if a[0] == b[0]
    ]
    assert "LeftSemi" in get_physical_plan(result_df)
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] <= 15])


def test_symmetrize_pairs_emits_both_directions(spark):
    pairs_df = make_df(spark, [("x", 1, 2)], "data string, node_a int, node_b int")
    assert_same_rows(symmetrize_pairs(pairs_df), [("x", 1, 2), ("x", 2, 1)])


@pytest.mark.parametrize("size", [0, 3, 200])
def test_top_matches_across_tasks_and_passes(spark, rows, size):
    images = [(-i, rows[i % 70][1]) for i in range(size)]
    probes = [(i, rows[i * 9][1]) for i in range(12)]
    expected = [
        (probe_id, rank, image_id, dist)
        for probe_id, probe in probes
        for rank, (dist, image_id) in enumerate(
            sorted((distance(probe, hash), key) for key, hash in images)[:5], 1
        )
    ]
    images_df = make_df(spark, images, "image_id bigint, hash string")
    result_df = top_matches(
        images_df,
        make_df(spark, probes, "probe_id bigint, hash string"),
        5,
        probes_per_pass=5,
    )
    assert_same_rows(result_df, expected)
