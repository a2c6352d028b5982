"""Tests that nearest-neighbour search in the core of a dense cluster is exact and scales subquadratically."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock, patch

import numpy as np
import pytest

from pixelkin.functions.flips import FlipSearch
from pixelkin.operators import cores, crowds
from pixelkin.operators.similarity import MaskJoin, Postings
from tests.brute_force import distance
from tests.support import assert_same_rows, flip_bits, make_df, random_hash

SCHEMA = "profile string, hash string, age int"


def make_dense_cluster(
    size: int, flip_counts: list[int], seed: int
) -> list[tuple[str, str, int]]:
    """Generate distinct near-duplicates of one hash. Flips are limited to a few bit positions to force distance ties."""
    rng = random.Random(seed)
    hashes = {
        flip_bits(random_hash(0), rng.sample(range(0, 256, 5), rng.choice(flip_counts)))
        for _ in range(size)
    }
    return [
        (rng.choice(["fast", "standard"]), hash, rng.randrange(3))
        for hash in sorted(hashes)
    ]


def nearest(
    queries: list[tuple], candidates: list[tuple], least_distance: int
) -> list[tuple]:
    matches = []
    for profile, hash, _ in queries:
        scored = (
            (distance(hash, other), age, other)
            for other_profile, other, age in candidates
            if other_profile == profile
        )
        if best := min(
            (entry for entry in scored if least_distance <= entry[0] <= 15),
            default=None,
        ):
            matches.append((profile, hash, best[2], best[0], best[1]))
    return matches


def search(spark, queries: list[tuple], candidates: list[tuple], **options):
    sides = make_df(spark, queries, SCHEMA).drop("age"), make_df(
        spark, candidates, SCHEMA
    )
    return crowds.nearest_neighbours(
        *sides, 15, ["profile"], ties=["age"], tile_side=30, **options
    )


def test_handles_ties_profiles_duplicate_hashes_and_core_boundary(spark):
    queries = make_dense_cluster(600, [0, 1, 3, 6, 7, 8, 9, 20], seed=0)
    candidates = queries[::2] + [
        (profile, hash, age - 1) for profile, hash, age in queries[::3]
    ]
    assert_same_rows(
        search(spark, queries, candidates, least_distance=1),
        nearest(queries, candidates, 1),
    )


def test_comparisons_scale_linearly_with_cluster_size(spark):
    def get_bucket_sizes(postings: Postings) -> Counter:
        return Counter(postings.rows.select("bucket").toArrow()["bucket"].to_pylist())

    def count_comparisons(size: int) -> int:
        counts, original_pairs = [], MaskJoin.pairs

        def pairs_spy(join, left, right, **options):
            right_sizes = get_bucket_sizes(right)
            counts.extend(
                left_size * right_sizes[bucket]
                for bucket, left_size in get_bucket_sizes(left).items()
            )
            return original_pairs(join, left, right, **options)

        def core_spy(*args):
            core_candidates_df = cores.core_contenders(*args)
            counts.append(core_candidates_df.count())
            return core_candidates_df

        queries, candidates = (
            make_dense_cluster(size, [4, 5, 7], seed) for seed in (1, 2)
        )
        with patch.object(MaskJoin, "pairs", pairs_spy), patch.object(
            crowds, "core_contenders", core_spy
        ):
            assert_same_rows(
                search(spark, queries, candidates), nearest(queries, candidates, 0)
            )
        return sum(counts)

    assert count_comparisons(1_200) < 2.3 * count_comparisons(600)


def test_wide_cluster_with_adjacent_clusters_is_split_across_tasks(spark):
    rng, centre = random.Random(0), random_hash(0)

    def make_cluster(offset_bits: range, count: int, flip_counts: range) -> list[str]:
        return [
            flip_bits(
                flip_bits(centre, offset_bits),
                rng.sample(range(256), rng.choice(flip_counts)),
            )
            for _ in range(count)
        ]

    # Two smaller clusters share buckets with the wide one. One straddles its core boundary; the other lies outside it.
    hashes = make_cluster(range(0), 900, range(6, 16)) + make_cluster(
        range(46), 150, range(6)
    )
    hashes += make_cluster(range(52), 150, range(4)) + [
        random_hash(seed) for seed in range(1, 20)
    ]
    rows = [("fast", hash, rng.randrange(2)) for hash in sorted(set(hashes))]
    with patch.object(cores, "_children", Mock(wraps=cores._children)) as split_spy:
        assert_same_rows(
            search(spark, rows, rows, least_distance=1), nearest(rows, rows, 1)
        )
    assert split_spy.call_count >= 2


def make_hashes_near_zero(
    count: int, min_flips: int, max_flips: int, num_bits: int = 256, seed: int = 0
) -> np.ndarray:
    """Generate distinct hashes around the all-zero hash, flipping only within the first ``num_bits`` bits."""
    rng = np.random.default_rng(seed)
    flipped = np.zeros((count, 256), bool)
    flipped[:, :num_bits] = rng.random((count, num_bits)).argsort(
        axis=1
    ) < rng.integers(min_flips, max_flips + 1, (count, 1))
    return rng.permutation(
        np.unique(np.packbits(flipped, axis=1).view(np.uint64), axis=0)
    )


@pytest.mark.parametrize(
    ("radius", "least_distance"), [(4, 0), (15, 0), (15, 1), (40, 1)]
)
@pytest.mark.parametrize("shape", [(8, 15), (0, 7), (0, 40), (3, 7, 24), (8, 15, 40)])
def test_flip_search_matches_brute_force(shape, radius, least_distance):
    centre = make_hashes_near_zero(1, 128, 128)[0]
    candidates = make_hashes_near_zero(2_500, *shape) ^ centre
    queries = np.vstack(
        [candidates[:500], make_hashes_near_zero(1_000, *shape, seed=1) ^ centre]
    )
    distances = np.bitwise_count(queries[:, None] ^ candidates).sum(axis=2)
    distances[distances < least_distance] = 256
    result = FlipSearch(queries, candidates, centre, radius, least_distance)
    np.testing.assert_array_equal(
        result.nearest,
        np.where(distances.min(axis=1) <= radius, distances.argmin(axis=1), -1),
    )

    if not least_distance:
        arrival_order = np.split(
            np.random.default_rng(0).permutation(len(queries) + len(candidates)),
            [len(queries)],
        )
        distances[arrival_order[0][:, None] < arrival_order[1]] = 256
        result = FlipSearch(queries, candidates, centre, radius, turns=arrival_order)
        np.testing.assert_array_equal(
            result.nearest,
            np.where(distances.min(axis=1) <= radius, distances.argmin(axis=1), -1),
        )


@pytest.mark.parametrize(("shape", "growth"), [((4, 7), 2.3), ((8, 15), 2.6)])
def test_flip_search_work_scales_subquadratically(shape, growth):
    small, large = (make_hashes_near_zero(count, *shape) for count in (2_000, 16_000))
    small_work, large_work = (
        FlipSearch(cluster, cluster, np.zeros(4, np.uint64), 40, 1).work
        for cluster in (small, large)
    )
    assert large_work < small_work * growth**3
