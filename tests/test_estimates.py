"""Check that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from pixelkin.operators.estimates import (
    daily_distinct_hashes,
    distance_distribution,
    frequent_hashes,
)
from pixelkin.operators.records import get_unique_valid_records
from pixelkin.plans import records, search
from tests.support import (
    assert_same_rows,
    flip_bits,
    make_df,
    random_hash,
    make_record,
    collect_rows,
)


@pytest.fixture(scope="module")
def sound(spark, data_dir) -> list[tuple]:
    return collect_rows(
        get_unique_valid_records(
            records.read_hash_records(spark, data_dir), "hashed_at"
        ).drop("record_id")
    )


@pytest.fixture(scope="module")
def distances(sound) -> dict[str, tuple[list[str], np.ndarray]]:
    """Map each profile to its sorted distinct hashes and their pairwise Hamming distance matrix."""
    matrices = {}
    for profile in {row[0] for row in sound}:
        hashes = sorted(
            {
                hash_value
                for row_profile, hash_value, _ in sound
                if row_profile == profile
            }
        )
        words = (
            np.frombuffer(bytes.fromhex("".join(hashes)), np.uint64).reshape(-1, 4).T
        )
        matrices[profile] = hashes, sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.int16) for word in words
        )
    return matrices


def test_approx_near_duplicate_pairs_have_no_false_positives_and_high_recall(
    spark, data_dir, distances
):
    exact_pairs = {
        (profile, hashes[a], hashes[b], matrix[a, b])
        for profile, (hashes, matrix) in distances.items()
        for a, b in np.argwhere(np.triu(matrix <= 31, 1))
    }
    approx_pairs = collect_rows(search.approx_near_duplicate_pairs(spark, data_dir))
    missed_pairs = exact_pairs - set(approx_pairs)
    assert (
        len(set(approx_pairs)) == len(approx_pairs) and set(approx_pairs) <= exact_pairs
    )
    assert len(missed_pairs) <= 0.01 * len(exact_pairs)
    assert all(distance > 15 for *_, distance in missed_pairs)


def test_approx_nearest_hashes_have_high_recall(spark, data_dir, distances):
    neighbours = {
        row[:2]: row[2:]
        for row in collect_rows(search.approx_nearest_hashes(spark, data_dir))
    }
    assert len(neighbours) == sum(len(hashes) for hashes, _ in distances.values())
    is_nearest = []
    for profile, (hashes, matrix) in distances.items():
        index_by_hash = {hash_value: index for index, hash_value in enumerate(hashes)}
        for hash_value, row in zip(hashes, matrix):
            neighbour, distance = neighbours[profile, hash_value]
            assert (neighbour, distance) == (None, None) or 0 < distance == row[
                index_by_hash[neighbour]
            ]
            if (min_distance := row[row > 0].min()) <= 40:
                is_nearest.append(distance == min_distance)
    assert np.mean(is_nearest) >= 0.97


def test_daily_distinct_counts_are_within_tolerance(spark, data_dir, sound):
    hashes_by_day = defaultdict(list)
    for profile, hash_value, hashed_at in sound:
        hashes_by_day[profile, hashed_at.date()].append(hash_value)
    actual = collect_rows(records.approx_distinct_hashes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(hashes)) for key, hashes in hashes_by_day.items()],
    )
    for profile, day, _, day_hashes, total_hashes in actual:
        cumulative_hashes = {
            h
            for key, hashes in hashes_by_day.items()
            if key[0] == profile and key[1] <= day
            for h in hashes
        }
        assert day_hashes == pytest.approx(
            len(set(hashes_by_day[profile, day])), rel=0.03, abs=1
        )
        assert total_hashes == pytest.approx(len(cumulative_hashes), rel=0.03, abs=1)


def test_daily_estimates_ignore_duplicates_and_row_order(spark):
    def make_records_df(num_records: int, num_partitions: int):
        return spark.range(num_records, numPartitions=num_partitions).selectExpr(
            "id AS record_id",
            "'a.jpg' AS img_path",
            "'fast' AS profile",
            "sha2(string(id % 100000), 256) AS hash_value",
            "timestampadd(DAY, int(id % 4 = 0), TIMESTAMP_NTZ '2024-03-01') AS hashed_at",
        )

    baseline_df, duplicated_df = (
        daily_distinct_hashes(make_records_df(*args)).drop("records")
        for args in ((100_000, 1), (170_000, 5))
    )
    assert_same_rows(duplicated_df, baseline_df)
    estimates = [
        count for row in sorted(collect_rows(baseline_df)) for count in row[2:]
    ]
    assert estimates == pytest.approx([75_000, 75_000, 25_000, 100_000], rel=0.03)


@pytest.mark.parametrize("one_in", [1000, 40])
def test_frequent_hashes(spark, data_dir, sound, one_in):
    counts = Counter(row[:2] for row in sound)
    min_support = len(sound) / one_in
    actual = collect_rows(
        frequent_hashes(records.read_hash_records(spark, data_dir), one_in)
    )
    assert {key for key, count in counts.items() if count >= min_support} <= {
        row[:2] for row in actual
    }
    for profile, hash_value, estimate, total in actual:
        assert total == len(sound)
        assert counts[profile, hash_value] >= min_support / 2
        assert abs(estimate - counts[profile, hash_value]) <= min_support / 2


def test_frequent_hashes_returns_all_valid_hashes_for_small_input(spark):
    records_df = make_df(
        spark,
        [
            make_record(1, "a" * 64),
            make_record(1, "a" * 64),
            make_record(2, "0" * 64),
            make_record(3, ""),
        ],
        "hash_records",
    )
    assert_same_rows(
        frequent_hashes(records_df),
        [("fast", "a" * 64, 1, 2), ("fast", "0" * 64, 1, 2)],
    )


def test_distance_distribution(spark, data_dir, distances):
    actual = sorted(collect_rows(records.approx_distance_distribution(spark, data_dir)))
    for profile, (hashes, matrix) in distances.items():
        cumulative_counts = np.cumsum(np.bincount(matrix[matrix > 0], minlength=257))
        _, thresholds, sample_sizes, cdf = zip(
            *(row for row in actual if row[0] == profile)
        )
        assert thresholds == tuple(range(257)) and set(sample_sizes) == {len(hashes)}
        assert cdf == pytest.approx(
            cumulative_counts / cumulative_counts[-1], abs=0.003
        )
        assert (cdf[0], cdf[-1]) == (0, 1) and list(cdf) == sorted(cdf)


def test_distance_distribution_is_exact_for_small_input(spark):
    base_hash = random_hash(0)
    rows = [
        ("fast", base_hash),
        ("fast", flip_bits(base_hash, [0])),
        ("fast", flip_bits(base_hash, [1, 2])),
        ("standard", base_hash),
    ]
    expected = [
        ("fast", threshold, 3, min(threshold, 3) / 3) for threshold in range(257)
    ]
    assert_same_rows(
        distance_distribution(make_df(spark, rows, "profile string, hash string")),
        expected,
    )
