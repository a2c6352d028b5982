"""Tests that recent duplicate detection matches a brute-force comparison of all records, using synthetic data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from pixelkin.operators import cores, repeats
from pixelkin.operators.repeats import (
    best_earlier_copies,
    find_earlier_duplicate_candidates,
)
from tests.brute_force import distance
from tests.support import assert_same_rows, flip_bits, make_df, random_hash

SCHEMA = "record_id bigint, hashed_at timestamp_ntz, hash string"
START_TIME = datetime(2024, 3, 8)


def make_dense_cluster(size: int, flip_counts: list[int]) -> list[str]:
    rng = random.Random(0)
    return [
        flip_bits(random_hash(0), rng.sample(range(256), rng.choice(flip_counts)))
        for _ in range(size)
    ]


def find_candidates(
    spark, records: list[tuple], is_new_expr: str = "true", hours: int = 24, **limits
):
    df = make_df(spark, records, SCHEMA).selectExpr(
        "*", "'fast' AS profile", f"{is_new_expr} AS is_new"
    )
    return find_earlier_duplicate_candidates(df, hours=hours, **limits)


def brute_force_best_matches(records: list[tuple], hours: int) -> list[tuple]:
    ranked = sorted(
        (-distance(hash, other_hash), other_time, other_id, record_id)
        for record_id, time, hash in records
        for other_id, other_time, other_hash in records
        if (other_time, other_id) < (time, record_id)
        and time - other_time <= timedelta(hours=hours)
    )
    best_matches = {
        record_id: (record_id, other_id, -neg_distance)
        for neg_distance, _, other_id, record_id in ranked
    }
    return [row for row in best_matches.values() if row[2] <= 15]


@pytest.mark.parametrize("hours", [5, 24])
def test_handles_late_records_ties_and_window_boundaries(spark, hours):
    rng = random.Random(1)
    hashes = make_dense_cluster(90, [1, 2, 8, 14])
    records = [
        (
            record_id,
            START_TIME + timedelta(hours=rng.randrange(120)),
            rng.choice(hashes),
        )
        for record_id in range(600)
    ]
    on_time_df = find_candidates(spark, records[::2], hours=hours)
    late_df = find_candidates(spark, records, "record_id % 2 = 1", hours)
    actual = best_earlier_copies(on_time_df.union(late_df)).drop("earlier_hashed_at")
    assert_same_rows(actual, brute_force_best_matches(records, hours))


def test_dense_cluster_yields_one_candidate_per_record(spark):
    records = [
        (i, START_TIME + timedelta(minutes=i), hash)
        for i, hash in enumerate(make_dense_cluster(500, [5]))
    ]
    assert find_candidates(spark, records).count() == len(records) - 1


def test_hot_cluster_is_searched_in_time_order_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    hashes = make_dense_cluster(1_500, [3, 5, 8, 11]) + [
        random_hash(seed) for seed in range(1, 30)
    ]
    # Whole-hour timestamps create many ties, including at the day boundary. One day is large enough for Spark to split.
    hours = [rng.randrange(24) for _ in range(1_000)] + [
        rng.randrange(60) for _ in range(400)
    ]
    records = [
        (record_id, START_TIME + timedelta(hours=hour), rng.choice(hashes))
        for record_id, hour in enumerate(hours)
    ]
    on_time_df = find_candidates(spark, records[::5])

    monkeypatch.setattr(
        repeats, "_questions", questions_spy := Mock(wraps=repeats._questions)
    )
    monkeypatch.setattr(
        cores,
        "with_least_before",
        least_before_spy := Mock(wraps=cores.with_least_before),
    )
    late_df = find_candidates(spark, records, "record_id % 5 > 0", tile_side=30)
    assert_same_rows(
        best_earlier_copies(on_time_df.union(late_df)).drop("earlier_hashed_at"),
        brute_force_best_matches(records, 24),
    )
    assert least_before_spy.called and questions_spy.call_args.args[0].count() < len(
        records
    )


def test_rejects_window_shorter_than_one_hour(spark):
    with pytest.raises(ValueError, match="at least one hour"):
        find_candidates(spark, [], hours=0)
