"""Tests for splitting tables into batches and pruning stored rows to a batch's days and keys."""

from __future__ import annotations

import pytest

from pixelkin.operators.batching import (
    compute_batch_bounds,
    iter_batches,
    bloom_filter_by_keys,
    prune_to_batch_days,
)
from tests.support import hours_after_start, make_df, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("values", "kind", "batches"),
    [
        ([], "bigint", 1),
        ([7] * 9, "bigint", 1),
        ([-(2**63), -5, 0, 1, 2**53 + 1, 2**63 - 1], "bigint", 3),
        (
            [hours_after_start(hours / 7) for hours in range(-(10**7), 200, 10**5)],
            "timestamp_ntz",
            3,
        ),
    ],
)
def test_every_row_falls_into_exactly_one_batch(spark, values, kind, batches):
    df = make_df(spark, zip(values), f"value {kind}")
    actual = [
        sorted(collect_rows(batch))
        for batch, _ in iter_batches(df, "value", compute_batch_bounds(df, "value", 3))
    ]
    assert len(actual) == batches and sum(actual, []) == list(zip(values))


def test_rejects_nulls_in_batch_column(spark):
    with pytest.raises(ValueError, match="null in 1 rows"):
        compute_batch_bounds(
            make_df(spark, [(1,), (None,)], "value bigint"), "value", 2
        )


def test_late_row_adds_only_its_own_days_to_the_scan(spark, tmp_path):
    schema = "time timestamp_ntz"
    hours = range(0, 300 * 24, 12)
    make_df(
        spark, [(hours_after_start(hour),) for hour in hours], schema
    ).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))

    pruned_df = prune_to_batch_days(
        stored_df,
        make_df(spark, [(hours_after_start(5),), (hours_after_start(2400),)], schema),
        "time",
        margin_days=1,
    )

    assert sorted(collect_rows(pruned_df)) == [
        (hours_after_start(hour),) for hour in hours if hour < 48 or 2376 <= hour < 2448
    ]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(time" in get_physical_plan(
        pruned_df
    )
    assert prune_to_batch_days(stored_df, stored_df.limit(0), "time").count() == 0
    assert (
        prune_to_batch_days(
            stored_df, stored_df.orderBy("time").limit(400), "time"
        ).count()
        == 400
    )
    assert prune_to_batch_days(stored_df, stored_df, "time").count() == len(hours)


def test_bloom_filter_keeps_batch_keys_with_few_false_positives(spark):
    stored_df = spark.range(400_000).selectExpr(
        "id", "string(id) AS img_path", "'fast' AS profile"
    )
    filtered_df = bloom_filter_by_keys(
        stored_df, stored_df.filter("id % 20 = 0"), ["img_path", "profile"]
    )
    assert (
        filtered_df.columns == stored_df.columns
        and filtered_df.filter("id % 20 = 0").count() == 20_000
    )
    assert filtered_df.count() < 40_000
