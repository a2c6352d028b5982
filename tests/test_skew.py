"""Tests that salting or slicing hot keys distributes the work without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit

from pixelkin.operators.ordering import with_previous_value, with_row_number
from pixelkin.operators.records import hash_changes, get_unique_valid_records
from pixelkin.operators.repeats import find_earlier_duplicate_candidates
from pixelkin.operators.skew import find_hot_keys, join_lookup, salt_hot_keys
from tests.support import (
    assert_same_rows,
    make_edge_case_log,
    make_df,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with long runs of nulls. Key 0 has a third of the rows, all tied on time; key 1 has a sixth."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 200 END AS key",
        "if(id % 3 = 0, 0, hash(id) % 9) AS time",
        "if(id BETWEEN 600 AND 2000 OR id % 5 = 0, NULL, id) AS value",
    )


def test_only_hot_keys_are_salted_and_buckets_are_balanced(spark, rows):
    assert find_hot_keys(rows, ["key"], 2000) is None
    hot_keys_df = find_hot_keys(rows, ["key"], 100)
    assert hot_keys_df.count() == 2
    salted_df, _ = salt_hot_keys(rows, rows, ["key"], hot_keys_df, "piece")
    assert (
        salted_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0] <= 150
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", expr("nullif(key, 1)"))
    lookup_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (999, "e")],
        "key bigint, name string",
    )
    assert_same_rows(
        join_lookup(rows, lookup_df, ["key"], how, rows_per_piece=100),
        rows.join(lookup_df, "key", how),
    )


def test_join_lookup_rejects_join_types_unsafe_for_salting(rows):
    with pytest.raises(ValueError, match="inner or left"):
        join_lookup(rows, rows, ["key"], "full")


def test_previous_value_is_carried_across_slices(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_previous_value(
        rows, ["key"], ["time", "id"], col("value"), "previous", rows_per_piece=100
    )
    assert "_slice" in get_physical_plan(actual)
    assert_same_rows(
        actual,
        rows.withColumn(
            "previous", last("value", ignorenulls=True).over(preceding_window)
        ),
    )


def test_row_numbers_are_consecutive_across_slices(rows):
    actual = with_row_number(
        rows, ["key"], ["time", "id"], "number", rows_per_piece=100
    )
    assert "_slice" in get_physical_plan(actual)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(actual, rows.withColumn("number", row_number))


def test_hash_changes_are_unaffected_by_splitting_hot_paths(spark):
    log_df = make_df(spark, make_edge_case_log()[0], "hash_records")
    assert_same_rows(hash_changes(log_df, rows_per_piece=10), hash_changes(log_df))


def test_duplicate_candidates_are_unaffected_by_splitting_hot_hashes(spark):
    log_df = make_df(spark, make_edge_case_log()[0], "hash_records")
    records_df = get_unique_valid_records(log_df, "hashed_at").withColumn(
        "is_new", lit(True)
    )
    assert_same_rows(
        find_earlier_duplicate_candidates(records_df, rows_per_piece=20),
        find_earlier_duplicate_candidates(records_df),
    )
