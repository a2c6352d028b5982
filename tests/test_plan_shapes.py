"""Tests for the physical plan properties that determine query cost on large tables."""

from __future__ import annotations

import pytest

from pixelkin.plans import evaluation, images, planes, records, search
from tests.support import get_physical_plan

SINGLE_PYTHON_PASS_QUERIES = [
    images.hash_images_standard,
    images.hash_by_hash_size,
    images.hash_by_image_size,
    images.hash_images_sql,
    images.image_thumbnail,
    images.luma_uint8,
    planes.hash_from_luma,
    planes.decimate_64,
    planes.dct_16x16,
    planes.hash_bits,
    search.duplicate_image_groups,
    evaluation.profile_agreement,
    evaluation.edit_robustness,
]
JVM_ONLY_QUERIES = [
    images.blur_window_size,
    records.hash_bit_text,
    records.duplicate_hash_groups,
    records.bit_balance,
    records.approx_distinct_hashes,
    records.approx_frequent_hashes,
]


@pytest.mark.parametrize("query", SINGLE_PYTHON_PASS_QUERIES + JVM_ONLY_QUERIES)
def test_plan_has_one_scan_and_no_repeated_udf_evaluation(spark, data_root, query):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1
    assert (
        plan.count("EvalPython")
        == plan.count("ArrowEvalPython")
        == (query in SINGLE_PYTHON_PASS_QUERIES)
    )


def test_self_join_reuses_postings_exchange(spark, data_root):
    pairs_df = search.near_duplicate_pairs(spark, str(data_root / "sf0.1"))
    assert pairs_df.toArrow().num_rows > 0
    assert "ReusedExchange" in get_physical_plan(pairs_df)


def test_small_watchlist_uses_broadcast_join(spark, data_root):
    plan = get_physical_plan(
        search.watchlist_matches(spark, str(data_root / "sf0.001"))
    )
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert plan.count("Exchange hashpartitioning") == 1
