"""Tests that writes to stored tables are atomic."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PySparkException

from pixelkin.operators.versions import keep_latest
from pixelkin.sources import stored
from pixelkin.sources.stored import StoredTable
from tests.support import assert_same_rows, make_df

SCHEMA = "key string, version int"
KEEP_LATEST_BY_KEY = partial(keep_latest, keys=["key"], order=["version"])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(3), {"step": 1})
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.add(spark.range(100).selectExpr("id div (id - 99) AS id"), {"step": 2})
    reopened = StoredTable(spark, tmp_path)
    assert (reopened.read().count(), reopened.progress) == (3, {"step": 1})


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(spark.range(3))
    snapshot_df = table.read()
    StoredTable(spark, tmp_path).replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)


def test_compacts_small_parts_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PARTS", 3)
    table = StoredTable(spark, tmp_path, merge=KEEP_LATEST_BY_KEY)
    large_part = table.add(
        spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS version")
    ).parts[0]
    for version in (1, 7, 2, 3, 4):
        table.add(
            make_df(spark, [("a", version), (str(version), version)], SCHEMA),
            {"last": version},
        )
        assert table.parts[0] == large_part and len(table.parts) <= 3

    expected = [("a", 7), *((str(version), version) for version in (1, 2, 3, 4, 7))]
    assert_same_rows(
        StoredTable(spark, tmp_path, merge=KEEP_LATEST_BY_KEY)
        .read()
        .filter("version > 0"),
        expected,
    )
    (compacted_part,) = table.compact().parts
    assert spark.read.parquet(compacted_part).count() == 5006 and table.progress == {
        "last": 4
    }


def test_rejects_mismatched_settings_or_schema(spark, tmp_path):
    empty_df = make_df(spark, [], SCHEMA)
    table = StoredTable(spark, tmp_path, settings={"size": 16}).add(empty_df)
    assert table.read().columns == ["key", "version"]
    with pytest.raises(ValueError, match="was written with"):
        StoredTable(spark, tmp_path, settings={"size": 8}).add(empty_df)
    with pytest.raises(ValueError, match="do not fit"):
        table.add(spark.range(1))


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    def merge_with_concurrent_write(df):
        StoredTable(spark, tmp_path).add(spark.range(1))
        return df

    with pytest.raises(FileExistsError):
        StoredTable(spark, tmp_path, merge=merge_with_concurrent_write).add(
            spark.range(7)
        )
    assert StoredTable(spark, tmp_path).read().count() == 1
