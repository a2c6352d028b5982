"""Tests for sampling and for repartitioning path tables."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql.functions import length
from pyspark.sql import DataFrame

from pixelkin.operators.partitioning import (
    profile_partition_skew,
    rows_per_partition,
    spread_by_name,
    with_partition_no,
)
from pixelkin.operators.sampling import sample_exact
from pixelkin.plans import files
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def paths(spark):
    return spark.range(600).selectExpr("id || '.jpg' AS img_path")


def test_seeded_sample_is_independent_of_partitioning(paths):
    sampled_rows = sorted(collect_rows(sample_exact(paths, 200, seed=3)))
    assert [row[0] for row in sampled_rows] == list(range(1, 201)) and len(
        {row[1] for row in sampled_rows}
    ) == 200
    assert_same_rows(sample_exact(paths.repartition(3), 200, seed=3), sampled_rows)
    assert_same_rows(sample_exact(paths, 200, seed=3, rows_per_piece=50), sampled_rows)
    assert sorted(collect_rows(sample_exact(paths, 200, seed=4))) != sampled_rows


def test_sampling_is_uniform(paths):
    samples_df = reduce(
        DataFrame.union,
        (sample_exact(paths, 300, seed, population=600) for seed in range(20)),
    )
    sample_counts = Counter(row[1] for row in collect_rows(samples_df))
    # Each count is binomial with mean 10 and variance 5, so this sum has mean 600 and a standard deviation of about 35.
    assert (
        480 < sum((sample_counts[f"{i}.jpg"] - 10) ** 2 / 5 for i in range(600)) < 720
    )


def test_sample_size_of_zero_or_larger_than_population(paths):
    assert sample_exact(paths, 601).count() == 600
    assert sample_exact(paths, 0).count() == 0
    with pytest.raises(ValueError, match="population of 600"):
        sample_exact(paths, 601, strict=True)


def test_sampling_snapshot_prunes_content_column(spark, data_dir):
    names = [row["img_path"] for row in read_stored_rows(data_dir, "image_files")]
    population = {
        name
        for name in names
        if name.endswith(".jpg") and not name.rpartition("/")[2].startswith(".")
    }
    sample_df = files.sample_exact_n(spark, data_dir)
    _, sampled_paths, population_sizes = zip(*collect_rows(sample_df))
    assert len(set(sampled_paths) & population) == 100 and set(population_sizes) == {
        len(population)
    }
    assert "content" not in get_physical_plan(sample_df)


def test_repartition_preserves_rows_and_colocates_equal_paths(spark, data_dir):
    partitioned_rows = collect_rows(files.repartition_by_path(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in partitioned_rows],
        [tuple(row.values()) for row in read_stored_rows(data_dir, "hash_requests")],
    )
    assert len({row[1:] for row in partitioned_rows}) == len(
        {row[1] for row in partitioned_rows}
    )


@pytest.mark.parametrize("partitions", [8, 5])
@pytest.mark.parametrize(
    "names", [[], [None, None, "a", "a", "A"], [f"{i % 300}" for i in range(1000)]]
)
def test_skew_profile_matches_actual_partitioning(spark, names, partitions):
    requests_df = make_df(spark, enumerate(names), "hash_requests")
    partitioned_rows = collect_rows(
        with_partition_no(spread_by_name(requests_df, partitions))
    )
    expected = []
    for partition_id in range(partitions):
        partition_names = [
            name
            for _, name, row_partition_id in partitioned_rows
            if row_partition_id == partition_id
        ]
        expected.append(
            (
                partition_id,
                partitions,
                len(partition_names),
                len(set(partition_names) - {None}),
                len(names),
                len(set(names) - {None}),
            )
        )
    assert_same_rows(profile_partition_skew(requests_df, partitions), expected)


def test_skew_profile_reflects_changed_partitioner(spark, monkeypatch):
    monkeypatch.setattr(
        "pixelkin.operators.partitioning.spread_by_name",
        lambda names, partitions, column: names.repartitionById(
            partitions, length(column)
        ),
    )
    profile_df = profile_partition_skew(
        make_df(spark, enumerate(["a", "b", "b", "ccc"]), "hash_requests"), 8
    )
    assert_same_rows(
        profile_df.filter("row_count > 0"), [(1, 8, 3, 2, 4, 3), (3, 8, 1, 1, 4, 3)]
    )


def test_rows_per_partition_includes_empty_partitions(spark):
    df = spark.range(40, numPartitions=4).filter("id < 13")
    assert_same_rows(rows_per_partition(df), [(0, 10), (1, 3), (2, 0), (3, 0)])
