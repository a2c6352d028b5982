"""Incrementally maintained clusters must match a full recompute, regardless of how the log is batched or ordered."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from pixelkin.jobs import clusters
from pixelkin.jobs.clusters import IncrementalClusters
from pixelkin.operators import batching
from pixelkin.operators.duplicates import compare_clusters, with_cluster_names
from tests.brute_force import distance
from tests.support import (
    Stopped,
    assert_same_rows,
    flip_bits,
    make_df,
    random_hash,
    make_record,
    collect_rows,
    stop_before_commit,
)


def make_hash_chain(seed: int, length: int) -> list[str]:
    """Return a chain of hashes in which only consecutive hashes are within the clustering radius."""
    return [flip_bits(random_hash(seed), range(10 * i)) for i in range(length)]


def recompute_clusters(log: list[tuple]) -> list[tuple]:
    latest_hashes = {
        (path, profile): hash
        for _, path, _, profile, hash, *_ in sorted(log, key=lambda r: (r[5], r[0]))
    }
    path_counts = Counter(
        (profile, hash) for (_, profile), hash in latest_hashes.items()
    )
    rows = []
    for (profile, hash), count in path_counts.items():
        component = [hash]
        for member in component:
            component += [
                h
                for p, h in path_counts
                if p == profile and h not in component and distance(h, member) <= 15
            ]
        rows.append((profile, hash, min(component), count))
    return rows


def test_merges_splits_and_untouched_clusters(spark, tmp_path, monkeypatch):
    split_chain = make_hash_chain(1, 3)
    merged_chain = make_hash_chain(2, 3)
    unchanged_chain = make_hash_chain(3, 3)
    first_batch = [
        make_record(i, hash)
        for i, hash in enumerate(split_chain + merged_chain[::2] + unchanged_chain)
    ]
    second_batch = [
        make_record(20, merged_chain[1], 1, img_path=first_batch[1][1]),
        make_record(21, unchanged_chain[0]),
        make_record(22, "unsound"),
    ]
    job = IncrementalClusters(spark, str(tmp_path))
    old_df = job.update(make_df(spark, first_batch, "hash_records")).read()

    reclustered_hashes = []

    def spy_with_cluster_names(hashes, radius):
        reclustered_hashes.extend(row.hash for row in hashes.collect())
        return with_cluster_names(hashes, radius)

    monkeypatch.setattr(clusters, "with_cluster_names", spy_with_cluster_names)
    new_df = job.update(make_df(spark, second_batch, "hash_records")).read()
    assert sorted(reclustered_hashes) == sorted(split_chain[::2] + merged_chain)
    assert not set(unchanged_chain[1:]) & {
        row.hash for row in spark.read.parquet(job.table.parts[-1]).collect()
    }

    expected = [
        (hash, min(split_chain), hash, 1, False, True) for hash in split_chain[::2]
    ]
    expected += [
        (split_chain[1], min(split_chain), None, 0, False, True),
        (merged_chain[1], None, min(merged_chain), 1, True, False),
    ]
    expected += [
        (hash, hash, min(merged_chain), 1, True, False) for hash in merged_chain[::2]
    ]
    expected += [
        (
            hash,
            min(unchanged_chain),
            min(unchanged_chain),
            1 + (hash == unchanged_chain[0]),
            False,
            False,
        )
        for hash in unchanged_chain
    ]
    assert_same_rows(compare_clusters(old_df, new_df).drop("profile"), expected)

    job.update(make_df(spark, second_batch + first_batch, "hash_records"))
    assert (job.paths.version, job.table.version) == (2, 2)
    with pytest.raises(ValueError, match="was written with"):
        IncrementalClusters(spark, str(tmp_path), radius=16)


def test_handles_out_of_order_batches_replays_ties_and_crash_between_commits(
    spark, tmp_path
):
    rng = random.Random(0)
    hashes = make_hash_chain(1, 14) + make_hash_chain(2, 8) + make_hash_chain(3, 2)
    record_keys = [
        {"img_path": f"{i}.jpg", "profile": p}
        for i in range(22)
        for p in ("fast", "standard")
    ]
    log = [
        make_record(i, rng.choice(hashes), i // 25, **rng.choice(record_keys))
        for i in range(160)
    ]
    batches = [
        log[40:80],
        log[:40] + log[80:100] * 2,
        log[100:130],
        log[130:] + log[70:90],
    ]

    seen = []
    for batch_number, batch in enumerate(batches, 1):
        job = IncrementalClusters(spark, str(tmp_path))
        seen = seen + batch
        if batch_number == 3:
            rows_before_crash = collect_rows(job.read())
            with stop_before_commit("clusters", batch_number), pytest.raises(Stopped):
                job.update(make_df(spark, batch, "hash_records"))
            assert_same_rows(job.read(), rows_before_crash)
        else:
            assert_same_rows(
                job.update(make_df(spark, batch, "hash_records")).read(),
                recompute_clusters(seen),
            )


def test_repeated_catch_up_is_a_no_op(spark, tmp_path, monkeypatch):
    log_df = make_df(
        spark,
        [make_record(i, hash, i) for i, hash in enumerate(make_hash_chain(1, 3))],
        "hash_records",
    )
    job = IncrementalClusters(spark, str(tmp_path)).catch_up(log_df, batches=1)
    monkeypatch.setattr(job, "update", mock_update := Mock())
    assert job.catch_up(log_df).read().count() == 3 and not mock_update.called


def test_prefiltering_stored_rows_by_large_batch_keys_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batching, "MAX_UNFILTERED_KEYS", 0)
    test_merges_splits_and_untouched_clusters(spark, tmp_path, monkeypatch)
