"""Tests that lookups avoid shuffling the full index and that small lookups avoid a full scan."""

from __future__ import annotations

from pixelkin.jobs.index import HashIndex
from pixelkin.operators.masks import choose_masks
from pixelkin.operators.similarity import MaskJoin
from tests.support import assert_same_rows, flip_bits, make_df, random_hash


def test_bitmap_filter_keeps_all_matches_and_prunes_most_rows(spark):
    index_rows = [(row_id, random_hash(row_id)) for row_id in range(2_000)]
    query_rows = [
        (row_id, flip_bits(hash, range(row_id, row_id + row_id % 16)))
        for row_id, hash in index_rows[:100]
    ]
    join = MaskJoin(
        choose_masks(15, len(index_rows), len(query_rows)), 15, max_broadcast=20
    )
    index_postings, query_postings = (
        join.post(make_df(spark, rows, "id bigint, hash string"), len(rows))
        for rows in (index_rows, query_rows)
    )
    assert (
        join._thinned(index_postings, query_postings).count() < index_postings.count / 5
    )
    pairs_df = join.pairs(query_postings, index_postings).select(
        "id_a", "id_b", "distance"
    )
    assert_same_rows(
        pairs_df, [(row_id, row_id, row_id % 16) for row_id, _ in query_rows]
    )


def count_files_read(df) -> int:
    """Execute the DataFrame and return the number of files its scan read."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def test_small_lookup_prunes_index_partitions(spark, tmp_path):
    index_rows = [("fast", random_hash(seed)) for seed in range(2_000)]
    schema = "profile string, hash string"
    index = HashIndex(
        spark,
        str(tmp_path),
        expected_hashes=2_000,
        expected_batch=2,
        postings_per_shard=100,
    )
    index.add(make_df(spark, index_rows, schema))
    near_hash = flip_bits(index_rows[7][1], range(0, 255, 17))
    query_df = make_df(spark, [index_rows[3], ("fast", near_hash)], schema)
    assert (
        0
        < count_files_read(index.postings_for(query_df))
        <= count_files_read(index.table.read()) / 10
    )

    # Corrupt the files in all other shards to verify that the lookup itself never reads them.
    required_partitions = {
        f"shard={row.shard}"
        for row in index.postings_for(query_df).select("shard").distinct().collect()
    }
    for file in tmp_path.glob("*/shard=*/*.parquet"):
        if file.parent.name not in required_partitions:
            file.write_bytes(b"spoilt")
    expected = [
        (*index_rows[3], index_rows[3][1], 0, "known"),
        ("fast", near_hash, index_rows[7][1], 15, "near"),
    ]
    assert_same_rows(index.look_up(query_df), expected)
    assert index.add(query_df) == 1
