"""Tests for large flat folders: parallel listing, inventories, range partitioning and bin packing. All files are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from pathlib import Path
from statistics import median
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, length, spark_partition_id

from pixelkin.functions.hashing import STANDARD
from pixelkin.jobs import flat_folders
from pixelkin.jobs.flat_folders import FlatFolder, hash_flat_folder
from pixelkin.operators.hashing import describe_named_files
from pixelkin.operators.partitioning import with_byte_ranges
from pixelkin.sources.folders import (
    ListingEntry,
    LocalLister,
    list_files,
    read_files,
    read_folder,
    with_file_sizes,
)
from pixelkin.sources.inventories import filter_by_glob, read_inventory
from pixelkin.sources.packing import BYTES_PER_TASK, repartition_by_size
from tests import brute_force as slow
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    random_image,
    get_physical_plan,
    encode_png,
    collect_rows,
    stop_before_commit,
    write_folder,
)

NAMES = [f"{1000 + 3 * i}_{i}.jpg" for i in range(24)] + [
    "Z.jpg",
    "z.jpg",
    "～.jpg",
    "\U0001f600.jpg",
]
IMAGES = {name: random_image(5 + i, 9) for i, name in enumerate(NAMES)} | {
    "1050_large.jpg": random_image(70, 70)
}
FILES = {name: encode_png(image) for name, image in IMAGES.items()} | {
    "0_empty.jpg": b"",
    "_text.jpg": b"<html>",
}
EXCLUDED_FILES = {".hidden.jpg": b"x", "1030.JPG": b"x", "below/1030_deep.jpg": b"x"}
INVENTORY_SCHEMA = "file_name string, size_bytes bigint"


@pytest.fixture
def folder(tmp_path) -> str:
    return write_folder(tmp_path / "flat", FILES | EXCLUDED_FILES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def expected(prefix: str = "", num_ranges: int = 8) -> list[tuple]:
    sizes = {
        name: len(content) for name, content in FILES.items() if name.startswith(prefix)
    }
    results = {
        name: ("ok", slow.fast_file_hash(image)) for name, image in IMAGES.items()
    }
    return [
        (*row, *results.get(row[0], ("unreadable", None)))
        for row in slow.split_byte_ranges(sizes, num_ranges)
    ]


@pytest.mark.parametrize("parent", ["", "a/b/c/d/"])
def test_large_folder_is_listed_in_parallel_at_any_depth(spark, tmp_path, parent):
    files = {f"{parent}{i}.jpg": bytes(i % 5) for i in range(2_000)}
    files |= {f"{parent}inner/{i}.jpg": b"x" for i in range(60)}
    listing_df = list_files(
        spark,
        write_folder(tmp_path, files | {f"{parent}note.txt": b""}),
        "*.jpg",
        names_per_task=50,
    )
    assert_same_rows(
        listing_df, [(name, len(content)) for name, content in files.items()]
    )
    # Each task writes its own part file of the listing, so the input file name identifies the task.
    rows_per_task = Counter(collect_rows(listing_df.select(input_file_name())))
    assert max(rows_per_task.values()) < 1.6 * len(files) / min(
        spark.sparkContext.defaultParallelism, 16
    )


def test_listing_only_stats_files_matching_glob(folder):
    scanned_entries, real_scandir = [], os.scandir

    def spy_scandir(path: str):
        entries = [mock.Mock(wraps=entry) for entry in real_scandir(path)]
        for spy, entry in zip(entries, real_scandir(path)):
            spy.name = entry.name
        scanned_entries.extend(entries)
        return mock.MagicMock(
            __enter__=lambda _: iter(entries), __exit__=lambda *_: False
        )

    with mock.patch("os.scandir", spy_scandir):
        listed_entries = list(
            LocalLister(folder, "103*.jpg", subfolders=False).entries(
                [ListingEntry("")], descend=True
            )
        )
    expected_names = {name for name in FILES if name.startswith("103")}
    assert (
        {entry.img_path for entry in listed_entries}
        == {entry.name for entry in scanned_entries if entry.stat.called}
        == expected_names
    )


def test_partition_bytes_do_not_exceed_twice_the_median(spark, tmp_path):
    files = {f"{i}": bytes(1_000) for i in range(1_500)} | {
        f"huge{n}": bytes(330_000) for n in range(4)
    }
    folder = write_folder(tmp_path, files)
    files_df = read_files(list_files(spark, folder), folder, partitions=12)
    partition_bytes = [
        size
        for _, size in files_df.groupBy(spark_partition_id())
        .agg(F.sum(length("content")))
        .collect()
    ]
    assert sum(partition_bytes) == sum(map(len, files.values())) and max(
        partition_bytes
    ) <= 2 * median(partition_bytes)
    assert_same_rows(read_folder(spark, folder), files.items())


def test_path_table_without_sizes_is_partitioned_by_file_size(spark, tmp_path):
    num_tasks = spark.sparkContext.defaultParallelism
    files = {f"{i}": bytes(1_000) for i in range(200 * num_tasks)} | {
        "huge": bytes(330_000)
    }
    names_df = make_df(
        spark,
        [(name,) for name in (*files, "huge", "absent", None)],
        "img_names string",
    )

    def describe(files_df):
        assert files_df.columns == ["img_path", "content"]
        return files_df.selectExpr(
            "img_path",
            "'ok' AS status",
            "length(content) AS size",
            "spark_partition_id() AS task",
        )

    described_df = describe_named_files(
        names_df, write_folder(tmp_path, files), describe
    )
    partition_bytes = [
        size
        for _, size in described_df.filter("status = 'ok'")
        .distinct()
        .groupBy("task")
        .sum("size")
        .collect()
    ]
    assert sum(partition_bytes) == sum(map(len, files.values())) and max(
        partition_bytes
    ) <= 2 * median(partition_bytes)
    assert_same_rows(
        described_df.filter("status = 'missing'").select("img_names"),
        [("absent",), (None,)],
    )


def test_file_size_is_null_unless_path_is_a_file_inside_folder(spark, tmp_path):
    write_folder(
        tmp_path, {"outside": b"12", "inner/empty": b"", "inner/a b/é": b"123"}
    )
    invalid_paths = [
        None,
        "",
        "a b",
        "absent",
        "empty/below",
        "../outside",
        "nul\0",
        "long" * 2_000,
    ]
    expected_rows = [
        ("empty", 0),
        ("a b/é", 3),
        *((name, None) for name in invalid_paths),
    ]
    paths_df = make_df(spark, [row[:1] for row in expected_rows], "img_path string")
    assert_same_rows(with_file_sizes(paths_df, str(tmp_path / "inner")), expected_rows)


def test_repartition_by_size_balances_small_files_without_window(spark):
    sizes_df = spark.range(20_000).selectExpr(
        "string(id) AS img_path", "id * id % 9973 AS size_bytes"
    )
    repartitioned_df = repartition_by_size(sizes_df, tasks=10)
    assert "Window" not in get_physical_plan(repartitioned_df)
    partition_bytes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id())
        .sum("size_bytes")
        .collect()
    ]
    assert len(partition_bytes) == 10 and max(partition_bytes) < 1.1 * min(
        partition_bytes
    )


@pytest.mark.parametrize(
    "sizes", [[], [0] * 400, [None, -1, 5, 5], [2**32] * 3 + [2**20] * 9_000]
)
def test_repartition_by_size_preserves_rows_and_limits_partition_size(spark, sizes):
    rows = [(f"{i // 2}", size) for i, size in enumerate(sizes)]
    repartitioned_df = repartition_by_size(
        make_df(spark, rows, "img_path string, size_bytes bigint")
    )
    actual_rows = collect_rows(repartitioned_df.select("*", spark_partition_id()))
    assert_same_rows([row[:2] for row in actual_rows], rows)
    assert (
        max(
            Counter(
                partition_id for _, size, partition_id in actual_rows if size == 2**20
            ).values(),
            default=0,
        )
        <= BYTES_PER_TASK >> 20
    )
    assert len({partition_id for *_, partition_id in actual_rows}) >= min(
        len(sizes), spark.sparkContext.defaultParallelism, 2
    )


@pytest.mark.parametrize("rows_per_piece", [50, 10**6])
def test_ranges_follow_byte_order_and_do_not_overflow(spark, rows_per_piece):
    rng = random.Random(0)
    sizes = {
        f"{rng.choice('aZ～😀')}{i}": rng.choice([0, 1, 10**15]) for i in range(900)
    }
    ranges_df = with_byte_ranges(
        make_df(spark, sizes.items(), INVENTORY_SCHEMA), 1_000, rows_per_piece
    )
    assert_same_rows(ranges_df, slow.split_byte_ranges(sizes, 1_000))


def test_ranges_run_independently_and_resume_after_interruption(spark, folder, output):
    job = FlatFolder(spark, folder, output)
    expected_rows = expected()
    assert_same_rows(job.run([1]), [row for row in expected_rows if row[2] == 1])
    with stop_before_commit("hashes", 2), pytest.raises(Stopped):
        job.run([0, 7])
    resumed_job = FlatFolder(spark, folder, output)
    assert resumed_job.pending == [0, *range(2, 8)]
    resumed_job.run([7, 1])
    assert_same_rows(resumed_job.run(), expected_rows)
    assert_same_rows(resumed_job.run(), expected_rows)
    assert resumed_job.pending == [] and resumed_job.hashes.version == 3

    rows_by_range = [
        [row for row in expected_rows if row[2] == range_number]
        for range_number in range(8)
    ]
    summary = [
        (rows[0][0], rows[-1][0]) if rows else (None, None) for rows in rows_by_range
    ]
    summary = [
        (n, *summary[n], len(rows), sum(row[1] for row in rows))
        for n, rows in enumerate(rows_by_range)
    ]
    assert_same_rows(resumed_job.ranges.read(), summary)
    assert [] in rows_by_range
    with pytest.raises(ValueError, match="numbered from 0 to 7"):
        resumed_job.run([8])
    with pytest.raises(ValueError, match="was written with"):
        FlatFolder(spark, folder, output, hasher=STANDARD).run()


def test_inventory_skips_listing_and_reads_only_requested_ranges(
    spark, folder, output, monkeypatch
):
    inventory_table = FlatFolder(spark, folder, output).take_stock().inventory
    assert inventory_table.read().count() == len(FILES) + 2
    assert "StringStartsWith(file_name,103)" in get_physical_plan(
        filter_by_glob(inventory_table.read(), "103*.jpg")
    )

    monkeypatch.setattr(flat_folders, "list_files", None)
    monkeypatch.setattr(
        flat_folders, "read_files", read_files_spy := mock.Mock(wraps=read_files)
    )
    expected_rows = [row for row in expected("103", 2) if row[2] == 1]
    assert_same_rows(
        hash_flat_folder(spark, folder, output, "103*.jpg", 2, range_numbers=[1]),
        expected_rows,
    )
    assert_same_rows(
        read_files_spy.call_args.args[0].select("img_path"),
        [row[:1] for row in expected_rows],
    )

    stale_inventory_df = inventory_table.read().union(
        make_df(spark, [("~gone.jpg", 0)], INVENTORY_SCHEMA)
    )
    for range_numbers in (range(4), range(4, 8)):
        result_df = hash_flat_folder(
            spark,
            folder,
            output,
            inventory=stale_inventory_df,
            range_numbers=range_numbers,
        )
    assert_same_rows(result_df, [*expected(), ("~gone.jpg", 0, 7, "missing", None)])


def test_reads_external_inventory(spark, folder, tmp_path):
    csv_rows = [
        ("Key", "Size"),
        (f"{folder[1:]}/a.jpg", 1),
        (f"file://{folder}/b, c.jpg", 2),
    ]
    csv_rows += [("./d.jpg", 3), ("d.jpg", 4), ("e.jpg", "unknown")]
    csv_rows += [
        ("", 5),
        (f"{folder}/", 0),
        ("other/f.jpg", 6),
        (f"{folder}/below/g.jpg", 7),
    ]
    Path(tmp_path, "inventory.csv").write_text(
        "".join(f"{json.dumps(name)},{size}\n" for name, size in csv_rows)
    )
    inventory_df = read_inventory(spark, str(tmp_path / "inventory.csv"), folder)
    assert_same_rows(
        inventory_df, [("a.jpg", 1), ("b, c.jpg", 2), ("d.jpg", 4), ("e.jpg", 0)]
    )
    with pytest.raises(ValueError, match="needs one of the columns"):
        read_inventory(spark, spark.range(1), folder)
