"""Tests that streaming jobs converge to the batch result regardless of input order or where they fail and restart."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pixelkin.operators.records import get_unique_valid_records, get_valid_entries
from pixelkin.runtime import materialize
from pixelkin.sources.stored import StoredTable
from pixelkin.sources.tables import SCHEMAS
from pixelkin.streaming.files import FileChangeTracker, NewFileHasher
from pixelkin.streaming.images import ProbeMatcher
from pixelkin.streaming.records import (
    HourlyVolume,
    RecentDuplicateDetector,
    OccurrenceTracker,
    WatchlistAlerts,
)
from pixelkin.streaming.runner import add_once, read_input_stream, start_stream
from tests import brute_force as slow
from tests.support import (
    START_TIME,
    make_arrow_table,
    assert_same_rows,
    hours_after_start,
    make_edge_case_log,
    make_df,
    image_value,
    random_image,
    encode_png,
    stop_before_commit,
    write_folder,
)

LOG, WATCHLIST = make_edge_case_log()


@pytest.fixture(scope="module")
def records(spark) -> list:
    valid_df = get_unique_valid_records(
        make_df(spark, LOG, "hash_records"), "hashed_at", "received_at"
    )
    return valid_df.orderBy("hashed_at", "record_id").collect()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def replay(spark, tmp_path):
    """Replay rows as three micro-batches, failing before the ``stop_at`` table commits the second, then restarting."""

    def run(rows: list[tuple], table_name: str, start_query, stop_at: str) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id in (0, 1):
            pq.write_table(
                make_arrow_table(rows[batch_id::3], SCHEMAS[table_name]),
                input_dir / f"{batch_id}.parquet",
            )
        with stop_before_commit(stop_at, 2), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_query(
                read_input_stream(
                    spark, str(input_dir), table_name, max_files_per_batch=1
                )
            ).awaitTermination()
        pq.write_table(
            make_arrow_table(rows[2::3], SCHEMAS[table_name]), input_dir / "2.parquet"
        )
        os.utime(input_dir / "2.parquet", (0, 0))
        start_query(
            read_input_stream(spark, str(input_dir), table_name)
        ).awaitTermination()

    return run


def test_occurrence_tracker(spark, records, output, replay):
    replay(
        LOG,
        "hash_records",
        lambda log: OccurrenceTracker(spark, output).start(log),
        "register",
    )
    records_by_hash = defaultdict(list)
    for row in records:
        records_by_hash[row.profile, row.hash].append(row)
    expected = [
        (*key, rows[0].record_id, rows[0].hashed_at, rows[-1].hashed_at, len(rows))
        for key, rows in records_by_hash.items()
    ]
    assert_same_rows(OccurrenceTracker(spark, output).read(), expected)


def test_watchlist_alerts(spark, records, output, replay):
    watchlist_df = make_df(spark, WATCHLIST, "watched_hashes")
    replay(
        LOG,
        "hash_records",
        lambda log: WatchlistAlerts(spark, output).start(log, watchlist_df),
        "alerts",
    )
    expected = []
    for entry in get_valid_entries(watchlist_df).collect():
        sessions = []
        for row in records:
            if (
                row.profile == entry.profile
                and (distance := slow.distance(row.hash, entry.hash)) <= 31
            ):
                if not sessions or row.hashed_at - sessions[-1][-1][0] > timedelta(
                    hours=6
                ):
                    sessions.append([])
                sessions[-1].append((row.hashed_at, distance))
        expected += [
            (
                entry.entry_id,
                s[0][0],
                s[-1][0],
                len(s),
                min(distance for _, distance in s),
            )
            for s in sessions
        ]
    assert_same_rows(WatchlistAlerts(spark, output).read(), expected)


@pytest.mark.parametrize("stop_at", ["hours", "counted-hashes"])
def test_hourly_volume(spark, records, output, replay, stop_at):
    replay(
        LOG, "hash_records", lambda log: HourlyVolume(spark, output).start(log), stop_at
    )
    late_ids = {
        row.record_id
        for row in records
        if row.received_at - row.hashed_at > timedelta(hours=24)
    }
    records_by_hour, expected = defaultdict(list), []
    for row in records:
        records_by_hour[
            row.hashed_at.replace(minute=0, second=0, microsecond=0), row.profile
        ].append(row)
    for key, rows in records_by_hour.items():
        on_time_hashes = [row.hash for row in rows if row.record_id not in late_ids]
        expected.append(
            (
                *key,
                len(on_time_hashes),
                len(set(on_time_hashes)),
                len(rows) - len(on_time_hashes),
            )
        )
    job = HourlyVolume(spark, output)
    assert_same_rows(job.read(), expected)
    assert_same_rows(job.late.read().select("record_id"), zip(late_ids))


@pytest.mark.parametrize("stop_at", ["copies", "history"])
def test_recent_duplicate_detector(spark, records, output, replay, stop_at):
    replay(
        LOG,
        "hash_records",
        lambda log: RecentDuplicateDetector(spark, output).start(log),
        stop_at,
    )
    expected = []
    for index, row in enumerate(records):
        candidates = [
            (row.record_id, other.record_id, slow.distance(row.hash, other.hash))
            for other in reversed(records[:index])
            if other.profile == row.profile
            and row.hashed_at - other.hashed_at <= timedelta(hours=24)
        ]
        expected += [
            best
            for best in sorted(candidates, key=lambda candidate: candidate[2])[:1]
            if best[2] <= 15
        ]
    assert_same_rows(RecentDuplicateDetector(spark, output).read(), expected)


def test_file_change_tracker(spark, output, replay):
    image = random_image(9, 9)
    changes = [
        (1, "a", "put", hours_after_start(5), START_TIME, encode_png(image)),
        (2, "a", "delete", hours_after_start(4), START_TIME, None),
        (4, "b", "delete", hours_after_start(5), START_TIME, encode_png(image)),
        (3, "b", "put", hours_after_start(5), START_TIME, encode_png(image)),
        (5, "c", "put", hours_after_start(5), START_TIME, None),
        (6, "c", "move", hours_after_start(9), START_TIME, encode_png(image)),
        (7, "d", "Put", hours_after_start(9), START_TIME, encode_png(image)),
    ]
    replay(
        changes * 2,
        "file_changes",
        lambda stream: FileChangeTracker(spark, output).start(stream),
        "files",
    )
    expected = [
        ("a", 2, 1, hours_after_start(5), "ok", slow.standard_hash(image)),
        ("b", 2, 4, hours_after_start(5), "deleted", None),
        ("c", 1, 5, hours_after_start(5), "unreadable", None),
    ]
    assert_same_rows(FileChangeTracker(spark, output).read(), expected)


def test_probe_matcher(spark, output, replay):
    original = random_image(64, 64)
    edited = random_image(64, 64)
    edited[:2, :2] = 255
    probes_df = make_df(
        spark,
        [(8, image_value(original)), (3, image_value(original)), (1, None)],
        "probe_images",
    )
    image_values = [
        image_value(original),
        image_value(edited),
        image_value(random_image(50, 50)),
        None,
    ]
    rows = [
        (image_id, None, START_TIME, image)
        for image_id, image in enumerate(image_values)
    ]
    replay(
        rows,
        "pixel_images",
        lambda images: ProbeMatcher(spark, output).start(images, probes_df),
        "screened",
    )
    hamming_distance = slow.distance(
        slow.standard_hash(original), slow.standard_hash(edited)
    )
    expected = [
        (0, "match", 3, 0),
        (1, "match", 3, hamming_distance),
        (2, "clear", None, None),
        (3, "invalid", None, None),
    ]
    assert hamming_distance > 0
    assert_same_rows(ProbeMatcher(spark, output).read(), expected)


def test_hashes_new_files_in_watched_folder(spark, output, tmp_path):
    image = random_image(9, 9)
    watched_dir = tmp_path / "watched"

    def write_and_hash_files(files: dict[str, bytes]) -> None:
        folder = write_folder(watched_dir, files)
        for name in files:
            os.utime(Path(folder, name), (0, 0))
        NewFileHasher(spark, output).start(folder).awaitTermination()

    write_and_hash_files(
        {
            "a.jpg": encode_png(image),
            "a.png": encode_png(image),
            ".hidden.jpg": encode_png(image),
        }
    )
    with stop_before_commit("hashes", 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        write_and_hash_files({"deep/er/still/_b %20.jpg": encode_png(image)})
    write_and_hash_files({"empty.jpg": b""})

    expected_hash = slow.fast_file_hash(image)
    expected = [
        ("a.jpg", "ok", expected_hash),
        ("deep/er/still/_b %20.jpg", "ok", expected_hash),
        ("empty.jpg", "unreadable", None),
    ]
    assert_same_rows(NewFileHasher(spark, output).read(), expected)


def test_missing_file_is_hashed_when_restored_and_idle_scans_skip_table_read(
    spark, output, tmp_path
):
    folder = write_folder(tmp_path / "watched", {"a.jpg": b""})
    job = NewFileHasher(spark, output)
    with mock.patch(
        "pixelkin.streaming.files.list_files",
        return_value=make_df(spark, [("b.jpg",)], "img_path string"),
    ):
        job.sweep(folder)
    assert job.read().count() == 0
    job.sweep(
        write_folder(tmp_path / "watched", {"b.jpg": encode_png(random_image(9, 9))})
    )
    with mock.patch.object(StoredTable, "read", side_effect=AssertionError):
        job.sweep(folder)
    assert_same_rows(
        job.read().drop("hash"), [("a.jpg", "unreadable"), ("b.jpg", "ok")]
    )


def test_hashes_files_from_notifications_without_listing_folder(
    spark, output, tmp_path
):
    folder = write_folder(tmp_path / "watched", {"a.jpg": b"", "other.jpg": b""})
    job = NewFileHasher(spark, output)
    write_folder(tmp_path / "watched", {"note.txt": b""})
    notifications_df = make_df(
        spark, zip(["a.jpg", "a.jpg", "gone.jpg", "note.txt"]), "img_path string"
    )
    notifications_df.write.parquet(str(tmp_path / "notices"))
    notification_stream = spark.readStream.schema("img_path string").parquet(
        str(tmp_path / "notices")
    )
    with mock.patch("pixelkin.streaming.files.list_files", None):
        for _ in ("with notices", "idle"):
            job.follow(notification_stream, folder, pattern="*.jpg").awaitTermination()
    assert_same_rows(job.read(), [("a.jpg", "unreadable", None)])
    assert job.table.version == 1


def test_scratch_files_do_not_accumulate_across_batches(spark, output, tmp_path):
    input_dir = write_folder(tmp_path / "inbox", {f"{n}.txt": b"x" for n in range(20)})
    scratch_files = []
    remaining_counts = []

    def materialize_batch(batch_df, _):
        scratch_files.extend(
            Path(urlparse(file).path)
            for file in materialize(batch_df, "batch").inputFiles()
        )
        remaining_counts.append(sum(map(Path.exists, scratch_files)))

    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).text(input_dir)
    start_stream(stream_df, output, materialize_batch, None).awaitTermination()
    assert remaining_counts == [1] * 20


def test_running_query_picks_up_new_files(spark, output, tmp_path):
    query = NewFileHasher(spark, output).start(
        write_folder(tmp_path / "watched", {}), interval="1 second"
    )
    table = NewFileHasher(spark, output).table
    deadline = time.monotonic() + 120
    try:
        for count in (1, 2):
            write_folder(tmp_path / "watched", {f"{count}.jpg": b""})
            while not (table.exists() and table.read().count() == count):
                assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()


def test_rejects_table_ahead_of_checkpoint(spark, output):
    table = StoredTable(spark, output)
    add_once(table, spark.range(1), 5)
    with pytest.raises(ValueError, match="holds batch 5"):
        add_once(table, spark.range(1), 0)
