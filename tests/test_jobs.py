"""Tests for jobs that maintain persisted tables: their output and failure recovery."""

from __future__ import annotations

import pytest

from pixelkin.functions.hashing import FAST, Hasher
from pixelkin.jobs import quality
from pixelkin.jobs.backfill import Backfill
from pixelkin.jobs.catalogs import FolderMirror, HashCatalog
from pixelkin.jobs.index import HashIndex
from pixelkin.operators.batching import between
from pixelkin.plans import files, load_reference_sql
from pixelkin.sources.stored import StoredTable
from pixelkin.sources.tables import read_table
from tests import brute_force as slow
from tests.support import (
    Stopped,
    assert_same_rows,
    hours_after_start,
    make_edge_case_log,
    flip_bits,
    make_df,
    make_image_df,
    image_value,
    random_image,
    get_physical_plan,
    encode_png,
    random_hash,
    make_record,
    collect_rows,
    run_sql,
    stop_before_commit,
    write_tables,
)

HASH = random_hash(0)


def test_image_validation(spark, tmp_path):
    images_df = make_image_df(
        spark,
        [random_image(2, 3), None, {**image_value(random_image(2, 3)), "width": 4}],
    )
    assert quality.validate_images(images_df, str(tmp_path)).counts == {
        "ok": 1,
        "bad_data": 1,
        "no_image": 1,
    }
    quarantined_df = quality.quarantine(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantined_df.select("image_id", "image.width", "status"),
        [(1, None, "no_image"), (2, 4, "bad_data")],
    )
    with pytest.raises(TypeError, match="not an image struct"):
        quality.validate_images(spark.range(1), str(tmp_path))


def test_log_cleaning(spark, tmp_path):
    log_df = make_df(
        spark,
        [make_record(1, f" {HASH.upper()}")] * 2 + [make_record(2, " oops")],
        "hash_records",
    )
    assert quality.clean_hash_log(log_df, str(tmp_path)).counts == {
        "bad_hash": 1,
        "ok": 1,
    }
    assert collect_rows(
        StoredTable(spark, tmp_path / "records").read().select("record_id", "hash")
    ) == [(1, HASH)]
    quarantined_df = quality.quarantine(spark, str(tmp_path)).read()
    assert collect_rows(quarantined_df.select("hash_value", "status")) == [
        (" oops", "bad_hash")
    ]


def test_invalid_watchlist_entries_are_quarantined(spark, tmp_path):
    watchlist_df = make_df(
        spark,
        [(1, "fast", HASH), (2, None, HASH), (3, "fast", None), (4, "fast", "ab")],
        "watched_hashes",
    )
    matches_df = quality.screen_hash_log(
        make_df(spark, [make_record(9, HASH)], "hash_records"),
        watchlist_df,
        str(tmp_path),
    )
    assert collect_rows(matches_df) == [(1, 9, "archive/9.jpg", 0)]
    quarantined_df = (
        quality.quarantine(spark, str(tmp_path)).read().select("entry_id", "status")
    )
    assert_same_rows(
        quarantined_df, [(2, "bad_profile"), (3, "no_hash"), (4, "bad_hash")]
    )


def test_catalog_recovers_from_failure_and_replay_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, hash_records=make_edge_case_log()[0])
    output_dir = str(tmp_path / "out")
    log_df = read_table(spark, data_dir, "hash_records")
    with stop_before_commit("catalog", 2), pytest.raises(Stopped):
        HashCatalog(spark, output_dir).catch_up(log_df)

    catalog = HashCatalog(spark, output_dir)
    first_batch_df = between(
        log_df, "received_at", None, catalog.table.progress["received_through"]
    )
    assert 0 < first_batch_df.count() < log_df.count()
    assert "LessThanOrEqual(received_at" in get_physical_plan(first_batch_df)
    assert_same_rows(
        catalog.read(),
        HashCatalog(spark, str(tmp_path / "first")).catch_up(first_batch_df, 1).read(),
    )

    catalog.catch_up(log_df, batches=2).upsert(first_batch_df)
    assert_same_rows(
        catalog.read(), run_sql(load_reference_sql("upsert_hash_catalog"), data_dir)
    )
    assert catalog.quarantine.read().count() == 12


def test_catalog_applies_late_arriving_rows_and_skips_processed_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, hash_records=make_edge_case_log()[0])
    log_df = read_table(spark, data_dir, "hash_records")
    catalog = HashCatalog(spark, str(tmp_path / "out"))
    catalog.catch_up(
        log_df.filter("day(received_at) >= 18 AND record_id % 5 > 0"), 1
    ).catch_up(log_df, 1).catch_up(log_df, 1)
    assert_same_rows(
        catalog.read(), run_sql(load_reference_sql("upsert_hash_catalog"), data_dir)
    )
    assert len(catalog.table.parts) == 2


def test_folder_mirror_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path
):
    old_image = random_image(9, 9)
    new_image = random_image(8, 8)
    snapshot = [
        (name, None, hours_after_start(10), encode_png(old_image))
        for name in ("kept", "tied", "stale", "gone", "broken", "odd")
    ]
    changes = [
        (
            -1,
            "tied",
            "put",
            hours_after_start(10),
            hours_after_start(11),
            encode_png(new_image),
        ),
        (2, "stale", "delete", hours_after_start(9), hours_after_start(12), None),
        (
            3,
            "gone",
            "delete",
            hours_after_start(20),
            hours_after_start(13),
            encode_png(new_image),
        ),
        (4, "broken", "put", hours_after_start(20), hours_after_start(14), None),
        (
            5,
            "odd",
            "PUT",
            hours_after_start(20),
            hours_after_start(15),
            encode_png(new_image),
        ),
        (
            7,
            "Kept",
            "put",
            hours_after_start(20),
            hours_after_start(16),
            encode_png(new_image),
        ),
        (6, "Kept", "delete", hours_after_start(20), hours_after_start(30), None),
        (
            8,
            "gone",
            "put",
            hours_after_start(19),
            hours_after_start(31),
            encode_png(new_image),
        ),
        (9, "never", "delete", hours_after_start(1), hours_after_start(32), None),
    ]
    expected = [
        (name, None, hours_after_start(10), "ok", slow.standard_hash(old_image))
        for name in ("kept", "stale", "odd")
    ]
    expected += [
        ("tied", -1, hours_after_start(10), "ok", slow.standard_hash(new_image)),
        ("Kept", 7, hours_after_start(20), "ok", slow.standard_hash(new_image)),
    ]
    expected += [("broken", 4, hours_after_start(20), "unreadable", None)]
    data_dir = write_tables(
        tmp_path, image_files=snapshot, file_changes=changes + changes[:3]
    )
    assert_same_rows(files.merge_file_changes(spark, data_dir), expected)

    resumed_mirror = FolderMirror(spark, str(tmp_path / "late")).load(
        read_table(spark, data_dir, "image_files")
    )
    for available_changes in (changes[5:], changes):
        resumed_mirror.catch_up(
            make_df(spark, available_changes, "file_changes"), batches=1
        )
    assert_same_rows(resumed_mirror.read(), expected)

    mirror = FolderMirror(spark, str(tmp_path / "out"))
    mirror.merge(make_df(spark, changes[5:], "file_changes"))
    mirror.load(read_table(spark, data_dir, "image_files")).merge(
        make_df(spark, changes[:6], "file_changes")
    )
    with stop_before_commit("files", 4), pytest.raises(Stopped):
        mirror.merge(
            make_df(
                spark,
                [
                    (
                        10,
                        "kept",
                        "delete",
                        hours_after_start(50),
                        hours_after_start(50),
                        None,
                    )
                ],
                "file_changes",
            )
        )
    assert_same_rows(mirror.read(), expected)
    assert len(mirror.load(read_table(spark, data_dir, "image_files")).table.parts) == 3


def test_backfill_resumes_from_last_commit(spark, tmp_path):
    images = [
        None if image_id % 7 == 0 else random_image(6, 6, seed=image_id)
        for image_id in range(40)
    ]
    images_df = make_image_df(spark, images)
    output_dir = str(tmp_path / "hashes")
    with stop_before_commit("hashes", 3), pytest.raises(Stopped):
        Backfill(images_df, output_dir, commits=4).run()
    assert (
        len(list(tmp_path.glob("hashes/v*"))) == 3
        and StoredTable(spark, output_dir).read().count() == 20
    )

    for incompatible_hasher in (FAST, Hasher(hash_size=8), Hasher(max_side=64)):
        with pytest.raises(ValueError, match="was written with"):
            Backfill(images_df, output_dir, incompatible_hasher)

    # Replace the already committed images so that reprocessing any of them would change its hash.
    resumed_job = Backfill(
        make_image_df(spark, [random_image(5, 5)] * 20 + images[20:]),
        output_dir,
        commits=9,
    )
    assert (resumed_job.run(), resumed_job.run()) == (2, 0)
    expected = [
        ("invalid", None) if image is None else ("ok", slow.standard_hash(image))
        for image in images
    ]
    assert_same_rows(
        resumed_job.table.read(),
        [(image_id, *row) for image_id, row in enumerate(expected)],
    )


def test_index_appends_without_rebuilding(spark, tmp_path):
    near_hash = flip_bits(HASH, range(0, 240, 16))
    far_hash = flip_bits(HASH, range(0, 256, 16))
    batch_df = make_df(
        spark,
        [("fast", HASH), ("fast", near_hash), ("fast", far_hash), ("standard", HASH)],
        "profile string, hash string",
    )
    index = HashIndex(spark, str(tmp_path))
    assert index.add(batch_df.filter(f"profile = 'fast' AND hash = '{HASH}'")) == 1
    initial_parts = index.table.parts
    lookup_df = index.look_up(batch_df)

    reopened_index = HashIndex(
        spark, str(tmp_path), expected_hashes=10, expected_batch=10
    )
    assert (reopened_index.add(batch_df), reopened_index.add(batch_df)) == (3, 0)
    assert reopened_index.table.parts[:-1] == initial_parts
    assert_same_rows(reopened_index.hashes(), batch_df)
    assert set(collect_rows(reopened_index.look_up(batch_df).select("status"))) == {
        ("known",)
    }
    expected_matches = [
        (HASH, 0, "known"),
        (HASH, 15, "near"),
        (None, None, "new"),
        (None, None, "new"),
    ]
    assert_same_rows(
        lookup_df,
        [
            (*row, *match)
            for row, match in zip(collect_rows(batch_df), expected_matches)
        ],
    )
    with pytest.raises(ValueError, match="only covers 15 bits"):
        HashIndex(spark, str(tmp_path), radius=16)
