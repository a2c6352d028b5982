"""Tests for listing, reading and hashing folders on disk. The files are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import csv
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from pixelkin.functions.hashing import Hasher
from pixelkin.jobs import folders, quality, verification
from pixelkin.operators.hashing import describe_decoded
from pixelkin.sources import folders as folder_source
from pixelkin.sources.folders import (
    ListingEntry,
    LocalLister,
    list_files,
    read_folder,
    write_files,
)
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    flip_bits,
    make_df,
    random_image,
    encode_png,
    collect_rows,
    write_folder,
)

IMAGES = {
    "top.jpg": random_image(20, 30),
    "feed/1030_tall.jpg": random_image(600, 40),
    "feed/1031_wide.JPG": random_image(40, 600, 4),
    "feed/.1032_hidden.jpg": random_image(1, 1, 1),
    "feed/_underscore.jpg": random_image(9, 9),
    '.cache/_tmp/k=v/a/b/103 "best", 100%20+é絵.jpg': random_image(8, 9),
    " odd:name/[*]{a,b}\\?\n.jpg": random_image(7, 9),
    "feed.jpg/picture.png.gz": random_image(6, 9),
}
CORRUPT_FILES = {
    "feed/empty.jpg": b"",
    "feed/page.jpg": b"<html>",
    "feed/.page.jpg.crc": b"x",
    "cut.png": encode_png(random_image(9, 9))[:30],
}
FILES = {**{name: encode_png(image) for name, image in IMAGES.items()}, **CORRUPT_FILES}
JPG_NAMES = [name for name in FILES if name.endswith(".jpg") and "hidden" not in name]


@pytest.fixture
def folder(tmp_path) -> str:
    return write_folder(tmp_path / "my pictures%20", FILES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out put")


def expected_fast_result(name: str) -> tuple[str, str | None]:
    return (
        ("ok", slow.to_bit_text(slow.fast_file_hash(IMAGES[name])))
        if name in IMAGES
        else ("unreadable", None)
    )


def read_unreadable_paths(spark, output: str) -> set[str]:
    return {
        row[0]
        for row in collect_rows(folders.get_unreadable_table(spark, output).read())
    }


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        (None, list(FILES)),
        ("*.jpg", JPG_NAMES),
        ("103*.jpg", [name for name in JPG_NAMES if "/103" in name]),
        (".*.jp?", ["feed/.1032_hidden.jpg"]),
        ("*.gif", []),
    ],
)
def test_list_files_filters_by_glob(spark, folder, pattern, names):
    assert_same_rows(
        list_files(spark, folder, pattern), [(name, len(FILES[name])) for name in names]
    )


def test_remote_file_systems_are_read_through_arrow(folder, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(Path(folder).parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        folder_source, "connect", lambda uri: (remote_fs, Path(folder).name)
    )
    monkeypatch.setattr(folder_source, "_PARALLEL_READS", 5)
    monkeypatch.setattr(folder_source, "_BYTES_PER_BATCH", 1)
    listing_batches = LocalLister(folder).batches([ListingEntry("")], descend=True)
    batches = list(
        folder_source._read_contents(
            (batch.drop_columns("share") for batch in listing_batches), ""
        )
    )
    assert [len(batch) for batch in batches] == [5, 5, 2]
    assert_same_rows(
        pa.Table.from_batches(batches),
        [(name, len(content), content) for name, content in FILES.items()],
    )


def test_listing_handles_symlink_cycles_and_non_utf8_names(spark, tmp_path):
    # Names in Latin-1, which are not valid UTF-8.
    files = {
        os.fsdecode(name): b"x"
        for name in (b"caf\xe9.jpg", b"\xe9t\xe9/in.jpg", b"a/fine.jpg", b"b/fine.jpg")
    }
    folder = write_folder(tmp_path / "tree", files)
    for link, target in {
        "a/up": "..",
        "a/to_b": "../b",
        "b/to_a": "../a",
        "itself": "itself",
    }.items():
        Path(folder, link).symlink_to(target)
    readable_files = [
        (f"{name}/fine.jpg", b"x") for name in ("a", "b", "a/to_b", "b/to_a")
    ]
    assert_same_rows(
        read_folder(spark, folder),
        [*readable_files, (r"caf\xe9.jpg", None), (r"\xe9t\xe9/in.jpg", None)],
    )


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "nowhere"))


def test_write_files_round_trip(spark, output):
    schema = "img_path string, content binary"
    files = {**FILES, **{f"many/{i}": bytes(i) for i in range(300)}}
    assert write_files(
        make_df(spark, files.items(), schema), f"file://{output}"
    ) == len(files)
    assert_same_rows(read_folder(spark, output), files.items())
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, [], schema), output)
    with pytest.raises(PySparkException, match="not a relative file path"):
        write_files(make_df(spark, [("../escape", b"")], schema), output, add=True)


def test_csv_export(spark, folder, output):
    folders.export_folder_csv(spark, folder, output, pattern=None)
    result_df = folders.export_folder_csv(spark, folder, output)
    assert_same_rows(
        result_df, [(name, *expected_fast_result(name)) for name in JPG_NAMES]
    )

    with pytest.raises(PySparkException, match="Unreadable file: feed/"):
        folders.export_folder_csv(spark, folder, output, fail_on_unreadable=True)

    expected_csv_rows = [
        (name, expected_fast_result(name)[1]) for name in JPG_NAMES if name in IMAGES
    ]
    assert_same_rows(
        spark.read.csv(f"{output}/csv", header=True, multiLine=True, escape='"'),
        expected_csv_rows,
    )
    assert len(list(Path(output, "earlier").iterdir())) == 1
    assert read_unreadable_paths(spark, output) == {"feed/empty.jpg", "feed/page.jpg"}


def test_hash_path_table(spark, folder, output):
    missing_paths = [
        None,
        "",
        "./",
        ".",
        "feed",
        "TOP.JPG",
        " top.jpg",
        "././top.jpg",
        "feed//empty.jpg",
        "feed/../top.jpg",
    ]
    missing_paths += [
        f"{folder}/top.jpg",
        "top.jpg/",
        "top.jpg/inner",
        "top.jpg\0",
        "x" * 300,
        "y/" * 3000 + "z",
    ]
    expected = [(name, "missing", None) for name in missing_paths]
    expected += [
        (prefix + name, *expected_fast_result(name))
        for name in FILES
        for prefix in ("", "./", "./")
    ]
    requests_df = make_df(spark, enumerate(row[0] for row in expected), "hash_requests")

    result_df = folders.hash_path_table(
        requests_df, folder, spread=True, partitions=3, output=output
    )

    assert_same_rows(
        result_df, [(request_id, *row) for request_id, row in enumerate(expected)]
    )
    assert result_df.rdd.getNumPartitions() == 3
    assert_same_rows(
        folders.get_csv_export(spark, output).read(),
        [(name, bit_text) for name, _, bit_text in expected if bit_text],
    )


@pytest.mark.parametrize("names", [None, ["top.jpg", "top.jpg", "cut.png", "gone.jpg"]])
def test_text_listing(spark, folder, output, names):
    records = {
        name: f"{expected_fast_result(name)[1]},{name}"
        for name in names or FILES
        if name in IMAGES
    }
    assert_same_rows(
        folders.write_listing(spark, folder, output, names), records.items()
    )
    listing_text = "".join(
        part.read_text() for part in Path(output).glob("listing/part-*")
    )
    assert len(listing_text) == sum(len(record) + 1 for record in records.values())
    assert all(f"{record}\n" in listing_text for record in records.values())
    assert read_unreadable_paths(spark, output) == set(names or FILES) - set(IMAGES)


@pytest.mark.parametrize("on_error", ["keep", "drop"])
def test_hash_folder(spark, folder, output, on_error):
    expected = [
        (name, "ok", *image.shape[:2], slow.standard_hash(image, 8, 100))
        for name, image in IMAGES.items()
    ]
    expected += [
        (name, "unreadable", None, None, None)
        for name in CORRUPT_FILES
        if on_error == "keep"
    ]
    result_df = folders.hash_folder(
        spark, folder, output, hasher=Hasher("standard", 8, 100), on_error=on_error
    )
    assert_same_rows(result_df, [(*row, "standard", 8, 100) for row in expected])
    assert read_unreadable_paths(spark, output) == set(CORRUPT_FILES)


def test_decode_folder(spark, folder, output):
    decoded_df = folders.decode_folder(spark, folder, output)
    expected_pixels = [(name, name, image.tobytes()) for name, image in IMAGES.items()]
    assert_same_rows(
        decoded_df.select("img_path", "image.origin", "image.data"),
        expected_pixels + [(n, None, None) for n in CORRUPT_FILES],
    )
    expected = [
        (name, True, *image.shape, image[..., :3].mean())
        for name, image in IMAGES.items()
    ]
    expected += [(name, False, None, None, None, None) for name in CORRUPT_FILES]
    assert_same_rows(describe_decoded(decoded_df).drop("data_sha256"), expected)
    assert read_unreadable_paths(spark, output) == set(CORRUPT_FILES)


def test_verify_folder_detects_changes(spark, folder, output, tmp_path):
    verification.store_expected_hashes(spark, folder, output)
    assert verification.verify_folder(spark, folder, output, strict=True).counts == {
        "match": len(IMAGES)
    }

    changes = {
        "top.jpg": encode_png(random_image(20, 30, seed=1)),
        "feed/_underscore.jpg": encode_png(
            IMAGES["feed/_underscore.jpg"], tEXt=b"note\0saved again"
        ),
        "feed/1031_wide.JPG": b"",
        "feed/empty.jpg": encode_png(random_image(5, 5)),
    }
    modified_folder = write_folder(
        tmp_path / "later",
        {name: FILES[name] for name in FILES if "tall" not in name} | changes,
    )
    result = verification.verify_folder(spark, modified_folder, output)

    statuses = dict.fromkeys(IMAGES, "match") | dict(
        zip(changes, ["mismatch", "match", "unreadable", "unexpected"])
    )
    assert_same_rows(
        result.files, (statuses | {"feed/1030_tall.jpg": "missing"}).items()
    )
    assert not result.passed
    with pytest.raises(verification.VerificationError, match="'mismatch': 1"):
        verification.verify_folder(spark, modified_folder, output, strict=True)


def test_verifies_external_hashes(spark, folder, output, tmp_path):
    folders.export_folder_csv(spark, folder, output, pattern=None)
    quality.import_csv_exports(
        spark, f"{output}/csv", str(tmp_path / "import"), indexed=False
    )
    imported_result = verification.verify_folder(
        spark, folder, str(tmp_path / "import/records")
    )
    assert imported_result.counts == {"match": len(IMAGES)}

    top_hash = slow.fast_file_hash(IMAGES["top.jpg"])
    csv_path = tmp_path / "list.csv"
    parquet_path = tmp_path / "list"
    with csv_path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                ("img_names", "hash_value"),
                ("./top.jpg", slow.to_bit_text(top_hash)),
                ("gone", top_hash),
            ]
        )
    parquet_rows = [
        (f"{folder}/top.jpg", top_hash.upper()),
        ("top.jpg", flip_bits(top_hash, [0, 9])),
        ("top.jpg", "ab"),
        ("cut.png", top_hash),
    ]
    make_df(spark, parquet_rows, "img_path string, hash string").write.parquet(
        str(parquet_path)
    )
    result = verification.verify_lists(
        spark, folder, [str(csv_path), str(parquet_path)]
    )
    expected = [("top.jpg", "match", 0)] * 2 + [
        ("top.jpg", "mismatch", 2),
        ("top.jpg", "bad_hash", None),
    ]
    expected += [(None, "missing", None), ("cut.png", "unreadable", None)]
    assert_same_rows(result.files.select("img_path", "status", "distance"), expected)
    assert not result.passed


def test_sample_checks(spark, folder, output, tmp_path):
    expected_path = str(tmp_path / "expected")
    verification.store_expected_hashes(spark, folder, expected_path)
    actual = collect_rows(
        verification.run_sample_checks(spark, folder, expected_path, output, (2, 50))
    )
    assert sorted(row[:2] for row in actual) == [
        (2, 1),
        (2, 2),
        *((50, n + 1) for n in range(len(JPG_NAMES))),
    ]
    assert all(
        verified and bit_text == expected_fast_result(name)[1]
        for _, _, name, bit_text, verified in actual
    )
    assert list(json.loads(next(Path(output).glob("timings-*.json")).read_text())) == [
        "2",
        "50",
    ]

    Path(folder, "top.jpg").write_bytes(b"")
    with pytest.raises(verification.VerificationError, match="top.jpg hashes to None"):
        verification.run_sample_checks(spark, folder, expected_path, output, (50,))
