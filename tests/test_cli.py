"""End-to-end CLI tests on a folder of synthetic files, including export and import round trips."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import pixelkin
from pixelkin.cli import main
from tests import brute_force as slow
from tests.support import (
    START_TIME,
    flip_bits,
    image_value,
    random_image,
    encode_png,
    make_record,
    collect_rows,
    write_folder,
    write_tables,
)

IMAGE = random_image(12, 10)
FAST_HASH = slow.fast_file_hash(IMAGE)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_folder(
        tmp_path / "pictures", {"a.jpg": encode_png(IMAGE), "broken.jpg": b"?"}
    )


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, checks its exit code and returns its stdout lines."""

    def run_command(*args, exit_code: int = 0) -> list[str]:
        assert main(list(map(str, args))) == exit_code
        return capsys.readouterr().out.splitlines()

    return run_command


def read_column_values(spark, path: str, column: str) -> list:
    return sorted(
        value
        for (value,) in collect_rows(spark.read.parquet(path).select(column))
        if value is not None
    )


@pytest.mark.parametrize(
    ("export", "load"),
    [("export-csv", "import-csv --no-index"), ("export-listing", "import-listings")],
)
def test_exports_can_be_imported(spark, run, folder, tmp_path, export, load):
    *counts, export_path = run(export, folder, tmp_path / "export")
    quarantine_line, import_path = run(*load.split(), export_path, tmp_path / "import")
    assert "unreadable: 1" in counts and quarantine_line == "quarantined: 0"
    assert read_column_values(spark, import_path, "hash") == [FAST_HASH]


def test_folder_commands(spark, run, folder, tmp_path):
    hashes_path = run(
        "hash-folder", folder, tmp_path / "hashed", "--hash-size", 4, "--max-side", 6
    )[-1]
    assert read_column_values(spark, hashes_path, "hash") == [
        slow.standard_hash(IMAGE, 4, 6)
    ]
    assert read_column_values(
        spark, run("decode", folder, tmp_path / "decoded")[-1], "image.data"
    ) == [IMAGE.tobytes()]
    assert read_column_values(
        spark, run("watch", folder, tmp_path / "watched")[-1], "hash"
    ) == [FAST_HASH]


def test_camera_range_and_legacy_commands(spark, run, folder, tmp_path):
    camera_path = run(
        "hash-camera",
        folder,
        tmp_path / "camera",
        "--profile",
        "legacy-fast",
        "--on-error",
        "drop",
    )[-1]
    assert read_column_values(spark, camera_path, "orientation") == [1]
    assert run("verify-legacy", folder, camera_path, tmp_path / "report")[:2] == [
        "match: 1",
        "made by fast: 1",
    ]
    assert read_column_values(
        spark, run("take-stock", folder, tmp_path / "flat", "--ranges", 2)[-1], "files"
    ) == [1, 1]
    *counts, hashes_path = run(
        "hash-ranges", folder, tmp_path / "flat", "--ranges", 2, "--only", 0
    )
    assert counts == ["ok: 1", "pending ranges: 1"] and read_column_values(
        spark, hashes_path, "hash"
    ) == [FAST_HASH]


def test_table_commands(spark, run, folder, tmp_path):
    write_tables(
        tmp_path,
        hash_requests=[(1, "./a.jpg"), (2, "b.jpg")],
        pixel_images=[(1, None, START_TIME, image_value(IMAGE))],
        hash_records=[
            make_record(1, "0" * 64),
            make_record(2, flip_bits("0" * 64, [9])),
        ],
    )
    requests, images, log = (
        tmp_path / f"{name}.parquet"
        for name in ("hash_requests", "pixel_images", "hash_records")
    )
    assert run("hash-paths", requests, folder, tmp_path / "paths", "--spread")[:2] == [
        "missing: 1",
        "ok: 1",
    ]
    assert read_column_values(
        spark,
        run("backfill", images, tmp_path / "all", "--profile", "fast")[-1],
        "hash",
    ) == [FAST_HASH]
    assert read_column_values(
        spark,
        run("update-catalog", log, tmp_path / "now", "--compact")[-1],
        "record_id",
    ) == [1, 2]
    assert (
        read_column_values(
            spark, run("cluster", log, tmp_path / "clusters")[-1], "cluster_hash"
        )
        == ["0" * 64] * 2
    )
    assert (
        read_column_values(
            spark, run("update-clusters", log, tmp_path / "live")[-1], "cluster"
        )
        == ["0" * 64] * 2
    )


def test_verification_sets_the_exit_code(run, folder, tmp_path):
    expected_path = tmp_path / "expected"
    report_path = tmp_path / "report"
    run("store-expected", folder, expected_path)
    assert run("verify", folder, expected_path, report_path)[0] == "match: 1"
    run("sample-check", folder, expected_path, report_path, "--sizes", 1)
    Path(folder, "a.jpg").write_bytes(encode_png(random_image(11, 11)))
    assert (
        run("verify", folder, expected_path, report_path, exit_code=1)[0]
        == "mismatch: 1"
    )


def test_workers_do_not_need_the_package_installed(folder, tmp_path):
    script = "import sys; sys.path.insert(0, sys.argv.pop()); from pixelkin.cli import main; sys.exit(main())"
    command = [
        sys.executable,
        "-c",
        script,
        "export-csv",
        "pictures",
        "out",
        str(Path(pixelkin.__file__).parents[1]),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.stdout.splitlines()[:2] == ["ok: 1", "unreadable: 1"], result.stderr[
        -2000:
    ]
