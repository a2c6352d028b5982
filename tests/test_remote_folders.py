"""Tests for listing via Hadoop's and reading via Arrow's generic file system API, as on HDFS or an object store."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pytest
from pyarrow import fs

from pixelkin.sources import folders
from tests.support import assert_same_rows, write_folder

# Synthetic files covering a folder with more than one batch of names, an empty file and subfolders.
FILES = {f"{i}.jpg": b"%d" % i for i in range(12_000)} | {
    "_empty": b"",
    "below/last.jpg": b"last",
}
FILES["below/a b/é%20/[c]/999.jpg"] = b"deep"


@pytest.fixture
def store(spark, tmp_path, monkeypatch) -> str:
    folder = write_folder(tmp_path / "bucket", FILES)
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./bucket", f"file://{folder}"
    )
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(folders, "connect", lambda uri: (filesystem, "bucket"))
    return f"viewfs://{mount_table}/bucket"


def test_large_flat_folder_is_fully_listed_and_read_in_order(spark, store):
    batches = (
        folders.list_files(spark, store, spread_levels=1).toArrow().to_batches(5_000)
    )
    assert len(batches) > 1
    actual = pa.Table.from_batches(
        folders._read_contents(iter(batches), store)
    ).to_pydict()
    assert sorted(zip(*actual.values())) == sorted(
        (name, len(content), content) for name, content in FILES.items()
    )

    matching_df = folders.list_files(spark, store, "*999*.jpg", subfolders=False)
    assert_same_rows(
        matching_df,
        [
            (f"{name}.jpg", len(name))
            for name in map(str, range(12_000))
            if "999" in name
        ],
    )
