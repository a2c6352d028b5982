"""Tests that Python worker memory stays bounded regardless of the number of files or images processed."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pixelkin.functions import kernels
from pixelkin.operators.hashing import hash_files
from pixelkin.sources import folders
from tests.support import make_df, random_image, write_folder

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_SCHEMA = "img_path string, content binary"


@pytest.fixture
def session(spark):
    """Yield a new session with no config overrides. Teardown rewraps the shared session to make it active again."""
    yield spark.newSession()
    SparkSession(spark.sparkContext, spark._jsparkSession)


@pytest.fixture
def allocated():
    """Yield a function that returns the current and peak bytes allocated during the test."""
    tracemalloc.start()
    yield tracemalloc.get_traced_memory
    tracemalloc.stop()


def test_files_are_read_in_small_batches(tmp_path):
    files = {f"{i}.jpg": bytes([i % 256]) * 10_000 for i in range(1_000)}
    paths = pa.record_batch({"img_path": list(files)})
    batches = list(
        folders._read_contents([paths], f"file:{write_folder(tmp_path, files)}")
    )
    assert pa.Table.from_batches(batches).to_pydict() == {
        "img_path": list(files),
        "content": list(files.values()),
    }
    assert max(batch["content"].nbytes for batch in batches) < 3 << 20


def test_files_are_written_in_small_batches(session, tmp_path):
    assert (
        folders.write_files(
            make_df(session, [("a.jpg", b"a")], FILE_SCHEMA), str(tmp_path / "files")
        )
        == 1
    )
    assert session.conf.get(BATCH_BYTES_KEY, None) == "8m"


def test_hash_files_limits_arrow_batch_size_in_non_active_session(
    spark, session, monkeypatch
):
    files_df = make_df(session, [], FILE_SCHEMA)
    monkeypatch.setattr(SparkSession, "active", lambda: spark)
    hash_files(files_df)
    assert session.conf.get(BATCH_BYTES_KEY, None) == "8m"


def test_resize_weight_cache_is_bounded_across_image_sizes(allocated):
    for height in range(300, 800):
        for max_side in (20, 30, 40):
            kernels.thumbnail(np.zeros((height, 1, 1), np.uint8), max_side)
    assert allocated()[0] < 32 << 20


def test_downscaling_in_strips_bounds_memory_and_gives_same_thumbnail(
    allocated, monkeypatch
):
    image = random_image(1_500, 2_000)
    thumbnail = kernels.thumbnail(image, 20)
    assert allocated()[1] < 3 * image.nbytes
    monkeypatch.setattr(kernels, "_VALUES_PER_STRIP", image.size)
    np.testing.assert_array_equal(thumbnail, kernels.thumbnail(image, 20))
