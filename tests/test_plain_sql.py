"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import math

import pytest

from pixelkin.plans import (
    SQL_FOLDER,
    images,
    load_reference_sql,
    planes,
    records,
    search,
)
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_edge_case_log,
    image_value,
    random_image,
    run_sql,
    write_tables,
)

QUERY_NAMES = sorted(
    {file.name.removesuffix(".sql") for file in SQL_FOLDER.iterdir()}
    - {"shared_definitions"}
)
QUERIES = {
    name: vars(module)[name]
    for module in (images, planes, records, search)
    for name in QUERY_NAMES
    if name in vars(module)
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    log, watchlist = make_edge_case_log()
    valid_image = image_value(random_image(65, 3))
    overrides = [
        {},
        {"height": None},
        {"width": 0},
        {"nchannels": 2},
        {"nchannels": None},
        {"data": None},
        {"data": b""},
    ]
    overrides += [
        {"height": 2**31 - 1, "width": 2**31 - 1, "nchannels": 4},
        {"height": -65, "width": -3},
        {"mode": None},
    ]
    image_values = [None, *({**valid_image, **override} for override in overrides)]
    shapes = [(1, 1), (3, 3), (1, 200), (130, 70)]
    luma_rows = [
        (*shape, (random_image(*shape, 1).ravel() / 1.7).tolist()) for shape in shapes
    ]
    luma_rows += [
        (2, 2, [7.5] * 4),
        (None, 1, [1.0]),
        (1, 1, None),
        (0, 0, []),
        (-1, -1, [1.0]),
        (65536, 65536, []),
    ]
    luma_rows += [
        (1, 2, [1.0, edge_value])
        for edge_value in (None, math.nan, math.inf, 255.5, -0.5, -0.0, 255.0)
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        hash_records=log,
        watched_hashes=watchlist,
        pixel_images=[
            (image_id, None, START_TIME, image)
            for image_id, image in enumerate(image_values)
        ],
        luma_planes=[(plane_id, *plane) for plane_id, plane in enumerate(luma_rows)],
    )


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(load_reference_sql(name), data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)
