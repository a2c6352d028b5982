"""Tests for queries over decoded images, checked against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from pixelkin.operators.duplicates import reoriented_image_pairs
from pixelkin.operators.sweeps import HASH_SIZES, MAX_SIDES
from pixelkin.plans import images, planes, search
from tests import brute_force as slow
from tests.support import assert_same_rows, make_image_df, read_stored_rows


@pytest.fixture(scope="module")
def pictures(data_dir) -> dict[int, np.ndarray]:
    return slow.valid_pictures(data_dir)


@pytest.fixture(scope="module")
def hashes(pictures) -> dict[int, str]:
    return {image_id: slow.standard_hash(image) for image_id, image in pictures.items()}


@pytest.fixture(scope="module")
def groups(hashes) -> dict[str, list[int]]:
    ids_by_hash = defaultdict(list)
    for image_id in sorted(hashes):
        ids_by_hash[hashes[image_id]].append(image_id)
    return ids_by_hash


def digest(pixels: np.ndarray) -> str:
    return sha256(pixels.tobytes()).hexdigest()


@pytest.mark.parametrize(
    ("query", "formula"),
    [
        (images.hash_images_standard, slow.standard_hash),
        (images.hash_images_fast, slow.fast_hash),
    ],
)
def test_returns_hash_or_null_for_every_row(spark, data_dir, pictures, query, formula):
    image_ids = [row["image_id"] for row in read_stored_rows(data_dir, "pixel_images")]
    assert_same_rows(
        query(spark, data_dir),
        [
            (image_id, formula(pictures[image_id]) if image_id in pictures else None)
            for image_id in image_ids
        ],
    )


def test_baseline_hashes(spark, data_dir, pictures):
    expected = [
        (image_id, slow.average_hash(image), slow.difference_hash(image))
        for image_id, image in pictures.items()
    ]
    assert_same_rows(images.baseline_hashes(spark, data_dir), expected)


def test_hash_by_hash_size(spark, data_dir, pictures):
    expected = [
        (image_id, size, slow.standard_hash(image, size))
        for image_id, image in pictures.items()
        for size in HASH_SIZES
    ]
    assert_same_rows(images.hash_by_hash_size(spark, data_dir), expected)


def test_hash_by_image_size(spark, data_dir, pictures):
    thumbnails = [
        (image_id, side, slow.thumbnail(image, side))
        for image_id, image in pictures.items()
        for side in MAX_SIDES
    ]
    expected = [
        (image_id, side, *image.shape[:2], slow.standard_hash(image))
        for image_id, side, image in thumbnails
    ]
    assert_same_rows(images.hash_by_image_size(spark, data_dir), expected)


def test_hash_images_sql(spark, data_dir, pictures, hashes):
    ids_by_feed = defaultdict(list)
    for row in read_stored_rows(data_dir, "pixel_images"):
        ids_by_feed[row["feed"]].append(row["image_id"])
    expected = []
    for feed, image_ids in ids_by_feed.items():
        valid_ids = [image_id for image_id in image_ids if image_id in pictures]
        standard_hashes = {hashes[image_id] for image_id in valid_ids}
        fast_hashes = {slow.fast_hash(pictures[image_id]) for image_id in valid_ids}
        expected.append(
            (
                feed,
                len(image_ids),
                len(valid_ids),
                len(standard_hashes),
                len(fast_hashes),
            )
        )
    assert_same_rows(images.hash_images_sql(spark, data_dir), expected)


def test_image_to_rgb(spark, data_dir, pictures):
    rgb_images = {image_id: slow.to_rgb(image) for image_id, image in pictures.items()}
    expected = [
        (image_id, *image.shape[:2], image.size, digest(image))
        for image_id, image in rgb_images.items()
    ]
    assert_same_rows(images.image_to_rgb(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "formula"),
    [
        (images.image_thumbnail, slow.thumbnail),
        (images.image_resize_square, slow.square_if_tall),
    ],
)
def test_resizing(spark, data_dir, pictures, query, formula):
    results = {image_id: formula(image) for image_id, image in pictures.items()}
    expected = [
        (image_id, result is not pictures[image_id], *result.shape[:2], digest(result))
        for image_id, result in results.items()
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(query(spark, data_dir), expected)


def test_luma_float(spark, data_dir, pictures):
    luma_by_id = {
        image_id: slow.luma_thousandths(image) / 1000
        for image_id, image in pictures.items()
    }
    expected = [
        (image_id, *y.shape, y.min(), y.max(), y.mean(), y[0].tolist())
        for image_id, y in luma_by_id.items()
    ]
    assert_same_rows(images.luma_float(spark, data_dir), expected)


def test_luma_uint8(spark, data_dir, pictures):
    luma_by_id = {
        image_id: (slow.luma_thousandths(image) + 500) // 1000
        for image_id, image in pictures.items()
    }
    expected = [
        (image_id, *y.shape, int(y.sum()), digest(y.astype(np.uint8)))
        for image_id, y in luma_by_id.items()
    ]
    assert_same_rows(images.luma_uint8(spark, data_dir), expected)


def test_hash_from_luma(spark, data_dir):
    expected = []
    for plane_id, height, width, luma in (
        row.values() for row in read_stored_rows(data_dir, "luma_planes")
    ):
        has_valid_shape = (
            luma and (height or 0) > 0 and len(luma) == height * (width or 0)
        )
        if has_valid_shape and all(
            level is not None and 0 <= level <= 255 for level in luma
        ):
            plane = np.reshape(luma, (height, width))
            expected.append(
                (
                    plane_id,
                    slow.grid_hash(slow.standard_grid(plane)),
                    slow.grid_hash(slow.fast_grid(plane)),
                )
            )
        else:
            expected.append((plane_id, None, None))
    assert_same_rows(planes.hash_from_luma(spark, data_dir), expected)


def test_duplicate_image_groups(spark, data_dir, pictures, groups):
    expected = [
        (
            hash,
            len(image_ids),
            image_ids[0],
            len(
                {
                    (pictures[image_id].shape, pictures[image_id].tobytes())
                    for image_id in image_ids
                }
            ),
        )
        for hash, image_ids in groups.items()
        if len(image_ids) > 1
    ]
    assert_same_rows(search.duplicate_image_groups(spark, data_dir), expected)


def test_near_duplicate_images(spark, data_dir, groups):
    expected = [
        (
            groups[a][0],
            groups[b][0],
            slow.distance(a, b),
            len(groups[a]),
            len(groups[b]),
        )
        for a, b in combinations(groups, 2)
        if slow.distance(a, b) <= 31
    ]
    assert_same_rows(search.near_duplicate_images(spark, data_dir), expected)


def test_finds_mirrored_and_rotated_duplicates(spark, pictures):
    originals = list(pictures.values())
    all_images = [
        *originals,
        np.rot90(originals[0], -1),
        np.rot90(originals[1][:, ::-1], 2),
        np.rot90(originals[2]),
    ]
    representative_ids = sorted(
        {
            slow.standard_hash(all_images[image_id]): image_id
            for image_id in reversed(range(len(all_images)))
        }.values()
    )
    orientation_hashes = {
        image_id: [
            slow.standard_hash(np.rot90(all_images[image_id][:, ::step], -rotations))
            for step in (1, -1)
            for rotations in range(4)
        ]
        for image_id in representative_ids
    }
    expected = []
    for a, b in combinations(representative_ids, 2):
        distances = [
            slow.distance(hash, orientation_hashes[b][0])
            for hash in orientation_hashes[a]
        ]
        if min(distances) <= 31 < distances[0]:
            mirrored, rotations = divmod(distances.index(min(distances)), 4)
            expected.append((a, b, bool(mirrored), rotations, min(distances)))
    assert len(expected) >= 3
    assert_same_rows(
        reoriented_image_pairs(make_image_df(spark, [*all_images, None])), expected
    )


def test_nearest_images_to_probes(spark, data_dir, hashes):
    expected = []
    for probe_id, image in slow.valid_pictures(data_dir, "probe_images").items():
        probe_hash = slow.standard_hash(image)
        nearest = sorted(
            (slow.distance(probe_hash, hash), image_id)
            for image_id, hash in hashes.items()
        )[:10]
        expected += [
            (probe_id, rank, image_id, distance)
            for rank, (distance, image_id) in enumerate(nearest, 1)
        ]
    assert_same_rows(search.nearest_images_to_probes(spark, data_dir), expected)
