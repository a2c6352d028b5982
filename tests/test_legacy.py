"""Tests for legacy hashes computed in fixed-point and single-precision arithmetic."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from pixelkin.functions.hashing import LEGACY_COMPILED, LEGACY_FAST, Hasher
from pixelkin.functions.kernels import COSINES, thumbnail
from pixelkin.functions.legacy import (
    _fixed_point_thumbnail,
    legacy_fast_hash,
    legacy_standard_hash,
)
from pixelkin.jobs.verification import (
    VerificationError,
    verify_legacy_lists,
    verify_lists,
)
from pixelkin.operators.hashing import hash_files, hash_files_as_legacy
from pixelkin.plans import images
from tests import brute_force as slow
from tests.support import (
    encode_jpeg,
    assert_same_rows,
    encode_cmyk_jpeg,
    make_exif,
    make_df,
    make_image_df,
    random_image,
    encode_png,
    build_png_file,
    collect_rows,
    write_folder,
)

FILE_SCHEMA = "img_path string, content binary"


def apply_to_images(spark, column_fn, image_arrays: list[np.ndarray]) -> list[dict]:
    return [
        result
        for (result,) in collect_rows(
            make_image_df(spark, image_arrays).select(column_fn("image"))
        )
    ]


def round_to_float32(values):
    return np.asarray(values, np.float32).astype(float)


def single_precision_hash(image: np.ndarray) -> str:
    """Compute the reference hash cell by cell, tracing each grid index through the buffers to its source pixels."""
    height, width, channels = image.shape
    blue, green, red = image.reshape(-1, channels).T[:3].astype(float)
    luma = round_to_float32(
        round_to_float32(round_to_float32(0.299) * red) + 0.587 * green + 0.114 * blue
    )

    def window_indices(centre: int, size: int, other_side: int) -> np.ndarray:
        half_window = (math.ceil(other_side / 64) + 2) // 2
        return np.arange(max(centre - half_window, 0), min(centre + half_window, size))

    def compute_cell(row: int, column: int) -> float:
        flat_index = (2 * row + 1) * width // 128 * height + (
            2 * column + 1
        ) * height // 128
        last_write_row = min(flat_index // width, width - 1)
        if (offset := flat_index - last_write_row * width) >= height:
            return 0.0
        read_indices = window_indices(last_write_row, width, height)[
            :, None
        ] * width + window_indices(offset, height, width)
        return round_to_float32(
            luma[read_indices // height * width + read_indices % height].mean()
        )

    column_dct = round_to_float32(
        sum(
            COSINES[:, [row]] * [compute_cell(row, column) for column in range(64)]
            for row in range(64)
        )
    )
    coefficients = [
        reduce(lambda acc, x: round_to_float32(acc + x), sums * basis, 0.0)
        for sums in column_dct
        for basis in COSINES
    ]
    return slow.bits_to_hash(np.array(coefficients[::-1]) > sorted(coefficients)[127])


def test_single_precision_hashes_match_reference_exactly(spark, data_dir):
    images_by_id = slow.valid_pictures(data_dir)
    migrated_rows = images.migrate_legacy_hashes(spark, data_dir).collect()
    assert len(migrated_rows) == len(images_by_id) and {
        row.status for row in migrated_rows
    } >= {"ok", "grey", "landscape"}
    for row in migrated_rows:
        height, width, channels = (image := images_by_id[row.image_id]).shape
        assert row.status == (
            "grey" if channels == 1 else "landscape" if width > height else "ok"
        )
        assert row.hash == slow.standard_hash(image)
        assert row.distance == (
            row.legacy_hash and slow.distance(row.legacy_hash, row.hash)
        )
        if row.status == "ok" and height <= 512:
            assert row.legacy_hash == single_precision_hash(image)


@pytest.mark.parametrize(
    "shape", [(700, 700, 3), (1030, 400, 4), (2100, 90, 3), (600, 1, 3)]
)
def test_large_images_are_hashed_from_fixed_point_thumbnail(spark, shape):
    image = (
        (random_image(44, 15, shape[2]) // 2 + 64)
        .repeat(48, 0)
        .repeat(48, 1)[: shape[0], : shape[1]]
    )
    image[..., 3:] = 255
    downscaled = _fixed_point_thumbnail(image)
    assert np.abs(downscaled.astype(int) - thumbnail(image, 512)).mean() < 0.5
    assert apply_to_images(spark, legacy_standard_hash, [image])[0][
        "hash"
    ] == single_precision_hash(downscaled)


def test_legacy_fast_hash_uses_fixed_point_greyscale(spark):
    colours = random_image(400, 400).reshape(-1, 3)
    fixed_point_levels = (colours.astype(int) @ [3735, 19235, 9798] + 16384) // 32768
    mismatch_index = np.flatnonzero(
        fixed_point_levels != (slow.luma_thousandths(colours[None])[0] + 500) // 1000
    )[0]
    # Use two colours with the same grey level in exact arithmetic that differ by one level in fixed point.
    exact_level = (
        slow.luma_thousandths(colours[None, [mismatch_index]])[0, 0] + 500
    ) // 1000
    mask = random_image(256, 256, 1) > 127
    image = np.where(mask, colours[mismatch_index], exact_level).astype(np.uint8)
    grey_image = np.where(mask, fixed_point_levels[mismatch_index], exact_level).astype(
        np.uint8
    )
    (result,) = apply_to_images(spark, legacy_fast_hash, [image])
    assert result["hash"] == slow.fast_hash(grey_image) != slow.fast_hash(image)


def test_fixed_point_hashes_are_within_tolerance_of_exact_hashes(spark):
    image_arrays = [
        random_image(30, 20, channels).repeat(scale, 0).repeat(scale, 1)
        for channels in (1, 3, 4)
        for scale in (1, 7, 23)
    ]
    for image, result in zip(
        image_arrays,
        apply_to_images(spark, legacy_fast_hash, image_arrays),
        strict=True,
    ):
        assert slow.distance(result["hash"], slow.fast_file_hash(image)) <= 4


def test_reports_reliability_status_for_each_file(spark):
    files = {
        "flat": encode_png(np.zeros((9, 9, 3), np.uint8)),
        "oblong": encode_png(random_image(70, 90, 1).repeat(3, 2)),
        "empty": b"",
    }
    expected = [
        ("oblong", "fast", "stable", slow.fast_hash(random_image(70, 90, 1)), 0)
    ]
    expected += [("oblong", "standard", "unsupported", None, None)]
    for profile in ("fast", "standard"):
        expected += [
            ("flat", profile, "doubtful", "0" * 64, 256),
            ("empty", profile, "unreadable", None, None),
        ]
    assert_same_rows(
        hash_files_as_legacy(make_df(spark, files.items(), FILE_SCHEMA)), expected
    )


def test_landscape_check_runs_after_downscaling(spark):
    blocks = random_image(16, 16).repeat(94, 0).repeat(94, 1)
    square = blocks[:1500, :1500]
    near_square = blocks[:1500, :1501]
    wide = blocks[:1500, :1502]
    small = blocks[:511, :512]
    results = apply_to_images(
        spark, legacy_standard_hash, [square, near_square, wide, small]
    )
    assert results[1]["hash"] == single_precision_hash(
        _fixed_point_thumbnail(near_square)
    ) and results[2:] == [None, None]
    assert slow.distance(results[1]["hash"], slow.standard_hash(near_square)) <= 4
    assert slow.distance(results[1]["hash"], results[0]["hash"]) <= 4


def test_only_fast_hash_applies_exif_orientation(spark):
    image = random_image(90, 70, 1).repeat(3, axis=2)
    files = [
        (str(orientation), encode_png(image, eXIf=make_exif(orientation)))
        for orientation in range(1, 9)
    ]
    expected = [
        (name, "fast", slow.fast_hash(slow.upright(image, int(name))))
        for name, _ in files
    ]
    expected += [(name, "standard", single_precision_hash(image)) for name, _ in files]
    assert_same_rows(
        hash_files_as_legacy(make_df(spark, files, FILE_SCHEMA)).select(
            "img_path", "profile", "hash"
        ),
        expected,
    )


def test_approximate_hashes_are_not_marked_stable(spark):
    tall_image = random_image(2048, 70)
    files = {
        "reduced": encode_jpeg(spark, tall_image),
        "full": encode_jpeg(spark, tall_image[1:]),
        "lossless": encode_png(tall_image),
    }
    files["inks"] = encode_cmyk_jpeg(spark, random_image(70, 70, 4))
    approximate_df = hash_files_as_legacy(
        make_df(spark, files.items(), FILE_SCHEMA)
    ).filter("status = 'approximate'")
    expected = [
        ("reduced", "standard", 64),
        ("inks", "standard", 64),
        ("inks", "fast", 64),
    ]
    assert_same_rows(
        approximate_df.selectExpr("img_path", "profile", "length(hash)"), expected
    )


@pytest.fixture
def old_list(spark, tmp_path) -> tuple:
    """Return a synthetic image folder and a hash list from both legacy hashers, including some invalid entries."""
    portrait = random_image(90, 70, 1).repeat(3, axis=2)
    black = np.zeros((9, 9, 3), np.uint8)
    palette_png = build_png_file(
        9,
        9,
        8,
        3,
        [row.tobytes() for row in random_image(9, 9, 1)],
        PLTE=random_image(1, 256).tobytes(),
    )
    files = {
        "a": encode_png(portrait, eXIf=make_exif(8)),
        "black": encode_png(black),
        "palette": palette_png,
        "cut": encode_png(portrait)[:50],
    }
    compiled_hash = single_precision_hash(portrait)
    fast_hash = slow.fast_hash(slow.upright(portrait, 8))
    entries = [
        ("a", compiled_hash),
        ("./a", slow.to_bit_text(fast_hash)),
        ("black", "0" * 64),
        ("a", slow.standard_hash(portrait)),
    ]
    entries += [
        ("palette", fast_hash),
        ("cut", fast_hash),
        ("gone", fast_hash),
        ("a", "garbled"),
    ]
    rows = [(row_number, *entry) for row_number, entry in enumerate(entries)]
    return write_folder(tmp_path, files), [
        make_df(spark, rows, "number int, img_path string, hash string")
    ]


def test_verification_identifies_matching_legacy_hasher(spark, old_list):
    result = verify_legacy_lists(spark, *old_list)
    expected = [
        ("a", "match", "compiled"),
        ("a", "match", "fast"),
        ("black", "match", "fast"),
        ("a", "mismatch", None),
    ]
    expected += [
        ("palette", "mismatch", None),
        ("cut", "unreadable", None),
        ("gone", "missing", None),
    ]
    status_df = result.files.orderBy("number").select("img_path", "status", "hasher")
    assert collect_rows(status_df) == [*expected, ("a", "bad_hash", None)]
    assert (
        result.matches_by_hasher == {"compiled": 1, "fast": 2}
        and result.counts["match"] == 3
        and not result.passed
    )
    assert verify_legacy_lists(
        spark, *old_list, hasher="compiled"
    ).matches_by_hasher == {"compiled": 2}
    with pytest.raises(VerificationError):
        verify_legacy_lists(spark, *old_list, strict=True)
    with pytest.raises(ValueError, match="Unknown legacy hasher"):
        verify_legacy_lists(spark, *old_list, hasher="standard")


@pytest.mark.parametrize(
    ("hasher", "statuses"),
    [
        (LEGACY_COMPILED, "match mismatch match mismatch unsupported"),
        (LEGACY_FAST, "mismatch match match mismatch mismatch"),
    ],
)
def test_verify_lists_supports_both_legacy_profiles(spark, old_list, hasher, statuses):
    rows = verify_lists(spark, *old_list, hasher).files.orderBy("number").collect()
    assert [row.status for row in rows] == [
        *statuses.split(),
        "unreadable",
        "missing",
        "bad_hash",
    ]


def test_legacy_profiles_have_fixed_sizes_and_can_drop_unsupported_files(spark):
    files_df = make_df(
        spark,
        [
            ("grey", encode_png(random_image(9, 9, 1))),
            ("colour", encode_png(random_image(9, 9))),
        ],
        FILE_SCHEMA,
    )
    assert [
        row.img_path for row in hash_files(files_df, LEGACY_COMPILED, "drop").collect()
    ] == ["colour"]
    with pytest.raises(ValueError, match="fixed hash_size and max_side"):
        Hasher("legacy-fast", max_side=100)
