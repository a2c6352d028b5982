"""Tests for EXIF orientation handling, using synthetic camera files, some with deliberately corrupted metadata."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest

from pixelkin.functions.decoding import exif_orientation, image_header
from pixelkin.functions.hashing import STANDARD
from pixelkin.functions.images import apply_exif_orientation
from pixelkin.jobs import folders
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
    insert_jpeg_segment,
    write_folder,
)


def read(spark, function, contents: list[bytes | None]) -> list:
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, zip(contents), "content binary").select(function("content"))
        )
    ]


def test_apply_exif_orientation_handles_valid_and_out_of_range_values(spark):
    source_image = random_image(3, 5, 4)
    oriented_df = make_image_df(spark, [source_image] * 10 + [None]).select(
        apply_exif_orientation("image", "image_id")
    )
    *actual, invalid = (
        slow.image_to_array(image) for (image,) in collect_rows(oriented_df)
    )
    for orientation, pixels in enumerate(actual):
        np.testing.assert_array_equal(
            pixels, slow.upright(source_image, orientation), strict=True
        )
    assert invalid is None


@pytest.mark.parametrize("order", "<>")
def test_reads_orientation_from_jpeg_and_png_in_both_byte_orders(spark, order):
    jpeg = encode_jpeg(spark, random_image(8, 8))
    blocks = [make_exif(value, order) for value in range(10)]
    files = [insert_jpeg_segment(jpeg, b"Exif\0\0" + block) for block in blocks] + [
        encode_png(random_image(8, 8), eXIf=b) for b in blocks
    ]
    assert read(spark, exif_orientation, files) == [1, *range(1, 9), 1] * 2


def test_reads_only_top_level_exif_metadata(spark):
    jpeg = encode_jpeg(spark, random_image(8, 8))
    png = encode_png(random_image(8, 8))
    exif_payload = b"Exif\0\0" + make_exif(6)
    tagged_jpeg = insert_jpeg_segment(jpeg, exif_payload)
    exif_chunk = encode_png(random_image(8, 8), eXIf=make_exif(6))[33:][
        : 12 + len(make_exif(6))
    ]
    cases = [
        (insert_jpeg_segment(tagged_jpeg, b"http://ns.adobe.com/xap/1.0/\0<x/>"), 6),
        (
            insert_jpeg_segment(
                tagged_jpeg,
                insert_jpeg_segment(jpeg, b"Exif\0\0" + make_exif(3)),
                marker=0xE2,
            ),
            6,
        ),
        (tagged_jpeg[:2] + b"\xff\xff" + tagged_jpeg[2:], 6),
        (png[:-12] + exif_chunk + png[-12:], 6),
        (insert_jpeg_segment(jpeg, tagged_jpeg, marker=0xE2), 1),
        (insert_jpeg_segment(jpeg, exif_payload, marker=0xFE), 1),
        (jpeg + tagged_jpeg, 1),
        (encode_png(random_image(8, 8), tEXt=b"note\0" + exif_chunk), 1),
        (png + exif_chunk, 1),
    ]
    assert read(spark, exif_orientation, [file for file, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_corrupt_metadata_defaults_to_upright_without_raising(spark):
    block, rng = make_exif(6, ">"), random.Random(0)
    corrupt_blocks = [block[:length] for length in range(len(block) - 4)] + [
        b"XX" + block[2:]
    ]
    corrupt_blocks += [
        block[:4] + struct.pack(">I", offset) + block[8:]
        for offset in (9_999, 2**31, 2**32 - 1)
    ]
    assert set(
        read(
            spark,
            exif_orientation,
            [encode_png(random_image(4, 4), eXIf=body) for body in corrupt_blocks]
            + [None, b""],
        )
    ) == {1}

    files = [
        encode_png(random_image(4, 4), eXIf=block),
        insert_jpeg_segment(
            encode_jpeg(spark, random_image(4, 4)), b"Exif\0\0" + block
        ),
    ]
    corrupt_files = [file[:length] for file in files for length in range(90)]
    for file in files * 500:
        position = rng.randrange(80)
        corrupt_files.append(
            file[:position]
            + rng.choice([b"\xff" * 4, b"\0" * 4, rng.randbytes(4)])
            + file[position + 4 :]
        )
    assert set(read(spark, exif_orientation, corrupt_files)) <= set(range(1, 9))


def test_image_header_reports_format_and_colour_model(spark):
    files = [encode_png(random_image(4, 4, channels)) for channels in (1, 3, 4)] + [
        build_png_file(1, 1, 8, 3, [b"\0"], PLTE=b"abc")
    ]
    files += [
        encode_jpeg(spark, random_image(8, 8, 1)),
        encode_jpeg(spark, random_image(8, 8)),
        encode_cmyk_jpeg(spark, random_image(8, 8, 4)),
        b"<html>",
    ]
    actual = [
        header and f"{header['format']} {header['colours']}"
        for header in read(spark, image_header, files)
    ]
    assert actual == [
        "png grey",
        "png rgb",
        "png rgb",
        "png palette",
        "jpeg grey",
        "jpeg rgb",
        "jpeg cmyk",
        None,
    ]


def test_hash_camera_folder_applies_orientation_before_hashing(spark, tmp_path):
    # Only the width exceeds the size limit, so the image is resized only when rotated by 90 or 270 degrees.
    image = random_image(40, 600)
    files = {
        f"{value}.png": encode_png(image, eXIf=make_exif(value)) for value in range(10)
    }
    files |= {
        "bare": encode_png(image),
        "damaged.jpg": encode_png(image, eXIf=make_exif(6)[:20]),
        "cut.jpg": files["6.png"][:90],
    }
    folder = write_folder(tmp_path / "camera", files)
    output = str(tmp_path / "out")

    def make_expected_row(name: str, orientation: int) -> tuple:
        oriented = slow.upright(image, orientation)
        return (
            name,
            "ok",
            orientation,
            *oriented.shape[:2],
            slow.fast_file_hash(oriented),
        )

    expected = [
        make_expected_row(f"{value}.png", value if 1 <= value <= 8 else 1)
        for value in range(10)
    ]
    expected += [
        make_expected_row("bare", 1),
        make_expected_row("damaged.jpg", 1),
        ("cut.jpg", "unreadable", None, None, None, None),
    ]
    actual = folders.hash_camera_folder(spark, folder, output)
    assert_same_rows(
        actual.select("img_path", "status", "orientation", "height", "width", "hash"),
        expected,
    )
    assert collect_rows(folders.get_unreadable_table(spark, output).read()) == [
        ("cut.jpg", "unreadable")
    ]


def test_exif_tagged_jpeg_matches_rotated_copy(spark, tmp_path):
    image = random_image(6, 9).repeat(16, axis=0).repeat(16, axis=1)
    files = {
        "camera.jpg": insert_jpeg_segment(
            encode_jpeg(spark, image), b"Exif\0\0" + make_exif(6)
        ),
        "edited.jpg": encode_jpeg(spark, slow.upright(image, 6)),
    }
    folder = write_folder(tmp_path / "camera", files)
    oriented_rows = folders.hash_camera_folder(
        spark, folder, str(tmp_path / "upright"), hasher=STANDARD
    ).collect()
    unoriented_rows = folders.hash_folder(
        spark, folder, str(tmp_path / "stored")
    ).collect()
    assert (
        slow.distance(*(row.hash for row in oriented_rows))
        <= 8
        < 90
        < slow.distance(*(row.hash for row in unoriented_rows))
    )
