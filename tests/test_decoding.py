"""Tests for image decoding. All files are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from pixelkin.functions import kernels
from pixelkin.functions.decoding import decode_image, decode_resized
from pixelkin.functions.hashing import FAST, FAST_FILE, STANDARD, Hasher
from pixelkin.operators.hashing import hash_files
from tests import brute_force as slow
from tests.support import (
    encode_jpeg,
    encode_cmyk_jpeg,
    make_exif,
    make_df,
    random_image,
    encode_png,
    build_png_file,
    collect_rows,
    read_stored_rows,
)


def decode(spark, contents: list[bytes | None]) -> list[np.ndarray | None]:
    images = collect_rows(
        make_df(spark, zip(contents), "content binary").select(decode_image("content"))
    )
    return [slow.image_to_array(image) for (image,) in images]


def test_decodes_png_colour_types_and_bit_depths(spark):
    grey = random_image(5, 8, 1)
    colour = random_image(5, 8, 3)
    alpha = random_image(5, 8, 4)
    palette = random_image(1, 256, 3)[0]
    opacity = random_image(1, 256, 1, seed=1)[0]
    indices = grey[..., 0]

    def make_png(
        depth: int, colour_type: int, samples: np.ndarray, **chunks: bytes
    ) -> bytes:
        return build_png_file(
            5, 8, depth, colour_type, [row.tobytes() for row in samples], **chunks
        )

    cases = [
        *((encode_png(image), image) for image in (grey, colour, alpha)),
        (make_png(8, 3, grey, PLTE=palette.tobytes()), palette[indices][..., ::-1]),
        (
            make_png(8, 3, grey, PLTE=palette.tobytes(), tRNS=opacity.tobytes()),
            np.hstack([palette[:, ::-1], opacity])[indices],
        ),
        (make_png(8, 4, alpha[..., 2:]), alpha[..., [2, 2, 2, 3]]),
        (make_png(1, 0, np.packbits(indices > 127, axis=1)), grey // 128 * 255),
        (make_png(16, 0, grey.repeat(2, axis=2)), grey),
        (make_png(16, 2, colour[..., ::-1].repeat(2, axis=2)), colour),
    ]
    for actual, (_, expected) in zip(
        decode(spark, [content for content, _ in cases]), cases, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_sample_png_files_decode_exactly(spark, data_dir):
    contents = [
        row["content"]
        for row in read_stored_rows(data_dir, "image_files")
        if row["content"][-8:-4] == b"IEND"
    ]
    assert len(contents) > 20
    for actual, content in zip(decode(spark, contents), contents, strict=True):
        np.testing.assert_array_equal(actual, slow.decode_png(content), strict=True)


def test_jpeg_preserves_colours_and_most_hash_bits(spark):
    originals = [
        random_image(12, 12, channels).repeat(16, axis=0).repeat(16, axis=1)[5:, 3:]
        for channels in (1, 3)
    ]
    for decoded, original in zip(
        decode(spark, [encode_jpeg(spark, image) for image in originals]), originals
    ):
        assert decoded.shape == original.shape
        assert np.abs(decoded.astype(int) - original).mean() < 12
        assert (
            slow.distance(slow.standard_hash(decoded), slow.standard_hash(original))
            <= 16
        )


def test_truncated_files_are_unreadable(spark):
    jpeg = encode_jpeg(spark, random_image(8, 8))
    png = encode_png(random_image(8, 8))
    truncated = [jpeg[:length] for length in range(len(jpeg) - 2)] + [
        png[:length] for length in range(200)
    ]
    assert all(image is None for image in decode(spark, truncated))


def test_non_image_and_malformed_files_are_unreadable(spark):
    malformed_png = build_png_file(100_000, 100_000, 8, 2, [b"123"])
    assert (
        decode(
            spark, [None, b"<html>Not found</html>", b"\0" * 99, b"BM", malformed_png]
        )
        == [None] * 5
    )


def make_black_png(side: int, colour_type: int, depth: int, **chunks: bytes) -> bytes:
    return build_png_file(
        side, side, depth, colour_type, [bytes(-(-side * depth // 8))] * side, **chunks
    )


def test_large_image_is_readable_unless_truncated(spark):
    png = make_black_png(16_385, colour_type=0, depth=8)
    files_df = make_df(
        spark,
        [("whole", png), ("cut", png[: len(png) // 2])],
        "img_path string, content binary",
    )
    expected = [
        ("whole", "ok", 16_385, 16_385, "0" * 64),
        ("cut", "unreadable", None, None, None),
    ]
    assert collect_rows(hash_files(files_df, FAST_FILE)) == expected


def test_full_decode_over_spark_value_limit_raises_with_file_name(spark):
    oversized_png = make_black_png(27_000, colour_type=3, depth=1, PLTE=bytes(range(6)))
    with pytest.raises(PySparkException, match="too large for a Spark value: vast.png"):
        hash_files(
            make_df(
                spark, [("vast.png", oversized_png)], "img_path string, content binary"
            ),
            FAST,
        ).collect()


def test_standard_hash_supports_images_over_two_gigabytes(spark):
    # Black and white blocks. The tRNS chunk adds alpha, so the image decodes to four channels of 23,200 x 23,200 pixels.
    blocks = random_image(29, 29, 1)[..., 0] > 127
    side = 23_200
    scanlines = [
        line
        for row in blocks
        for line in [np.packbits(row.repeat(800)).tobytes()] * 800
    ]
    oversized_png = build_png_file(
        side, side, 1, 3, scanlines, PLTE=bytes([0] * 3 + [255] * 3), tRNS=b"\xfe\xfe"
    )
    # Downscaling is linear and separable, so per-block weights give the thumbnail without materialising the pixels.
    weights = kernels.bicubic(
        (np.arange(side) + 0.5) * 512 / side - (np.arange(512)[:, None] + 0.5)
    )
    weights = weights.reshape(512, 29, 800).sum(axis=2) / weights.sum(
        axis=1, keepdims=True
    )
    thumbnail = np.clip(
        weights @ (255 * blocks) @ weights.T + 0.5 + 1e-9, 0, 255
    ).astype(np.uint8)
    actual = hash_files(
        make_df(spark, [("vast.png", oversized_png)], "img_path string, content binary")
    )
    assert collect_rows(actual) == [
        ("vast.png", "ok", side, side, slow.standard_hash(thumbnail[..., None]))
    ]


@pytest.mark.parametrize(
    "shape", [(97, 61, 3), (61, 150, 4), (64, 64, 1), (300, 2, 3), (33, 1, 1)]
)
def test_banded_resize_matches_full_image_resize(spark, shape):
    image = random_image(*shape)
    for bicubic, expected in (
        (True, kernels.thumbnail(image, 32)),
        (False, kernels.square_if_tall(image, 32)),
    ):
        sizes = (list(map(lit, dims[:2])) for dims in (shape, expected.shape))
        resized = decode_resized("content", *sizes, bicubic=bicubic, band_pixels=200)
        ((actual,),) = collect_rows(
            make_df(spark, [(encode_png(image),)], "content binary").select(resized)
        )
        np.testing.assert_array_equal(
            slow.image_to_array(actual), expected, strict=True
        )


@pytest.mark.parametrize("hasher", [STANDARD, FAST_FILE, Hasher("average", 8, 100)])
def test_band_size_does_not_affect_results(spark, hasher):
    images = [random_image(700, 90), random_image(90, 700, 1), random_image(200, 200)]
    contents = [
        encode_png(image, eXIf=make_exif(orientation))
        for image in images
        for orientation in range(1, 9)
    ]
    contents += [encode_jpeg(spark, image) for image in images]
    contents += [
        content[: len(content) * 9 // 10] for content in (contents[0], contents[-3])
    ]
    files_df = make_df(
        spark,
        [(str(i), content) for i, content in enumerate(contents)],
        "img_path string, content binary",
    )
    expected = collect_rows(hash_files(files_df, hasher, upright=True))
    assert (
        collect_rows(hash_files(files_df, hasher, upright=True, band_pixels=9_000))
        == expected
    )
    assert [row[1] for row in expected] == ["ok"] * 27 + ["unreadable"] * 2


def test_progressive_jpeg_matches_baseline_jpeg(spark):
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = random_image(24, 40)
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    encoded = java.io.ByteArrayOutputStream()
    output = imageio.stream.MemoryCacheImageOutputStream(encoded)
    options = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    options.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(output)
    buffered_image = imageio.ImageIO.read(
        java.io.ByteArrayInputStream(encode_png(image))
    )
    writer.write(None, imageio.IIOImage(buffered_image, None, None), options)
    output.close()
    assert b"\xff\xc2" in bytes(encoded.toByteArray())
    np.testing.assert_array_equal(
        *decode(spark, [bytes(encoded.toByteArray()), encode_jpeg(spark, image)])
    )


def test_cmyk_jpeg_is_converted_to_bgr(spark):
    cmyk = random_image(4, 6, 4).repeat(16, axis=0).repeat(16, axis=1)
    expected = (255.0 - cmyk[..., 2::-1]) * (255.0 - cmyk[..., 3:]) / 255
    (actual,) = decode(spark, [encode_cmyk_jpeg(spark, cmyk)])
    np.testing.assert_allclose(actual, expected, atol=3)
