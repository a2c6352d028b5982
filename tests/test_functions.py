"""Tests for column functions: known values, edge-case shapes, and physical plans."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import array_repeat, col, expr, lit, transform

from pixelkin.functions import encoding, images, kernels, planes
from pixelkin.functions.hashing import (
    FAST,
    FAST_FILE,
    HASHERS,
    STANDARD,
    Hasher,
    hash_picture,
    image_hash,
)
from pixelkin.functions.sql import register_sql_functions
from pixelkin.operators.hashing import hash_files, hash_images
from tests import brute_force as slow
from tests.support import (
    make_df,
    make_image_df,
    image_value,
    random_image,
    get_physical_plan,
    encode_png,
    random_hash,
    collect_rows,
    write_folder,
)

EDGE_SHAPES = [
    (1, 1),
    (1, 700),
    (700, 1),
    (10, 10),
    (64, 64),
    (65, 193),
    (512, 512),
    (513, 100),
    (100, 513),
    (2, 5000),
]


def make_synthetic_image(image_index: int, height: int, width: int) -> np.ndarray:
    y, x, channel = np.indices((height, width, 3))
    seed = (
        7919 * image_index + 251 * y + 6007 * x + 31 * y * x + 3571 * (2 - channel) + 17
    ) % 65521
    return (seed * seed % 65521 % 240).astype(np.uint8)


def test_hashes_match_known_values():
    assert hash_picture(make_synthetic_image(0, 64, 64), [STANDARD, FAST]) == [
        "1a871885e3ef05a356e0df537d7d475d0351fc86a405870f03f832aba954df32",
        "1b8764ede3eb05e3f6c0cb533d7c471d4351fc868405270e43f832abe954dd22",
    ]
    assert hash_picture(make_synthetic_image(3, 130, 70), [STANDARD, FAST]) == [
        "33c71b9479bd338f5440fea7562a3c5f087cec9e0cbed0fd7059c062343f2049",
        "f566cfa76df8451060c838da0a7bee6a1f6260daf204688bf65d2896acca87b3",
    ]


@pytest.mark.parametrize("channels", [1, 3, 4])
@pytest.mark.parametrize("shape", EDGE_SHAPES, ids=str)
def test_hashes_match_reference_for_edge_shapes(shape, channels):
    image = random_image(*shape, channels)
    reference_fns = [
        slow.standard_hash,
        slow.fast_hash,
        slow.average_hash,
        slow.difference_hash,
        slow.fast_file_hash,
    ]
    assert hash_picture(image, [*HASHERS.values(), FAST_FILE]) == [
        reference_fn(image) for reference_fn in reference_fns
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.integers(1, 150),
    st.sampled_from([1, 3, 4]),
    st.integers(1, 100),
    st.booleans(),
)
def test_resize_matches_reference_at_any_size(
    height, width, channels, max_side, binarize
):
    image = random_image(height, width, channels)
    image = image // 128 * 255 if binarize else image
    assert np.array_equal(
        kernels.thumbnail(image, max_side), slow.thumbnail(image, max_side)
    )
    assert np.array_equal(
        kernels.square_if_tall(image, max_side), slow.square_if_tall(image, max_side)
    )


def test_flat_and_gradient_images_hash_to_zeros():
    flat = np.full((700, 90, 3), 201, np.uint8)
    gradient = np.tile(np.arange(250, dtype=np.uint8)[:, None], (97, 1, 1))
    assert (
        hash_picture(flat, [STANDARD])
        == hash_picture(gradient, [STANDARD])
        == ["0" * 64]
    )


def test_standard_hash_is_brightness_invariant():
    assert hash_picture(make_synthetic_image(1, 96, 96), [STANDARD]) == hash_picture(
        make_synthetic_image(1, 96, 96) + 10, [STANDARD]
    )


@pytest.mark.parametrize(
    "arguments",
    [{"profile": "FAST"}, {"hash_size": 1}, {"hash_size": 17}, {"max_side": 0}],
)
def test_hasher_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="profile|must be"):
        Hasher(**arguments)


def test_chained_stages_match_fused_hashes(spark):
    def grid_to_hash(grid):
        return encoding.bits_to_hash(
            planes.threshold_bits(planes.cosine_coefficients(grid))
        )

    standard_grid = planes.decimate(
        planes.box_blur(images.to_luma(images.thumbnail("image")))
    )
    fast_grid = planes.decimate(
        planes.fixed_blur(
            images.to_luma(images.to_grey(images.square_if_tall("image")))
        ),
        "fast",
    )
    white = np.full((70, 70, 3), 255, np.uint8)
    images_df = make_image_df(
        spark, [None, white, *(random_image(*shape) for shape in EDGE_SHAPES)]
    )
    chained_df = images_df.select(grid_to_hash(standard_grid), grid_to_hash(fast_grid))
    assert collect_rows(chained_df) == collect_rows(
        images_df.select(image_hash("image"), image_hash("image", FAST_FILE))
    )
    assert get_physical_plan(chained_df).count("ArrowEvalPython") == 1


def test_edits_preserve_alpha_channel(spark):
    pixels = np.array([[[0, 250, 100, 7], [1, 2, 3, 250]]], np.uint8)
    edited_df = make_image_df(spark, [pixels]).select(
        *(images.edit_image("image", edit) for edit in images.EDITS)
    )
    actual = {
        edit: slow.image_to_array(image).tolist()
        for edit, image in zip(images.EDITS, collect_rows(edited_df)[0])
    }
    left, right = pixels[0].tolist()
    assert actual == {
        "brighter": [[[10, 255, 110, 7], [11, 12, 13, 250]]],
        "corner": [[[255, 255, 255, 7], [255, 255, 255, 250]]],
        "crop": [[left, right]],
        "half": [[left]],
        "mirror": [[right, left]],
        "turn": [[left], [right]],
    }


def test_stages_match_known_values(spark):
    plane = planes.as_plane(
        lit(3), lit(3), expr("CAST(sequence(10, 90, 10) AS ARRAY<FLOAT>)")
    )
    ascending = expr("CAST(sequence(1, 256) AS ARRAY<DOUBLE>)")
    side_lengths = lit([64, 65, 250, 512])
    cases = [
        (planes.box_blur(plane)["luma"], [10, 15, 25, 25, 30, 40, 55, 60, 70]),
        (
            planes.fixed_blur(plane)["luma"],
            [total / 36 for total in (60, 100, 150, 210, 270, 330, 390, 350, 300)],
        ),
        (transform(side_lengths, planes.blur_window), [1, 2, 4, 8]),
        (transform(side_lengths, planes.blur_half_window), [1, 2, 3, 5]),
        (planes.cosine_coefficients(plane), None),
        (planes.medians(ascending), {"lower": 128, "mean": 128.5}),
        (planes.medians(lit([3.0, 1.0, 8.0])), {"lower": 3, "mean": 3}),
        (encoding.bits_to_hash(planes.threshold_bits(ascending)), "f" * 32 + "0" * 32),
    ]
    columns, expected = zip(*cases)
    assert collect_rows(spark.range(1).select(*columns)) == [expected]


def test_hash_encodings_round_trip(spark):
    hashes = ["0" * 64, "f" * 64, "8" + "0" * 62 + "1", *map(random_hash, range(30))]
    text = encoding.hash_to_bit_text("hash")
    bits = encoding.hash_to_bits("hash")
    words = encoding.hash_words("hash")
    round_trip_cols = (
        encoding.bit_text_to_hash(text),
        encoding.bits_to_hash(bits),
        encoding.words_to_hash(words),
    )
    encodings_df = make_df(spark, zip([*hashes, None]), "hash string").select(
        text, bits, *round_trip_cols
    )
    expected = [
        (slow.to_bit_text(hash), slow.hash_to_bits(hash), hash, hash, hash)
        for hash in hashes
    ]
    assert collect_rows(encodings_df) == [*expected, (None,) * 5]
    assert "Python" not in get_physical_plan(encodings_df)


def test_bits_to_grid_uses_row_major_order(spark):
    bits = slow.hash_to_bits(random_hash(0))
    result_df = make_df(spark, [(bits,)], "bits array<int>").select(
        encoding.bits_to_grid("bits")
    )
    assert collect_rows(result_df) == [(np.reshape(bits, (16, 16)).tolist(),)]


def test_malformed_encodings_return_null(spark):
    # Synthetic bit text, deliberately malformed for this test.
    valid_text = slow.to_bit_text("f" * 64)
    malformed_texts = [
        valid_text[:-1],
        valid_text + "\n",
        valid_text.replace("1 1", "11", 1),
        valid_text.replace("1", "2", 1),
        "[1 " + valid_text[1:],
        "[]",
    ]
    assert set(
        collect_rows(
            make_df(spark, zip(malformed_texts), "text string").select(
                encoding.bit_text_to_hash("text")
            )
        )
    ) == {(None,)}
    truncated_bits = array_repeat(lit(1), 255)
    assert collect_rows(
        spark.range(1).select(
            encoding.bits_to_grid(truncated_bits), encoding.bits_to_hash(truncated_bits)
        )
    ) == [(None, None)]


def test_hamming_distance_of_full_and_short_hashes(spark):
    register_sql_functions(spark)
    pairs = [
        (random_hash(1), random_hash(2)),
        ("0" * 64, "f" * 64),
        ("3", "c"),
        ("1" + "0" * 56, "0" * 56 + "7"),
    ]
    pairs_df = make_df(spark, [*pairs, (None, "3")], "a string, b string")
    result_df = pairs_df.select(
        encoding.hash_distance("a", "b"), expr("hash_distance(a, b)")
    )
    assert collect_rows(result_df) == [
        *((slow.distance(*pair),) * 2 for pair in pairs),
        (None, None),
    ]


def test_sql_functions_decode_and_hash_bytes(spark):
    register_sql_functions(spark)
    files_df = make_df(
        spark, [(encode_png(random_image(9, 9)),), (b"",)], "content binary"
    )
    result_df = files_df.selectExpr(
        "image_hash(decode_image(content), 'fast')", "image_hash(NULL, 'standard')"
    )
    assert collect_rows(result_df) == [
        (slow.fast_hash(random_image(9, 9)), None),
        (None, None),
    ]
    with pytest.raises(PythonException, match="Unknown hash profile 'quick'"):
        files_df.selectExpr("image_hash(decode_image(content), 'quick')").collect()


def test_hash_images_supports_spark_image_data_source(spark, tmp_path):
    folder = write_folder(tmp_path, {"a.png": encode_png(random_image(30, 20))})
    assert collect_rows(hash_images(spark.read.format("image").load(folder))) == [
        (slow.standard_hash(random_image(30, 20)),)
    ]


def test_on_error_modes_for_invalid_images(spark):
    valid_image = image_value(random_image(4, 6))
    invalid_overrides = [
        {"height": None},
        {"height": -4, "width": -6},
        {"nchannels": 2, "width": 9},
        {"data": None},
        {"width": 7},
    ]
    images_df = make_image_df(
        spark,
        [
            valid_image,
            None,
            *({**valid_image, **override} for override in invalid_overrides),
        ],
    )
    expected_hash = slow.standard_hash(random_image(4, 6))
    assert [row[1] for row in collect_rows(hash_images(images_df))] == [
        expected_hash
    ] + [None] * 6
    assert collect_rows(hash_images(images_df, on_error="drop")) == [(0, expected_hash)]
    with pytest.raises(SparkRuntimeException, match="Invalid image: (no_image|bad_)"):
        hash_images(images_df, on_error="fail").collect()
    with pytest.raises(ValueError, match="on_error"):
        hash_images(images_df, on_error="skip")
    with pytest.raises(TypeError, match="lacks data binary"):
        hash_images(images_df.withColumn("image", col("image").dropFields("data")))


def test_hashing_runs_in_one_pass_without_shuffle(spark, data_root):
    images_df = spark.read.parquet(f"{data_root}/sf0.001/pixel_images.parquet")
    plan = get_physical_plan(
        hash_images(images_df, on_error="drop").filter("feed = 'north'").select("hash")
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert (
        "Exchange" not in plan
        and "EqualTo(feed,north)" in plan
        and "loaded_at" not in plan
    )

    files_df = spark.read.parquet(f"{data_root}/sf0.001/image_files.parquet")
    plan = get_physical_plan(
        hash_files(files_df).filter("status = 'ok' AND height > 9")
    )
    assert (
        plan.count("decode_image") == plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )
