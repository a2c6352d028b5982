"""Operators for hashing DataFrames of decoded images, encoded files and file names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import BinaryType, IntegerType, StructType

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.functions.decoding import (
    decode_capped,
    decode_image,
    exif_orientation,
    image_header,
)
from pixelkin.functions.encoding import hash_distance
from pixelkin.functions.hashing import (
    FAST_FILE,
    LEGACY_COMPILED,
    LEGACY_FAST,
    LEGACY_PROFILES,
    STANDARD,
    Hasher,
    image_hash,
    image_hashes,
)
from pixelkin.functions.images import (
    image_status,
    is_valid_image,
    mean_level,
    thumbnail,
    apply_exif_orientation,
)
from pixelkin.functions.legacy import (
    REDUCED_JPEG_SIDE,
    legacy_hashes,
    legacy_standard_hash,
)
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, configure_python_workers
from pixelkin.sources.folders import read_files, to_relative_path

# How to handle a row that cannot be hashed: keep it with a null hash, drop it, or fail the job.
OnError = Literal["keep", "drop", "fail"]

# Larger images are processed in bands and never held fully in memory. A band uses up to four bytes per pixel.
BAND_PIXELS = 1 << 26

# The legacy compiled hasher reads pixels as stored, and fails unless they have at least three channels.
_NO_COLOUR_MODES = ("grey", "palette")

_IMAGE_FIELDS = {
    "height": IntegerType(),
    "width": IntegerType(),
    "nchannels": IntegerType(),
    "data": BinaryType(),
}


def require_image_column(images: DataFrame, column: str = "image") -> None:
    """Raise ``TypeError`` unless ``column`` is a struct with the fields required for hashing."""
    schema = images.schema[column].dataType if column in images.columns else None
    fields = (
        {field.name.lower(): field.dataType for field in schema}
        if isinstance(schema, StructType)
        else {}
    )
    missing = [
        f"{name} {dtype.simpleString()}"
        for name, dtype in _IMAGE_FIELDS.items()
        if fields.get(name) != dtype
    ]
    if missing:
        raise TypeError(
            f"Column {column!r} is not an image struct: it lacks {', '.join(missing)}"
        )


def _apply_error_policy(
    df: DataFrame, is_valid: Column, on_error: OnError, error_message: Column
) -> DataFrame:
    if on_error == "drop":
        return df.filter(is_valid)
    if on_error == "fail":
        return df.filter(assert_true(is_valid, error_message).isNull())
    raise ValueError(f"on_error must be 'keep', 'drop' or 'fail', not {on_error!r}")


def check_images(images: DataFrame, column: str = "image") -> DataFrame:
    """Add ``status`` (see :func:`~pixelkin.functions.images.image_status`) and, if ``ok``, the ``pixels`` count."""
    require_image_column(images, column)
    pixel_count = expr(
        f"if(status = 'ok', bigint(`{column}`.height) * `{column}`.width, NULL)"
    )
    return images.withColumn("status", image_status(column)).withColumn(
        "pixels", pixel_count
    )


def hash_images(
    images: DataFrame,
    hasher: Hasher = STANDARD,
    on_error: OnError = "keep",
    column: str = "image",
) -> DataFrame:
    """Replace the image column with its ``hash``. Runs in a single stage, so pixel data is never shuffled."""
    require_image_column(images, column)
    if on_error != "keep":
        status = image_status(column)
        images = _apply_error_policy(
            images, status == "ok", on_error, concat(lit("Invalid image: "), status)
        )
    return images.withColumn("hash", image_hash(column, hasher)).drop(column)


def hash_images_multi(
    images: DataFrame, hashers: Sequence[Hasher], column: str = "image"
) -> DataFrame:
    """Filter to valid images and replace the image column with ``hashes``, an array with one hash per hasher."""
    require_image_column(images, column)
    return (
        images.filter(is_valid_image(column))
        .withColumn("hashes", image_hashes(column, hashers))
        .drop(column)
    )


def _with_decoded_image(
    files: DataFrame, image: Column, on_error: OnError
) -> DataFrame:
    df = files.withColumn("image", with_pushdown_barrier(image))
    within_limit = expr("image IS NULL OR image.nchannels IS NOT NULL")
    df = _apply_error_policy(
        df,
        within_limit,
        "fail",
        expr("'Picture too large for a Spark value: ' || img_path"),
    )
    if on_error == "keep":
        return df
    return _apply_error_policy(
        df, expr("image IS NOT NULL"), on_error, expr("'Unreadable file: ' || img_path")
    )


def decode_files(files: DataFrame, on_error: OnError = "keep") -> DataFrame:
    """Decode the ``content`` of ``(img_path, content)`` rows and replace it with ``image``, null if unreadable.

    A complete image with more than 2 GB of pixel data is not corrupt, so it fails the job and reports its path.
    """
    return _with_decoded_image(
        files, decode_image("content", files.sparkSession), on_error
    ).drop("content")


def _decode_for_hashing(
    files: DataFrame, hasher: Hasher, on_error: OnError, band_pixels: int
) -> DataFrame:
    """Add ``image`` and ``_sides``, its height and width after ``_orientation`` is applied.

    An image larger than one band is resized during decoding, as ``hasher`` would resize it.
    This resize commutes with applying the orientation.
    """
    max_side = None if hasher.profile in LEGACY_PROFILES else hasher.max_side
    swaps_axes = col("_orientation") > 4
    options = {
        "squared": hasher.profile == "fast",
        "band_pixels": band_pixels,
        "spark": files.sparkSession,
    }
    capped_df = files.withColumn(
        "_whole",
        with_pushdown_barrier(
            decode_capped("content", max_side, sideways=swaps_axes, **options)
        ),
    )
    size = col("_whole.height"), col("_whole.width")
    oriented_size = when(swaps_axes, array(*reversed(size))).otherwise(array(*size))
    decoded_df = _with_decoded_image(capped_df, col("_whole.image"), on_error)
    return decoded_df.withColumn(
        "_sides", when(isnotnull("image"), oriented_size)
    ).drop("_whole")


def describe_decoded(decoded: DataFrame) -> DataFrame:
    """Summarize ``(img_path, image)`` rows by dimensions, mean level and pixel digest, dropping the pixel data."""
    return decoded.withColumn("mean_level", mean_level("image")).selectExpr(
        "img_path",
        "image IS NOT NULL AS readable",
        "image.height",
        "image.width",
        "image.nchannels",
        "mean_level",
        "sha2(image.data, 256) AS data_sha256",
    )


def hash_files(
    files: DataFrame,
    hasher: Hasher = STANDARD,
    on_error: OnError = "keep",
    *,
    upright: bool = False,
    band_pixels: int = BAND_PIXELS,
) -> DataFrame:
    """Replace ``content`` with ``status`` (``ok`` or ``unreadable``), ``height``, ``width`` and ``hash``.

    With ``upright``, each image's EXIF orientation is applied first and added as ``orientation``, and the
    dimensions are those of the oriented image. ``band_pixels`` bounds memory and does not affect the result.
    The ``legacy-fast`` profile always applies the orientation, and ``legacy-compiled`` marks some files
    as ``unsupported``.
    """
    spark = files.sparkSession
    auto_orient = upright or hasher == LEGACY_FAST
    # In a streaming query, the session that processes these rows may not be the active session.
    configure_python_workers(spark)
    orientation_df = files.withColumn(
        "_orientation", exif_orientation("content", spark) if auto_orient else lit(1)
    )
    decoded_df = _decode_for_hashing(orientation_df, hasher, on_error, band_pixels)
    is_readable = isnotnull("image")
    hash_col = image_hash(
        apply_exif_orientation("image", "_orientation") if auto_orient else "image",
        hasher,
    )
    status = lit("ok")
    if hasher == LEGACY_COMPILED:
        is_unsupported = image_header("content", spark)["colours"].isin(
            *_NO_COLOUR_MODES
        )
        decoded_df = decoded_df.withColumn(
            "_hash",
            with_pushdown_barrier(when(is_unsupported, None).otherwise(hash_col)),
        )
        hash_col = col("_hash")
        status = expr("if(_hash IS NULL, 'unsupported', 'ok')")
        if on_error != "keep":
            decoded_df = _apply_error_policy(
                decoded_df,
                hash_col.isNotNull(),
                on_error,
                expr("'Unsupported picture: ' || img_path"),
            )
    output_cols = {"status": when(is_readable, status).otherwise("unreadable")}
    if upright:
        output_cols["orientation"] = when(is_readable, col("_orientation"))
    output_cols |= {
        "height": col("_sides")[0],
        "width": col("_sides")[1],
        "hash": hash_col,
    }
    return decoded_df.withColumns(output_cols).drop(
        "content", "image", "_orientation", "_sides", "_hash"
    )


def with_legacy_hashes(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``readable`` and the ``fast`` and ``standard`` legacy hash results.

    See :mod:`pixelkin.functions.legacy`. A result is null if that hasher produces none. Each result gains an
    ``approximate`` field, true where the legacy tool decoded different pixels: for CMYK files, formats other than
    JPEG and PNG, and JPEG files read at a reduced scale.
    """
    decoded_df = decode_files(
        files.withColumn("header", image_header("content", files.sparkSession))
    )
    hashed_df = decoded_df.withColumn(
        "hashes", legacy_hashes("image", "header.orientation")
    )
    decoder_differs = expr("nvl(header.colours, 'cmyk') = 'cmyk'")
    is_downscaled = expr(
        f"header.format <=> 'jpeg' AND greatest(image.height, image.width) >= {REDUCED_JPEG_SIDE}"
    )
    standard = when(col("header.colours").isin(*_NO_COLOUR_MODES), None).otherwise(
        col("hashes.standard")
    )
    return hashed_df.select(
        *files.drop("content").columns,
        expr("image IS NOT NULL AS readable"),
        col("hashes.fast").withField("approximate", decoder_differs).alias("fast"),
        standard.withField("approximate", decoder_differs | is_downscaled).alias(
            "standard"
        ),
    )


def hash_files_as_legacy(files: DataFrame) -> DataFrame:
    """Return one row per file and profile with the hash from :func:`with_legacy_hashes` and its reliability.

    ``status`` is the first that applies: ``unreadable``; ``unsupported`` where the legacy standard hasher has no
    defined result (landscape thumbnails, greyscale and palette images); ``approximate``; ``doubtful`` if any bit
    is uncertain; otherwise ``stable``.
    """
    status = """CASE WHEN NOT readable THEN 'unreadable' WHEN result IS NULL THEN 'unsupported'
                     WHEN result.approximate THEN 'approximate'
                     WHEN result.doubtful_bits > 0 THEN 'doubtful' ELSE 'stable' END AS status"""
    unpivoted_df = with_legacy_hashes(files).unpivot(
        ["img_path", "readable"], ["fast", "standard"], "profile", "result"
    )
    return unpivoted_df.selectExpr(
        "img_path", "profile", status, "result.hash", "result.doubtful_bits"
    )


def map_legacy_hashes(images: DataFrame) -> DataFrame:
    """Map each valid image's legacy standard hash to its current one.

    Returns ``(image_id, status, legacy_hash, hash, distance)``. Both hashes are computed from the current thumbnail.
    ``status`` is ``ok``, or ``grey`` or ``landscape`` when there is no legacy hash.
    """
    status = "CASE WHEN small.nchannels = 1 THEN 'grey' WHEN small.width > small.height THEN 'landscape' ELSE 'ok' END"
    thumbnails_df = images.filter(is_valid_image("image")).select(
        "image_id", with_pushdown_barrier(thumbnail("image")).alias("small")
    )
    hash_cols = legacy_standard_hash("small")["hash"].alias("legacy_hash"), image_hash(
        "small"
    ).alias("hash")
    mapping_df = thumbnails_df.select(
        "image_id", expr(status).alias("status"), *hash_cols
    )
    return mapping_df.withColumn("distance", hash_distance("legacy_hash", "hash"))


def describe_named_files(
    names: DataFrame,
    folder: str,
    describe: Callable[[DataFrame], DataFrame],
    column: str = "img_names",
    absolute: bool = False,
) -> DataFrame:
    """Enrich file names with the ``status`` and other columns that ``describe`` derives from ``(img_path, content)``.

    Names are resolved by :func:`~pixelkin.sources.folders.to_relative_path` and marked ``missing`` if no file matches.
    Paths are deduplicated so that each referenced file is opened only once, and the folder is never listed.
    """
    keyed_df = names.withColumn(
        "_path", to_relative_path(names.sparkSession, column, folder, absolute)
    )
    paths_df = keyed_df.selectExpr("_path AS img_path").dropna().distinct()
    files_df = read_files(paths_df, folder).filter("content IS NOT NULL")
    metadata_df = materialize(
        describe(files_df).withColumnRenamed("img_path", "_path"), "described"
    )
    return (
        join_lookup(keyed_df, metadata_df, ["_path"], "left")
        .drop("_path")
        .fillna({"status": "missing"})
    )


def hash_named_files(
    names: DataFrame,
    folder: str,
    hasher: Hasher = FAST_FILE,
    column: str = "img_names",
    absolute: bool = False,
) -> DataFrame:
    """Add the ``status`` and ``hash`` from :func:`hash_files` to file names, using :func:`describe_named_files`."""

    def compute_hashes(files: DataFrame) -> DataFrame:
        return hash_files(files, hasher).select("img_path", "status", "hash")

    return describe_named_files(names, folder, compute_hashes, column, absolute)
