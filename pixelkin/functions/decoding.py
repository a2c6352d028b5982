"""Decode JPEG and PNG images from a binary column.

Spark's ``image`` source uses the JDK's image readers, but only on files that it lists itself, and
it skips empty files and names that start with ``.`` or ``_``. ``DecodeImage.java`` exposes the
same readers as a column function, which also works for path tables, samples and streams of bytes. Two
more classes read a file's header and resize very large images during decoding, so encoded bytes are never
sent to Python. All are compiled on first use by the compiler bundled with Spark, so there is no build step.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, coalesce, lit, struct

from pixelkin.functions.batches import IMAGE_TYPE
from pixelkin.runtime import compile_java, once_per_application

# Maps each SQL function name to its Java class and return type.
_JAVA_UDFS = {
    "decode_image": ("DecodeImage", IMAGE_TYPE),
    "decode_image_within": ("DecodeImage$Within", IMAGE_TYPE),
    "decode_image_resized": ("DecodeResized", IMAGE_TYPE),
    "decode_image_capped": (
        "DecodeResized$Capped",
        f"struct<height:int,width:int,image:{IMAGE_TYPE}>",
    ),
    "image_header": (
        "ReadHeader",
        "struct<format:string,colours:string,orientation:int>",
    ),
}

_MAX_SIDE_LENGTH = 2**31 - 1

# Track registration in the session config: cloned sessions inherit it along with the registered functions,
# and reading it does not start a metastore.
_REGISTERED_KEY = "pixelkin.decoder.registered"


@once_per_application
def _get_class_loader(spark: SparkSession) -> JavaObject:
    return compile_java(
        spark,
        __package__,
        ["DecodeImage.java", "DecodeResized.java", "ReadHeader.java"],
    )


def register_decoder(spark: SparkSession) -> None:
    """Register this module's Java UDFs, such as ``decode_image`` and ``image_header``, with the session."""
    if spark.conf.get(_REGISTERED_KEY, None) is None:
        for name, (class_name, return_ddl) in _JAVA_UDFS.items():
            java_udf = (
                _get_class_loader(spark)
                .loadClass(f"pixelkin.{class_name}")
                .newInstance()
            )
            return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_ddl
            )
            spark._jsparkSession.udf().register(name, java_udf, return_type)
        spark.conf.set(_REGISTERED_KEY, "true")


def _call_java_udf(
    name: str, spark: SparkSession | None, *args: Column | str
) -> Column:
    register_decoder(spark or SparkSession.active())
    return call_function(name, *args)


def decode_image(content: Column | str, spark: SparkSession | None = None) -> Column:
    """Decode the image in ``content``. Returns null for null, empty, truncated or unsupported input.

    An image with more than 2 GB of pixel data exceeds Spark's value size limit, so it has dimensions but null data.
    The format is detected from the bytes. Orientation metadata is ignored. ``spark`` is the session that the
    column will be used in, and defaults to the active session.
    """
    return _call_java_udf("decode_image", spark, content)


def decode_within(
    content: Column | str, max_pixels: int, spark: SparkSession | None = None
) -> Column:
    """Like :func:`decode_image`, but read only the dimensions of images larger than ``max_pixels``."""
    return _call_java_udf(
        "decode_image_within", spark, content, lit(max_pixels).cast("bigint")
    )


def decode_resized(
    content: Column | str,
    size: Sequence[Column],
    new_size: Sequence[Column],
    *,
    bicubic: bool,
    band_pixels: int,
    spark: SparkSession | None = None,
) -> Column:
    """Decode an image of ``size`` (height, width) in bands of ``band_pixels``, resizing it to ``new_size``.

    Uses the thumbnail filter if ``bicubic``, otherwise bilinear. The reader restarts from the top of the file for
    each band, so n bands cost about n / 2 full decodes. An image of 2 ** 31 pixels has dimensions but null data.
    """
    options = lit(bicubic), lit(band_pixels).cast("bigint")
    return _call_java_udf(
        "decode_image_resized",
        spark,
        content,
        struct(*size),
        struct(*new_size),
        *options,
    )


def decode_capped(
    content: Column | str,
    max_side: int | None,
    *,
    squared: bool,
    sideways: Column,
    band_pixels: int,
    spark: SparkSession | None = None,
) -> Column:
    """Return ``struct<height, width, image>``: the stored dimensions and the image as in :func:`decode_image`.

    Images larger than ``band_pixels`` are resized as in :func:`decode_resized`: to a thumbnail that fits within
    ``max_side`` or, if ``squared``, to a ``max_side`` square when their height exceeds it. For images stored
    ``sideways``, the stored width is treated as the height.
    """
    side_limit = lit(min(max_side or _MAX_SIDE_LENGTH, _MAX_SIDE_LENGTH))
    return _call_java_udf(
        "decode_image_capped",
        spark,
        content,
        lit(band_pixels).cast("long"),
        side_limit,
        lit(squared),
        sideways,
    )


def image_header(content: Column | str, spark: SparkSession | None = None) -> Column:
    """Return ``struct<format, colours, orientation>`` for a ``jpeg`` or ``png`` file, otherwise null.

    No pixels are decoded. ``colours`` is the stored colour model: ``grey``, ``palette``, ``rgb`` or ``cmyk``.
    ``orientation`` is null if there is no valid EXIF tag.
    """
    return _call_java_udf("image_header", spark, content)


def exif_orientation(
    content: Column | str, spark: SparkSession | None = None
) -> Column:
    """Return the file's EXIF orientation (1 to 8), defaulting to 1 if the tag is missing, corrupt or out of range."""
    return coalesce(image_header(content, spark)["orientation"], lit(1))
