"""Parameter sweeps that hash each image under multiple settings, reading its pixels once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, map_from_arrays

from pixelkin.functions.hashing import Hasher
from pixelkin.functions.images import thumbnail_side
from pixelkin.operators.hashing import hash_images_multi

# Default sweep values: hash side lengths in bits, and maximum image side lengths in pixels.
HASH_SIZES = (2, 4, 6, 8, 10, 12, 15)
MAX_SIDES = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 120, 140, 160, 180, 200)


def _explode_settings(name: str, settings: Sequence[int]) -> Column:
    return explode(map_from_arrays(lit(list(settings)), "hashes")).alias(name, "hash")


def sweep_hash_sizes(images: DataFrame, sizes: Sequence[int] = HASH_SIZES) -> DataFrame:
    """Return a row with ``hash_size`` and ``hash`` per valid image and size. All sizes share one transform."""
    hashed = hash_images_multi(images, [Hasher(hash_size=size) for size in sizes])
    return hashed.select("*", _explode_settings("hash_size", sizes)).drop("hashes")


def sweep_max_sides(images: DataFrame, sides: Sequence[int] = MAX_SIDES) -> DataFrame:
    """Return a row with ``max_side``, thumbnail ``height`` and ``width``, and ``hash`` per valid image and size limit."""
    with_dims = images.selectExpr("*", "image.height", "image.width")
    hashed = hash_images_multi(with_dims, [Hasher(max_side=side) for side in sides])
    longest_side = greatest("height", "width")
    max_side = col("max_side")
    thumbnail_dims = [
        thumbnail_side(col(side), longest_side, max_side).alias(side)
        for side in ("height", "width")
    ]
    other_cols = [name for name in images.columns if name != "image"]
    return hashed.select("*", _explode_settings("max_side", sides)).select(
        *other_cols, "max_side", *thumbnail_dims, "hash"
    )
