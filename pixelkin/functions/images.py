"""Column functions for images in Spark's image schema. Invalid images produce null."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    octet_length,
    try_multiply,
    when,
)

from pixelkin.functions import kernels
from pixelkin.functions.batches import (
    DOUBLE_OUTPUT,
    IMAGE_OUTPUT,
    IMAGE_MODES,
    PLANE_OUTPUT,
    RGB_OUTPUT,
    map_values,
    oriented_pictures,
    pictures,
)
from pixelkin.functions.columns import as_column

DEFAULT_MAX_SIDE = 512


def image_status(image: Column | str) -> Column:
    """Return ``ok`` or the first validation error: ``no_image``, ``bad_size``, ``bad_channels`` or ``bad_data``."""
    image = as_column(image)
    height = image["height"]
    width = image["width"]
    channels = image["nchannels"]
    has_expected_length = octet_length(image["data"]) == try_multiply(
        height.cast("long") * width, channels
    )
    data_status = when(has_expected_length, "ok").otherwise("bad_data")
    channel_status = when(channels.isin(*IMAGE_MODES), data_status).otherwise(
        "bad_channels"
    )
    return (
        when(image.isNull(), "no_image")
        .when((height >= 1) & (width >= 1), channel_status)
        .otherwise("bad_size")
    )


def is_valid_image(image: Column | str) -> Column:
    return image_status(image) == "ok"


def to_rgb(image: Column | str) -> Column:
    """Convert to ``struct<height, width, rgb>`` with three bytes per pixel. Alpha is dropped, not blended."""

    def reorder_channels(picture: np.ndarray) -> np.ndarray:
        return picture.take([0, 0, 0] if picture.shape[2] == 1 else [2, 1, 0], axis=2)

    return map_values("to_rgb", image, pictures, reorder_channels, RGB_OUTPUT)


def to_grey(image: Column | str) -> Column:
    """Convert to a single-channel greyscale image, rounding luma half up to 8 bits."""
    return map_values(
        "to_grey",
        image,
        pictures,
        lambda picture: kernels.rounded_luma(picture)[..., None],
        IMAGE_OUTPUT,
    )


def to_luma(image: Column | str) -> Column:
    """Convert to a plane of unrounded luma, ``0.299 R + 0.587 G + 0.114 B``."""
    return map_values("to_luma", image, pictures, kernels.luma, PLANE_OUTPUT)


def mean_level(image: Column | str) -> Column:
    """Return the mean pixel value over the grey or colour channels, excluding alpha."""
    return map_values(
        "mean_level",
        image,
        pictures,
        lambda picture: picture[..., :3].mean(),
        DOUBLE_OUTPUT,
    )


def apply_exif_orientation(image: Column | str, orientation: Column | str) -> Column:
    """Flip and rotate the image according to its EXIF ``orientation``. Values other than 2 to 8 are a no-op."""
    with_orientation = as_column(image).withField("orientation", as_column(orientation))
    return map_values(
        "turn_upright",
        with_orientation,
        oriented_pictures,
        lambda pair: kernels.upright(*pair),
        IMAGE_OUTPUT,
    )


def _validate_side(side: int) -> int:
    if side < 1:
        raise ValueError(f"A picture side must be at least 1, not {side}")
    return side


def thumbnail(image: Column | str, max_side: int = DEFAULT_MAX_SIDE) -> Column:
    """Downscale to fit ``max_side`` with an antialiased bicubic filter. Preserves aspect ratio and never upscales."""
    resize = partial(kernels.thumbnail, max_side=_validate_side(max_side))
    return map_values("thumbnail", image, pictures, resize, IMAGE_OUTPUT)


def thumbnail_side(side: Column, longest_side: Column, max_side: Column) -> Column:
    """Compute the length of one side after :func:`thumbnail`, without reading any pixels."""
    scaled_side = call_function(
        "div",
        side.cast("long") * max_side * 2 + longest_side,
        longest_side.cast("long") * 2,
    )
    return when(longest_side <= max_side, side).otherwise(
        greatest(scaled_side.cast("int"), lit(1))
    )


def square_if_tall(image: Column | str, side: int = DEFAULT_MAX_SIDE) -> Column:
    """Resize bilinearly to ``side x side`` if the height exceeds ``side``. The width is not checked."""
    resize = partial(kernels.square_if_tall, side=_validate_side(side))
    return map_values("square_if_tall", image, pictures, resize, IMAGE_OUTPUT)


def _brighten(picture: np.ndarray) -> np.ndarray:
    edited = np.minimum(picture, 245) + np.uint8(10)
    edited[..., 3:] = picture[..., 3:]
    return edited


def _whiten_corner(picture: np.ndarray) -> np.ndarray:
    edited = picture.copy()
    edited[:4, :4, :3] = 255
    return edited


def _crop(picture: np.ndarray) -> np.ndarray:
    return picture[
        tuple(slice(side // 20, side - side // 20) for side in picture.shape[:2])
    ]


EDITS = {
    "brighter": _brighten,
    "corner": _whiten_corner,
    "crop": _crop,
    "half": lambda picture: picture[::2, ::2],
    "mirror": np.fliplr,
    "turn": partial(np.rot90, k=-1),
}


def get_edit_function(edit: str) -> Callable[[np.ndarray], np.ndarray]:
    if edit not in EDITS:
        raise ValueError(f"Unknown edit {edit!r}; choose from {', '.join(EDITS)}")
    return EDITS[edit]


def edit_image(image: Column | str, edit: str) -> Column:
    """Apply one of the common edits used to evaluate the robustness of a perceptual hash.

    ``brighter`` adds 10 to each pixel value, ``corner`` whitens the top-left 4 x 4 pixels, ``crop`` trims
    5% from every edge, ``half`` keeps every second row and column, ``mirror`` flips horizontally, and
    ``turn`` rotates 90 degrees clockwise.
    """
    return map_values(
        "edit_image", image, pictures, get_edit_function(edit), IMAGE_OUTPUT
    )
