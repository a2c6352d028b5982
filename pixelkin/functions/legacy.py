"""Hashes that emulate older single-machine tools, using fixed-point and single-precision arithmetic.

The regular profiles use exact arithmetic and correct geometry, so their bits differ from those tools'.
Use these functions for datasets whose stored hashes must not change. They follow the published
integer formulas of OpenCV 4 and Pillow 8, but have not been tested against either: validate a sample of
stored hashes before relying on them. Pillow decodes JPEG files of 2,048 pixels or more at a reduced
scale, which is only approximated here.

Each hash is returned as ``struct<hash, doubtful_bits>``. ``doubtful_bits`` counts the coefficients so close
to the median that floating-point noise determined their bits, as in an all-black image. Those bits are
not reproducible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from pixelkin.functions import kernels
from pixelkin.functions.batches import (
    map_values,
    oriented_pictures,
    pictures,
    make_udf_output,
)
from pixelkin.functions.columns import as_column
from pixelkin.functions.images import DEFAULT_MAX_SIDE

# OpenCV's BGR-to-greyscale weights, in units of 2 ** -15.
_GREY_WEIGHTS = np.array([3735, 19235, 9798], np.int32)

# Tolerances for differences between coefficients caused by summation order and cosine rounding.
_DOUBLE_NOISE, _SINGLE_NOISE = 1e-9, 1e-6

# Pillow's resampling weights are integer multiples of 2 ** -22.
_WEIGHT_BITS = 22

# At or above this side length, Pillow may decode a JPEG file at a reduced scale before creating a thumbnail.
REDUCED_JPEG_SIDE = 4 * DEFAULT_MAX_SIDE

_RESULT_TYPE = pa.struct({"hash": pa.string(), "doubtful_bits": pa.int32()})
_RESULT_OUTPUT = make_udf_output(_RESULT_TYPE)
_COMBINED_OUTPUT = make_udf_output(
    pa.struct({"fast": _RESULT_TYPE, "standard": _RESULT_TYPE})
)


def _hash_with_uncertainty(
    coefficients: np.ndarray, tolerance: float
) -> tuple[str, int]:
    lower, upper = np.sort(coefficients, axis=None)[coefficients.size // 2 - 1 :][:2]
    is_uncertain = (coefficients > upper - tolerance) & (
        coefficients < lower + tolerance
    )
    return kernels.to_hex(kernels.threshold_at_median(coefficients)), int(
        is_uncertain.sum()
    )


def _fixed_point_resize_square(picture: np.ndarray) -> np.ndarray:
    """Resize bilinearly with 11-bit weights, truncating low bits between the two passes and before the final sum."""
    x_taps, y_taps = (
        kernels.bilinear_taps(size, DEFAULT_MAX_SIDE) for size in picture.shape[1::-1]
    )
    scale = 2**11 // (2 * DEFAULT_MAX_SIDE)
    rows = (
        sum(picture[:, index] * (weight * scale)[:, None] for index, weight in x_taps)
        >> 4
    )
    return (
        sum(
            rows[index] * (weight * scale)[:, None, None] >> 16
            for index, weight in y_taps
        )
        + 2
    ) >> 2


def fast_result(picture: np.ndarray) -> tuple[str, int]:
    if len(picture) > DEFAULT_MAX_SIDE:
        picture = _fixed_point_resize_square(picture)
    grey = (
        picture[..., 0]
        if picture.shape[2] == 1
        else (picture[..., :3] @ _GREY_WEIGHTS + 2**14) >> 15
    )
    grid = kernels.decimate(kernels.fixed_blur(grey), swap_sides=True).astype(
        np.float32
    )
    return _hash_with_uncertainty(
        kernels.COSINES @ grid @ kernels.COSINES.T, _DOUBLE_NOISE
    )


def _thumbnail_size(height: int, width: int) -> tuple[int, int]:
    """Return the (height, width) within the size limit that best preserves aspect ratio. Ties go to the smaller."""
    max_side = DEFAULT_MAX_SIDE
    if max(height, width) <= max_side:
        return height, width
    short_side = min(height, width) * max_side // max(height, width)
    candidates = [
        (max_side, side) if height >= width else (side, max_side)
        for side in (max(short_side, 1), short_side + 1)
    ]
    return min(candidates, key=lambda size: abs(width / height - size[1] / size[0]))


def _fixed_point_downsample_rows(
    pixels: np.ndarray, extent: float, target: int
) -> np.ndarray:
    """Downsample the first ``extent`` rows to ``target`` rows with integer bicubic weights, rounding to 8 bits."""
    scale, rows = extent / target, []
    for centre in (np.arange(target) + 0.5) * scale:
        taps = np.arange(
            max(int(centre - 2 * scale + 0.5), 0),
            min(int(centre + 2 * scale + 0.5), len(pixels)),
        )
        weights = kernels.bicubic((taps + 0.5 - centre) / scale)
        weights = weights / weights.sum() * 2**_WEIGHT_BITS
        rows.append(
            np.tensordot(np.trunc(weights + np.copysign(0.5, weights)), pixels[taps], 1)
        )
    return np.clip(np.floor(np.array(rows) / 2**_WEIGHT_BITS + 0.5), 0, 255)


def _fixed_point_thumbnail(picture: np.ndarray) -> np.ndarray:
    """Block-average down to about twice the target size, then resample horizontally and vertically.

    Images with an alpha channel skip block averaging and are resampled with premultiplied alpha.
    """
    sizes = np.array(picture.shape[:2])
    target_sizes = np.array(_thumbnail_size(*sizes))
    is_opaque = picture.shape[2] == 3
    block_sizes = np.maximum(sizes // (2 * target_sizes) * is_opaque, 1)
    row_starts, column_starts = (
        np.arange(0, size, block_size) for size, block_size in zip(sizes, block_sizes)
    )
    areas = np.outer(
        np.diff(row_starts, append=sizes[0]), np.diff(column_starts, append=sizes[1])
    )[..., None]
    sums = np.add.reduceat(
        np.add.reduceat(picture, row_starts, dtype=np.int64), column_starts, axis=1
    )
    pixels = (sums + areas // 2) * (2**24 // areas) >> 24
    if not is_opaque:
        pixels[..., :3] = (pixels[..., :3] * pixels[..., 3:] + 127) // 255
    for axis in (1, 0):
        pixels = _fixed_point_downsample_rows(
            pixels.swapaxes(0, 1), sizes[axis] / block_sizes[axis], target_sizes[axis]
        )
    if not is_opaque:
        pixels[..., :3] = np.minimum(
            255 * pixels[..., :3] // np.where(pixels[..., 3:], pixels[..., 3:], 255),
            255,
        )
    return pixels.astype(np.uint8)


def _shear_buffer(values: np.ndarray, height: int, width: int) -> np.ndarray:
    """View the flattened buffer as ``width`` overlapping rows of ``height`` values, with a row stride of ``width``."""
    return sliding_window_view(values.ravel(), height)[::width][:width]


def _single_precision_grid(picture: np.ndarray) -> np.ndarray:
    """Sample the grid with height and width swapped, which shears a portrait image twice and zero-pads its buffer."""
    height, width, _ = picture.shape
    blue, green, red = np.moveaxis(picture[..., :3], 2, 0)
    luma = (np.float32(0.299) * red + 0.587 * green + 0.114 * blue).astype(np.float32)
    # Sums of this few float32 values are exact in float64, regardless of summation order.
    sums = _shear_buffer(_shear_buffer(luma, height, width), height, width)
    window_sizes = []
    for size, other_side in ((width, height), (height, width)):
        start, end = kernels.blur_window_bounds(np.arange(size), size, other_side)
        prefix_sums = np.cumulative_sum(
            sums, axis=0, dtype=np.float64, include_initial=True
        )
        sums = (prefix_sums[end] - prefix_sums[start]).T
        window_sizes.append(end - start)
    means = (sums / np.outer(*window_sizes)).astype(np.float32)
    buffer = np.append(means[:-1, :width], means[-1])
    return kernels.decimate(
        np.pad(buffer, (0, height * width - len(buffer))).reshape(height, width),
        swap_sides=True,
    )


def standard_result(picture: np.ndarray) -> tuple[str, int] | None:
    height, width = size = _thumbnail_size(*picture.shape[:2])
    if picture.shape[2] == 1 or width > height:
        return None
    grid = _single_precision_grid(
        picture if size == picture.shape[:2] else _fixed_point_thumbnail(picture)
    )
    column_dct = sum(map(np.outer, kernels.COSINES.T, grid)).astype(np.float32)
    coefficients = np.zeros((kernels.FREQUENCIES,) * 2, np.float32)
    for term in map(np.outer, column_dct.T, kernels.COSINES.T):
        coefficients = (coefficients + term).astype(np.float32)
    return _hash_with_uncertainty(coefficients.astype(np.float64), _SINGLE_NOISE)


def legacy_fast_hash(image: Column | str) -> Column:
    """Compute the fast file hash with fixed-point resizing and greyscale conversion, and unrounded coefficients."""
    return map_values("legacy_fast_hash", image, pictures, fast_result, _RESULT_OUTPUT)


def legacy_standard_hash(image: Column | str) -> Column:
    """Compute the standard hash of a fixed-point thumbnail, in single precision with height and width swapped.

    Returns null for greyscale images and landscape thumbnails, on which the original hasher fails or
    overruns its buffers.
    """
    return map_values(
        "legacy_standard_hash", image, pictures, standard_result, _RESULT_OUTPUT
    )


def legacy_hashes(image: Column | str, orientation: Column | str) -> Column:
    """Compute ``struct<fast, standard>`` in one pass. As in the older tools, only the fast hash uses ``orientation``."""

    def compute_hashes(pair: tuple[np.ndarray, int | None]) -> tuple:
        return fast_result(kernels.upright(*pair)), standard_result(pair[0])

    with_orientation = as_column(image).withField("orientation", as_column(orientation))
    return map_values(
        "legacy_hashes",
        with_orientation,
        oriented_pictures,
        compute_hashes,
        _COMBINED_OUTPUT,
    )
