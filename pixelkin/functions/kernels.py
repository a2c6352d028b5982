"""The pixel arithmetic that runs inside tasks.

A *picture* is a ``height x width x channels`` byte array (grey, BGR or BGRA) and a *plane* is a
``height x width`` array of brightness values.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable

import numpy as np

GRID = 64
FREQUENCIES = 16

# Luma weights in thousandths, by channel count: grey; blue, green, red; the same with alpha.
LUMA_WEIGHTS = {1: (1000,), 3: (114, 587, 299), 4: (114, 587, 299, 0)}

# The fast profile's blur: offsets into the flat plane, and the divisor of their sum.
FIXED_TAPS = np.arange(-3, 3)
FIXED_DIVISOR = 36

# Unscaled DCT-II basis for frequencies 1 to 16. Frequency 0 only carries overall brightness.
COSINES = np.cos(
    np.outer(np.arange(1, FREQUENCIES + 1), np.arange(1, 2 * GRID, 2))
    * np.pi
    / (2 * GRID)
)

# By EXIF orientation: whether to swap left and right, and the clockwise quarter turns after that.
EXIF_ORIENTATIONS = {
    1: (False, 0),
    2: (True, 0),
    3: (False, 2),
    4: (True, 2),
    5: (True, 3),
    6: (False, 1),
    7: (True, 1),
    8: (False, 3),
}

_RESAMPLE_BLOCK = 16

# A picture is turned into doubles about so many values at a time.
_VALUES_PER_STRIP = 1 << 19

# What a worker keeps of each kind of weight matrix.
_MAX_CACHE_BYTES = 24 << 20


def _byte_size(weights: np.ndarray | list[tuple[slice, np.ndarray]]) -> int:
    return (
        weights.nbytes
        if isinstance(weights, np.ndarray)
        else sum(block.nbytes for _, block in weights)
    )


def _lru_cache_by_bytes(build: Callable) -> Callable:
    """Keep the weight matrices used last. They are counted in bytes, since every new picture size brings more."""
    kept, held = OrderedDict(), 0

    def cached(*sizes: int):
        nonlocal held
        if sizes in kept:
            kept.move_to_end(sizes)
            return kept[sizes]
        weights = kept[sizes] = build(*sizes)
        held += _byte_size(weights)
        while held > _MAX_CACHE_BYTES:
            held -= _byte_size(kept.popitem(last=False)[1])
        return weights

    return cached


def luma_thousandths(pixels: np.ndarray) -> np.ndarray:
    """1000 times the brightness of each pixel. These whole numbers are exact in single precision."""
    channels = pixels.shape[-1]
    weights = np.array(LUMA_WEIGHTS[channels], np.float32)
    return (pixels.reshape(-1, channels).astype(np.float32) @ weights).reshape(
        pixels.shape[:-1]
    )


def luma(pixels: np.ndarray) -> np.ndarray:
    return np.divide(luma_thousandths(pixels), 1000, dtype=np.float64)


def rounded_luma(pixels: np.ndarray) -> np.ndarray:
    return ((luma_thousandths(pixels).astype(np.int32) + 500) // 1000).astype(np.uint8)


def upright(picture: np.ndarray, orientation: int | None) -> np.ndarray:
    """A view of the picture as its EXIF orientation says to show it."""
    mirrored, turns = EXIF_ORIENTATIONS.get(orientation, (False, 0))
    return np.rot90(np.fliplr(picture) if mirrored else picture, -turns)


def bicubic(offsets: np.ndarray) -> np.ndarray:
    """The Keys kernel with a = -0.5."""
    t = np.abs(offsets)
    return np.where(
        t < 1,
        (1.5 * t - 2.5) * t * t + 1,
        (t < 2) * (((2.5 - 0.5 * t) * t - 4) * t + 2),
    )


@_lru_cache_by_bytes
def _bicubic_blocks(size: int, target: int) -> list[tuple[slice, np.ndarray]]:
    """The banded matrix that shrinks ``size`` values to ``target``, as (inputs, weights) blocks."""
    blocks = []
    for first in range(0, target, _RESAMPLE_BLOCK):
        end = min(first + _RESAMPLE_BLOCK, target)
        low = max(0, (first - 2) * size // target)
        high = min(size, (end + 2) * size // target + 1)
        weights = bicubic(
            (np.arange(low, high) + 0.5) * target / size
            - (np.arange(first, end)[:, None] + 0.5)
        )
        blocks.append((slice(low, high), weights / weights.sum(axis=1, keepdims=True)))
    return blocks


def _downsample_rows(values: np.ndarray, target: int) -> np.ndarray:
    blocks = _bicubic_blocks(len(values), target)
    shrunk = np.empty((target, values.shape[1]))
    for first, (inputs, weights) in zip(range(0, target, _RESAMPLE_BLOCK), blocks):
        rows, step = slice(first, first + _RESAMPLE_BLOCK), max(
            1, _VALUES_PER_STRIP // weights.shape[1]
        )
        for strip in (
            slice(start, start + step) for start in range(0, values.shape[1], step)
        ):
            shrunk[rows, strip] = weights @ values[inputs, strip].astype(
                np.float64, copy=False
            )
    return shrunk


def thumbnail(picture: np.ndarray, max_side: int) -> np.ndarray:
    height, width, channels = picture.shape
    longest = max(height, width)
    if longest <= max_side:
        return picture
    new_height, new_width = (
        max(1, (2 * side * max_side + longest) // (2 * longest))
        for side in (height, width)
    )
    lower = _downsample_rows(picture.swapaxes(1, 2).reshape(height, -1), new_height)
    smaller = _downsample_rows(lower.reshape(-1, width).T, new_width)
    # The tiny excess makes exact halves round up whatever the order of summation.
    levels = np.clip(smaller + (0.5 + 1e-9), 0, 255).astype(np.uint8)
    return levels.reshape(new_width, new_height, channels).swapaxes(0, 1)


def bilinear_taps(size: int, target: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two (index, weight) taps of each output along an axis. Weights are whole and add up to ``2 * target``."""
    unit = 2 * target
    before, part = np.divmod(
        np.clip(np.arange(1, unit, 2) * size - target, 0, (size - 1) * unit), unit
    )
    part = part.astype(np.int32 if 256 * unit * unit < 2**31 else np.int64)
    return [(before, unit - part), (np.minimum(before + 1, size - 1), part)]


def square_if_tall(picture: np.ndarray, side: int) -> np.ndarray:
    height, width, channels = picture.shape
    if height <= side:
        return picture
    values = picture
    for size in (height, width):
        (before, near), (after, far) = bilinear_taps(size, side)
        values = values.reshape(size, -1)
        values = (values[before] * near[:, None] + values[after] * far[:, None]).T
    levels = ((values + 2 * side * side) // (4 * side * side)).astype(np.uint8)
    return np.stack(levels.reshape(channels, side, side), axis=2)


def _cell_centres(size: int) -> np.ndarray:
    return np.arange(1, 2 * GRID, 2) * size // (2 * GRID)


def _grid_positions(height: int, width: int) -> np.ndarray:
    return _cell_centres(height)[:, None] * width + _cell_centres(width)


def blur_window_bounds(
    positions: np.ndarray, size: int, window_side: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Where each position's blur window starts and ends. It grows with ``window_side``, by default ``size``."""
    half = (-(-(window_side or size) // GRID) + 2) // 2
    return np.maximum(positions - half, 0), np.minimum(positions + half, size)


def box_blur(plane: np.ndarray) -> np.ndarray:
    for size in plane.shape:
        start, end = blur_window_bounds(np.arange(size), size)
        totals = np.cumulative_sum(
            plane, axis=0, dtype=np.float64, include_initial=True
        )
        plane = ((totals[end] - totals[start]) / (end - start)[:, None]).T
    return np.clip(plane, 0, 255)


def fixed_blur(plane: np.ndarray) -> np.ndarray:
    padded = np.pad(plane.ravel(), (-FIXED_TAPS[0], FIXED_TAPS[-1]))
    return (
        np.convolve(padded, np.ones(len(FIXED_TAPS)), "valid").reshape(plane.shape)
        / FIXED_DIVISOR
    )


def decimate(plane: np.ndarray, swap_sides: bool = False) -> np.ndarray:
    return plane.take(
        _grid_positions(*(plane.shape[::-1] if swap_sides else plane.shape))
    )


def _round_coefficients(coefficients: np.ndarray) -> np.ndarray:
    """Round away float noise, and negative zeros, so that flat pictures get no random bits."""
    return coefficients.round(6) + 0.0


def cosine_coefficients(grid: np.ndarray) -> np.ndarray:
    return _round_coefficients(COSINES @ grid @ COSINES.T)


@_lru_cache_by_bytes
def _axis_projection(size: int) -> np.ndarray:
    """Blur, decimation and cosine transform along one axis, folded into one ``16 x size`` matrix."""
    projection = np.zeros((FREQUENCIES, size))
    for cosines, start, end in zip(
        COSINES.T, *blur_window_bounds(_cell_centres(size), size)
    ):
        projection[:, start:end] += cosines[:, None] / (end - start)
    return projection


def standard_coefficients(plane: np.ndarray) -> np.ndarray:
    """All three stages are linear and separable, so no blurred plane is ever built."""
    height, width = plane.shape
    return _round_coefficients(
        _axis_projection(height) @ plane @ _axis_projection(width).T
    )


def fast_coefficients(picture: np.ndarray) -> np.ndarray:
    """Reads only the six pixels behind each grid cell, so its cost is the same at any size."""
    height, width, channels = picture.shape
    taps = _grid_positions(width, height) + FIXED_TAPS[:, None, None]
    levels = rounded_luma(picture.reshape(-1, channels).take(taps, axis=0, mode="clip"))
    levels[(taps < 0) | (taps >= height * width)] = 0
    return cosine_coefficients(levels.sum(axis=0, dtype=np.uint16) / FIXED_DIVISOR)


def threshold_at_median(coefficients: np.ndarray) -> np.ndarray:
    """Hash bits, most significant first, which is from the highest frequency down."""
    values = coefficients.ravel()[::-1]
    middle = (len(values) - 1) // 2
    return values > np.partition(values, middle)[middle]


def cell_means(picture: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Mean brightness, in whole thousandths, of each cell of an even ``rows x columns`` cut."""
    sums = luma_thousandths(picture).astype(np.int64)
    counts = []
    for size, cells in zip(picture.shape, (rows, columns)):
        edges = np.arange(cells + 1) * size // cells
        sums = np.add.reduceat(sums, edges[:-1]).T
        counts.append(np.maximum(np.diff(edges), 1))
    return sums // np.outer(*counts)


def to_hex(bits: np.ndarray) -> str:
    number = int.from_bytes(np.packbits(bits).tobytes(), "big") >> (-bits.size % 8)
    return f"{number:0{-(-bits.size // 4)}x}"
