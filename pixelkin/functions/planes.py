"""Column functions for each stage of the hashing pipeline, from luma plane to hash bits.

A plane is ``struct<height, width, luma>`` with row-major values. Invalid planes produce null.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    get,
    lit,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from pixelkin.functions import kernels
from pixelkin.functions.batches import (
    DOUBLE_ARRAY_OUTPUT,
    PLANE_OUTPUT,
    map_values,
    make_udf_output,
    planes,
)
from pixelkin.functions.columns import as_column, bind_once
from pixelkin.functions.hashing import PROFILES, validate_profile


def as_plane(height: Column | str, width: Column | str, luma: Column | str) -> Column:
    return struct(
        as_column(height).alias("height"),
        as_column(width).alias("width"),
        as_column(luma).alias("luma"),
    )


def is_valid_plane(plane: Column | str) -> Column:
    """Check that height and width are at least 1 and that every pixel has a non-null value from 0 to 255."""
    plane = as_column(plane)
    height = plane["height"]
    width = plane["width"]
    luma = plane["luma"]
    # For an absent value, array_contains returns null rather than false if the array contains a null.
    has_no_nulls = ~array_contains(luma, lit(-1).cast("float"))
    is_in_range = (array_min(luma) >= 0) & (array_max(luma) <= 255)
    has_valid_shape = (
        (height >= 1) & (width >= 1) & (size(luma) == height.cast("long") * width)
    )
    return (has_valid_shape & is_in_range & has_no_nulls).eqNullSafe(True)


def summarize_plane(plane: Column | str) -> Column:
    """Return ``struct<min, max, sum, top_row>``, for inspecting planes without transferring all their values."""

    def summarize(values: np.ndarray) -> tuple:
        return values.min(), values.max(), values.sum(), values[0].copy()

    summary_type = pa.struct(
        {
            **dict.fromkeys(("min", "max", "sum"), pa.float64()),
            "top_row": pa.list_(pa.float64()),
        }
    )
    return map_values(
        "summarize_plane", plane, planes, summarize, make_udf_output(summary_type)
    )


def blur_window(side: Column | str) -> Column:
    """Return the number of pixels per grid cell along a side, rounded up."""
    return ceil(as_column(side) / kernels.GRID).cast("int")


def blur_half_window(side: Column | str) -> Column:
    """Return the number of preceding pixels in the :func:`box_blur` window. It has one fewer following pixel."""
    return shiftright(blur_window(side), 1) + 1


def box_blur(plane: Column | str) -> Column:
    """Apply the standard profile's blur: a mean filter whose window scales with the plane and is clipped at its edges."""
    return map_values("box_blur", plane, planes, kernels.box_blur, PLANE_OUTPUT)


def fixed_blur(plane: Column | str) -> Column:
    """Apply the fast profile's blur: a six-tap sum over the flattened, zero-padded plane, divided by 36."""
    return map_values("fixed_blur", plane, planes, kernels.fixed_blur, PLANE_OUTPUT)


def decimate(plane: Column | str, profile: str = "standard") -> Column:
    """Sample the cell centres into a 64 x 64 plane. The fast profile reshapes the values into ``width`` rows first."""
    sample_grid = partial(
        kernels.decimate, swap_sides=validate_profile(profile, PROFILES) == "fast"
    )
    return map_values("decimate", plane, planes, sample_grid, PLANE_OUTPUT)


def cosine_coefficients(grid: Column | str) -> Column:
    """Return frequencies 1 to 16 of a 64 x 64 plane's unscaled DCT-II, as 256 row-major values rounded to 6 decimals."""

    def compute_dct(values: np.ndarray) -> np.ndarray | None:
        return (
            kernels.cosine_coefficients(values)
            if values.shape == (kernels.GRID, kernels.GRID)
            else None
        )

    return map_values(
        "cosine_coefficients", grid, planes, compute_dct, DOUBLE_ARRAY_OUTPUT
    )


def medians(coefficients: Column | str) -> Column:
    """Return ``struct<lower, mean>``: the lower median and the mean of the two middle values."""

    def compute_medians(sorted_values: Column) -> Column:
        count = size(sorted_values)
        lower = get(sorted_values, shiftright(count - 1, 1))
        upper = get(sorted_values, shiftright(count, 1))
        return struct(lower.alias("lower"), ((lower + upper) / 2).alias("mean"))

    return bind_once(sort_array(coefficients), compute_medians)


def threshold_bits(coefficients: Column | str) -> Column:
    """Return the hash bits in reverse coefficient order, with 1 for each value strictly above the lower median."""

    def compare_to_median(values: Column) -> Column:
        return bind_once(
            medians(values)["lower"],
            lambda median: transform(values, lambda value: value > median),
        )

    return bind_once(reverse(coefficients), compare_to_median).cast("array<int>")
