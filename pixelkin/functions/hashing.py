"""Compute perceptual hashes from pixels in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column

from pixelkin.functions import kernels, legacy
from pixelkin.functions.batches import (
    STRING_OUTPUT,
    STRING_ARRAY_OUTPUT,
    map_values,
    pictures,
    planes,
)
from pixelkin.functions.images import DEFAULT_MAX_SIDE, get_edit_function

PROFILES = ("standard", "fast")
BASELINES = ("average", "difference")
LEGACY_PROFILES = {
    "legacy-compiled": legacy.standard_result,
    "legacy-fast": legacy.fast_result,
}
ALL_PROFILES = (*PROFILES, *BASELINES, *LEGACY_PROFILES)

# (flip horizontally, clockwise 90-degree rotations after the flip). The first entry is the identity.
ORIENTATIONS = [
    (mirrored, rotations) for mirrored in (False, True) for rotations in range(4)
]


def validate_profile(profile: str, choices: Sequence[str] = ALL_PROFILES) -> str:
    if profile not in choices:
        raise ValueError(
            f"Unknown hash profile {profile!r}; choose from {', '.join(choices)}"
        )
    return profile


@dataclass(frozen=True)
class Hasher:
    """Hash configuration. Hashes are comparable only if all three settings match.

    ``profile``
        ``standard`` and ``fast`` threshold low-frequency DCT coefficients at their median, and differ in
        rounding, blur and sampling. ``average`` and ``difference`` are simple baselines.
        ``legacy-compiled`` and ``legacy-fast`` come from :mod:`pixelkin.functions.legacy` and have fixed sizes.
    ``hash_size``
        The hash has ``hash_size ** 2`` bits.
    ``max_side``
        Larger images are resized first: ``fast`` resizes to a square if the height exceeds this limit,
        and the other profiles create a thumbnail. None disables resizing.
    """

    profile: str = "standard"
    hash_size: int = kernels.FREQUENCIES
    max_side: int | None = DEFAULT_MAX_SIDE

    def __post_init__(self):
        validate_profile(self.profile)
        if not 2 <= self.hash_size <= kernels.FREQUENCIES:
            raise ValueError(
                f"hash_size must be from 2 to {kernels.FREQUENCIES}, not {self.hash_size}"
            )
        if self.max_side is not None and self.max_side < 1:
            raise ValueError(f"max_side must be at least 1, not {self.max_side}")
        has_custom_size = (self.hash_size, self.max_side) != (
            kernels.FREQUENCIES,
            DEFAULT_MAX_SIDE,
        )
        if has_custom_size and self.profile in LEGACY_PROFILES:
            raise ValueError(
                f"The {self.profile} profile has a fixed hash_size and max_side"
            )

    def full_size(self) -> Hasher:
        """Return this hasher, or raise unless it produces the 256 bits that bit strings and similarity search need."""
        if self.hash_size != kernels.FREQUENCIES:
            raise ValueError(
                f"256-bit hashes are needed here, but hash_size {self.hash_size} gives fewer"
            )
        return self


STANDARD = Hasher("standard")
FAST = Hasher("fast", max_side=None)
FAST_FILE = Hasher("fast")
AVERAGE = Hasher("average", max_side=None)
DIFFERENCE = Hasher("difference", max_side=None)
LEGACY_COMPILED = Hasher("legacy-compiled")
LEGACY_FAST = Hasher("legacy-fast")

# Default hasher for each profile, for images that are already decoded.
HASHERS = {hasher.profile: hasher for hasher in (STANDARD, FAST, AVERAGE, DIFFERENCE)}


def _resize_to_max_side(picture: np.ndarray, hasher: Hasher) -> np.ndarray:
    resize = kernels.square_if_tall if hasher.profile == "fast" else kernels.thumbnail
    return picture if hasher.max_side is None else resize(picture, hasher.max_side)


def _compute_baseline_bits(picture: np.ndarray, hasher: Hasher) -> np.ndarray:
    size = hasher.hash_size
    if hasher.profile == "difference":
        return np.diff(kernels.cell_means(picture, size, size + 1)) > 0
    cells = kernels.cell_means(picture, size, size)
    return cells * cells.size > cells.sum()


def _compute_coefficients(picture: np.ndarray, profile: str) -> np.ndarray:
    if profile == "fast":
        return kernels.fast_coefficients(picture)
    return kernels.standard_coefficients(kernels.luma(picture))


def hash_picture(picture: np.ndarray, hashers: Sequence[Hasher]) -> list[str | None]:
    """Return one hash per hasher, or None where it does not support the image.

    Hashers with the same profile and effective image size reuse the same DCT coefficients.
    """
    hashes, dct_cache = [], {}
    picture, longest_side = np.ascontiguousarray(picture), max(picture.shape[:2])
    for hasher in hashers:
        if hasher.profile in LEGACY_PROFILES:
            result = LEGACY_PROFILES[hasher.profile](picture)
            hashes.append(result and result[0])
            continue
        if hasher.profile in BASELINES:
            bits = _compute_baseline_bits(_resize_to_max_side(picture, hasher), hasher)
        else:
            cache_key = (
                hasher.profile,
                min(hasher.max_side or longest_side, longest_side),
            )
            if cache_key not in dct_cache:
                dct_cache[cache_key] = _compute_coefficients(
                    _resize_to_max_side(picture, hasher), hasher.profile
                )
            bits = kernels.threshold_at_median(
                dct_cache[cache_key][: hasher.hash_size, : hasher.hash_size]
            )
        hashes.append(kernels.to_hex(bits))
    return hashes


def image_hash(image: Column | str, hasher: Hasher = STANDARD) -> Column:
    """Return the perceptual hash as lowercase hex, or null for an invalid image."""
    return map_values(
        "image_hash",
        image,
        pictures,
        lambda picture: hash_picture(picture, [hasher])[0],
        STRING_OUTPUT,
    )


def image_hashes(image: Column | str, hashers: Sequence[Hasher]) -> Column:
    """Return an array with one hash per hasher, computed in a single pass over the pixels."""
    return map_values(
        "image_hashes",
        image,
        pictures,
        partial(hash_picture, hashers=tuple(hashers)),
        STRING_ARRAY_OUTPUT,
    )


def edited_hashes(image: Column | str, edit: str, hashers: Sequence[Hasher]) -> Column:
    """Compute ``image_hashes(edit_image(image, edit), hashers)`` without materializing a batch of edited images."""
    apply_edit = get_edit_function(edit)
    return map_values(
        "edited_hashes",
        image,
        pictures,
        lambda picture: hash_picture(apply_edit(picture), hashers),
        STRING_ARRAY_OUTPUT,
    )


def reoriented_hashes(image: Column | str) -> Column:
    """Return the image's standard hash in each of the ``ORIENTATIONS``, reusing one luma plane."""

    def hash_orientations(picture: np.ndarray) -> list[str]:
        plane = kernels.luma(_resize_to_max_side(picture, STANDARD))
        views = (
            np.rot90(np.fliplr(plane) if mirrored else plane, -rotations)
            for mirrored, rotations in ORIENTATIONS
        )
        return [
            kernels.to_hex(
                kernels.threshold_at_median(kernels.standard_coefficients(view.copy()))
            )
            for view in views
        ]

    return map_values(
        "reoriented_hashes", image, pictures, hash_orientations, STRING_ARRAY_OUTPUT
    )


def plane_hash(plane: Column | str, profile: str = "standard") -> Column:
    """Return the 256-bit hash of a luma plane without rounding or resizing it, or null for an invalid plane."""
    validate_profile(profile, PROFILES)

    def compute_hash(values: np.ndarray) -> str:
        if profile == "fast":
            coefficients = kernels.cosine_coefficients(
                kernels.decimate(kernels.fixed_blur(values), swap_sides=True)
            )
        else:
            coefficients = kernels.standard_coefficients(values)
        return kernels.to_hex(kernels.threshold_at_median(coefficients))

    return map_values("plane_hash", plane, planes, compute_hash, STRING_OUTPUT)
