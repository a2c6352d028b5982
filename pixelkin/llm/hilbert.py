"""Randomly projected and shifted Hilbert curves that map vectors to locality-preserving sort keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pixelkin.llm.arrays import sigmoid

AXES, BITS = 12, 5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. ``cells`` holds one array of ``bits``-bit coordinates per axis.

    Uses the transposition method of Skilling (2004). The number of axes times ``bits`` must be less than 64.
    """
    axes = cells.astype(np.uint8)
    for bit in reversed(range(1, bits)):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] >> bit & 1) * np.uint8((1 << bit) - 1) for bit in range(bits)]
    )

    keys = np.zeros(axes.shape[1:], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def _project_to_unit_sphere(
    vectors: np.ndarray, radius: float, is_query: np.ndarray
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product search to nearest neighbour search.

    ``radius`` is the largest norm of any indexed vector (Neyshabur and Srebro, 2015).
    """
    norms = np.hypot.reduce(vectors, axis=1, initial=np.finfo(float).tiny)
    scaled = vectors / np.where(is_query, norms, radius)[:, None]
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0)) * ~is_query]
    )


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with ``AXES`` random projections scaled to unit variance and a random shift."""

    radius: float
    centre: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, count: int, seed: int
    ) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(sample, radius, np.zeros(len(sample), bool))
        gaussian_matrices = rng.standard_normal(
            (count, max(points.shape[1], AXES), AXES)
        )
        directions = (
            np.linalg.qr(gaussian_matrices).Q[:, : points.shape[1]].transpose(2, 0, 1)
        )
        std_devs = np.maximum((directions @ points.T).std(axis=-1, keepdims=True), 1e-9)
        return cls(
            radius,
            points.mean(axis=0),
            directions / std_devs,
            rng.uniform(-0.5, 0.5, (AXES, count, 1)),
        )

    @property
    def dimensions(self) -> int:
        return len(self.centre) - 1

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        z_scores = (
            self.directions
            @ (_project_to_unit_sphere(vectors, self.radius, is_query) - self.centre).T
        )
        # The scaled sigmoid approximates the normal CDF, so vectors are spread evenly over the cells of each axis.
        quantiles = sigmoid(1.7 * (z_scores + self.shifts))
        return hilbert_keys(
            np.minimum(quantiles * (1 << BITS), (1 << BITS) - 1), BITS
        ).T
