"""Shifted Hilbert curves through random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# With this slope, the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702
_MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell using Skilling's method (2004).

    The first axis of ``cells`` indexes coordinates of ``bits`` bits each, at most 63 bits in total.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray-coded Hilbert index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curves:
    """A projection direction and grid shift for each axis of each curve."""

    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def random(cls, dimensions: int, n_curves: int, n_axes: int, seed: int) -> Curves:
        rng = np.random.default_rng(seed)
        n_axes = min(n_axes, dimensions)
        orthonormal_bases = np.linalg.qr(
            rng.normal(size=(n_curves, dimensions, n_axes))
        )[0]
        shifts = rng.uniform(0, _MAX_SHIFT, (n_axes, 1, n_curves))
        return cls(orthonormal_bases.transpose(2, 1, 0) * np.sqrt(dimensions), shifts)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each unit vector (rows) on each curve (columns)."""
        bits = min(62 // len(self.directions), 16)
        uniform_coords = 1 / (1 + np.exp(-_LOGISTIC_SLOPE * (points @ self.directions)))
        return hilbert_keys(
            (uniform_coords + self.shifts) / (1 + _MAX_SHIFT) * 2**bits, bits
        )
