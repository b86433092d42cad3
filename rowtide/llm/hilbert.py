"""Sort keys that order vectors along randomly projected and shifted Hilbert curves."""

from typing import NamedTuple

import numpy as np

# Number of grid axes and bits per axis. The rest of a key's 63 bits break ties between rows in the same cell.
AXES = 16
BITS = 3
_TIEBREAK_BITS = 63 - AXES * BITS

# Maximum grid shift, in standard deviations. Shifting makes each curve's coarse cell boundaries split different rows.
_MAX_SHIFT = 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in `cells`, which has one row per axis and one column per point.

    Uses the algorithm from J. Skilling, "Programming the Hilbert curve" (2004), vectorized over all points.
    """
    axes = cells.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask ^ swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    parity = np.zeros(axes.shape[1], np.uint8)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


class Curves(NamedTuple):
    """Per-curve projection matrices and offsets that map unit vectors to standardized, shifted coordinates."""

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate `num_curves` random curves, centred and scaled on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        rotations, _ = np.linalg.qr(
            rng.standard_normal((num_curves, max(sample.shape[1], AXES), AXES))
        )
        directions = rotations[:, : sample.shape[1]].swapaxes(1, 2)
        coordinates = directions @ sample.T
        std = np.maximum(coordinates.std(axis=2, keepdims=True), 1e-9)
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, std.shape)
        return cls(
            directions / std, shifts - coordinates.mean(axis=2, keepdims=True) / std
        )

    def keys(self, unit_vectors: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Compute a sort key per vector and curve. `row_hashes` spreads the rows of a dense cell over many keys."""
        keys = []
        for curve, (projection, offset) in enumerate(zip(*self)):
            # Approximate the normal CDF so that points are evenly distributed across cells.
            uniform = (1 + np.tanh(0.85 * (projection @ unit_vectors.T + offset))) / 2
            index = hilbert_index(np.minimum(uniform * 2**BITS, 2**BITS - 1), BITS)
            tiebreak = row_hashes.view(np.uint64) * np.uint64(2 * curve + 1) >> (
                64 - _TIEBREAK_BITS
            )
            keys.append(index << _TIEBREAK_BITS | tiebreak.view(np.int64))
        return np.column_stack(keys)
