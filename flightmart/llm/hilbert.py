"""Compute Hilbert curve indices (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``n_bits`` bits per coordinate.

    Consecutive keys belong to cells that share a face, so points with close keys are close.
    """
    axes = np.array(cells.T, np.int64)
    if len(axes) * n_bits > KEY_BITS:
        raise ValueError(f"{len(axes)} coordinates of {n_bits} bits do not fit one key")
    # From the coarsest level down, rotate and reflect the low bits into their sub-cube's frame.
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
    # Interleave the bits level by level and decode the resulting Gray code into the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
