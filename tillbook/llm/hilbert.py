"""Hilbert curve encoding, based on Skilling, "Programming the Hilbert curve", 2004."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates in the range 0 to 2**bits - 1.

    Points with consecutive keys are adjacent on the grid. A key uses `bits` bits per dimension.
    """
    if bits * points.shape[1] > 63:
        raise ValueError("A Hilbert key has at most 63 bits")
    axes = points.T.astype(np.int64, order="C")
    levels = range(bits - 1, 0, -1)
    # From the highest bit down, undo the reflection or axis swap applied to each subcube.
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(points), np.int64)
    for level in (*levels, 0):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are Gray-coded; decode them to get the key.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
