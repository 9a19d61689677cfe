"""Vectorized sliding-window hashing."""

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio, as in Fibonacci hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOAD_BYTES = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - LOAD_BYTES + 1,), "<u8", data, strides=(1,))


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every window of `width` items, given the `hashes` of the windows of `covered` items."""
    while covered < width:
        step = min(covered, width - covered)
        combined = mix64(hashes[:-step] + np.uint64(covered))
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
