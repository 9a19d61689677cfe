"""Find repeated substrings in a bounded block using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed by breadth-first backward extension, following
Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). LCP values are found in increasing order, so the search stops at
the minimum repeat length: adjacent suffixes still unresolved share at least that many bytes.

The block is treated as cyclic, so no sentinel is needed and all byte values are allowed.
"""

import numpy as np

from grandstand.llm.batches import concat_ranges

INITIAL_SORT_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first `depth` bytes, using prefix doubling."""
    keys = np.zeros(len(data), np.int64)
    for offset in range(INITIAL_SORT_BYTES):
        keys = keys << 8 | np.roll(data, -offset)
    suffix_array, sorted_keys = _sort_with_indices(keys)
    sorted_depth = INITIAL_SORT_BYTES
    ranks = np.zeros(len(data), np.int32)
    while sorted_depth < depth:
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
        )
        keys = ranks.astype(np.int64) << len(data).bit_length()
        keys |= np.roll(ranks, -sorted_depth)
        suffix_array, sorted_keys = _sort_with_indices(keys)
        sorted_depth *= 2
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys`, along with the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than `argsort`.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `limit` bytes."""
    size = len(bwt)
    rows_by_byte = np.argsort(bwt, kind="stable").astype(np.int32)
    same_byte = bwt[rows_by_byte[1:]] == bwt[rows_by_byte[:-1]]
    # For each row, compute the last-to-first (LF) mapping and the nearest rows with the same byte.
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[rows_by_byte] = np.arange(size, dtype=np.int32)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[rows_by_byte[1:]] = np.where(same_byte, rows_by_byte[:-1], -1)
    next_occurrence[rows_by_byte[:-1]] = np.where(same_byte, rows_by_byte[1:], size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(limit):
        # A byte's first and last occurrences in an interval bound its backward extension.
        # Intervals for the same prefix length are disjoint, so sorting realigns their bounds.
        sizes = high - low
        rows = concat_ranges(low, sizes)
        extended_rows = lf_mapping[rows]
        low = np.sort(extended_rows[prev_occurrence[rows] < np.repeat(low, sizes)])
        high = (
            np.sort(extended_rows[next_occurrence[rows] >= np.repeat(high, sizes)]) + 1
        )
        # Prune intervals whose upper bound was already visited; they cannot yield new LCP values.
        is_unvisited = lcp[high] == limit
        low, high = low[is_unvisited], high[is_unvisited]
        if not len(high):
            break
        lcp[high] = length
    return lcp[:size]


def flag_repeat_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions that start a `length`-byte substring occurring at least twice.

    `weights` gives each position's occurrence count. Positions with weight 0 are never flagged.
    """
    suffix_array = build_suffix_array(data, length)
    lcp = compute_bounded_lcp(data[suffix_array - 1], length)
    group_starts = np.flatnonzero(lcp < length)
    occurrences = np.add.reduceat(weights[suffix_array], group_starts, dtype=np.int64)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(data))
    )
    return is_repeated & (weights > 0)
