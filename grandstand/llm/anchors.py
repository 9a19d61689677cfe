"""Anchors (minimizers): keys shared by identical windows, and usually by adjacent windows too.

A window's anchor is the minimum hash over its substrings of a fixed, shorter length.
"""

from typing import NamedTuple

import numpy as np

from grandstand.llm.batches import concat_ranges
from grandstand.llm.hashing import (
    LOAD_BYTES,
    sliding_uint64,
    window_hashes,
    window_minima,
)

# Small enough for the intermediate arrays to fit in the CPU cache.
WINDOWS_PER_STEP = 15_000
# Periodic text can keep the same anchor indefinitely, so also split runs at multiples of this.
MAX_RUN_WINDOWS = 2048


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    `start` and `end` give the byte range a run covers in the string at index `string`. `recurs`
    flags runs in which the anchor repeats; only those runs can contain duplicate windows.
    """

    string: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign each window of the strings delimited by `offsets` to exactly one anchor run."""
    n_windows = np.maximum(np.diff(offsets) - window_bytes + 1, 0)
    changes, anchors, recurrences = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )
    fixed_boundaries = concat_ranges(
        offsets[:-1], -(-n_windows // MAX_RUN_WINDOWS), MAX_RUN_WINDOWS
    )
    boundaries = np.sort(
        np.concatenate([changes, fixed_boundaries, offsets[:-1] + n_windows])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    string_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_run = (starts < ends) & (starts - offsets[string_idx] < n_windows[string_idx])
    starts = starts[is_run]
    ends = ends[is_run]
    string_idx = string_idx[is_run]
    return AnchorRuns(
        string_idx,
        start=starts - offsets[string_idx],
        end=ends - offsets[string_idx] + window_bytes - 1,
        anchor=anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
        recurs=np.searchsorted(recurrences, ends)
        > np.searchsorted(recurrences, starts, "right"),
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and the recurrences.

    A recurrence is a window whose anchor is unchanged although one occurrence just slid out of it.
    """
    empty = np.empty(0, np.int64)
    changes = [empty]
    anchors = [empty.view(np.uint64)]
    recurrences = [empty]
    for start in range(0, len(data) - window_bytes + 1, WINDOWS_PER_STEP):
        # Overlap chunks by one window to detect anchor changes at chunk boundaries.
        chunk = data[start : start + WINDOWS_PER_STEP + window_bytes]
        hashes = window_hashes(
            sliding_uint64(chunk).copy(), anchor_bytes, covered=LOAD_BYTES
        )
        minima = window_minima(hashes, window_bytes - anchor_bytes + 1)
        change_idx = np.flatnonzero(
            np.concatenate([[start == 0], minima[1:] != minima[:-1]])
        )
        changes.append(change_idx + start)
        anchors.append(minima[change_idx])
        recurrences.append(
            np.flatnonzero(minima[1:] == hashes[: len(minima) - 1]) + start + 1
        )
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(recurrences)
