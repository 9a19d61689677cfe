"""Helpers for accessing raw Arrow buffers and limiting batch sizes within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 4 << 20

Item = TypeVar("Item")


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `MAX_BATCH_BYTES` in `column`, excluding its first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // MAX_BATCH_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)


def chunk_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, closing each once its size reaches `MAX_BATCH_BYTES`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= MAX_BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts`, `sizes` and `step` into one array."""
    output_offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - output_offsets * step, sizes) + np.arange(
        0, sizes.sum() * step, step
    )
