"""NumPy and Arrow helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays use dozens of times more memory.
CHUNK_BYTES = 2 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows, with about ``chunk_size`` bytes or elements in ``column``."""
    for batch in batches:
        for start, end in chunk_ranges(batch[column], chunk_size):
            yield batch[start:end]


def chunk_ranges(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive, non-empty row ranges of about ``chunk_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    return pairwise(run_offsets(starts // chunk_size).tolist())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices between ``offsets``, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(
    values: np.ndarray, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=null_mask
    )


def split_texts(
    data: np.ndarray,
    offsets: np.ndarray,
    boundary_fn: Callable[[np.ndarray], np.ndarray],
    chunk_size: int,
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """Split texts between adjacent bytes a and b wherever ``boundary_fn(256 * a + b)`` is true.

    Yields segments and their offsets in chunks of about ``chunk_size`` bytes, even within a single
    long text. Segments are dictionary-encoded so that duplicates can be processed once.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), chunk_size):
        chunk = data[start : start + chunk_size + 1]
        byte_pairs = (chunk[:-1].astype(np.uint16) << 8) | chunk[1:]
        is_boundary[start + 1 : start + len(chunk)] = boundary_fn(byte_pairs)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for first, last in pairwise(run_offsets(boundaries[:-1] // chunk_size)):
        chunk = boundaries[first : last + 1]
        yield to_binary_array(data, chunk).dictionary_encode(), chunk


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
