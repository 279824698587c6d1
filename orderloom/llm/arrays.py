"""Ragged array helpers for use within a task: one flat array of sequences delimited by ``offsets``.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow's string and list arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small enough for the arrays derived from a batch to stay in the CPU cache.
BATCH_BYTES = 2**18

_MAX_BATCH_ROWS = 2**14


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its offsets."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``byte_view``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices of sequences totaling up to ``batch_size`` values, or one oversized sequence."""
    start = 0
    while start < len(offsets) - 1:
        size_limited_stop = (
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1
        )
        stop = min(max(size_limited_stop, start + 1), start + _MAX_BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def stretches(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the start, stop and relative offsets of each fixed-size chunk of the flat array."""
    for start in range(0, offsets[-1], chunk_size):
        stop = min(start + chunk_size, int(offsets[-1]))
        yield start, stop, np.clip(offsets, start, stop) - start
