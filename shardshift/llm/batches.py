"""Small NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, sized so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes each. Individual values are never split."""
    if len(texts):
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        for start, stop in pairwise([*find_run_starts(slice_ids), len(texts)]):
            yield slice(start, stop)


def iter_decoded(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a binary column to strings, replacing invalid UTF-8 with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def pack(values: np.ndarray, counts: Iterable[int]) -> pa.Array:
    """Pack ``counts[i]`` values into row ``i`` of a binary column, which Spark transfers faster than arrays."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row counts of a column created by ``pack``."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )
