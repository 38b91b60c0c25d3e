"""Arrow batches of bounded size, and columns built from flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that an operator works on at a time; a longer text goes alone.
BATCH_BYTES = 4_000_000


def bounded(batches: Iterator[pa.RecordBatch], column: int = 1,
            most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``most`` bytes in each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(column: pa.Array) -> list[str]:
    """The column's strings, with null as an empty text."""
    return pc.fill_null(column, "").to_pylist()


def binary_column(flat: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of its slice of ``flat``, without a copy."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * flat.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]).cast(pa.binary())


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]`` one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(len(shift))]
