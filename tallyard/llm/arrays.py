"""Vectorized NumPy utilities for batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate values per slice for operations that allocate several numbers per input byte.
SLICE_SIZE = 1 << 20


class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split a flat array into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View a string or binary column as rows of ``dtype``; nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray, fill_value: int = -1) -> RaggedArray:
        """View an integer list column; null lists are empty, null elements are ``fill_value``."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.from_lengths(
            column.flatten().fill_null(fill_value).to_numpy(), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return rows ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, size: int = SLICE_SIZE) -> Iterator[RaggedArray]:
        """Iterate over slices of at most ``size`` values; an oversized row gets its own slice."""
        return (
            self.between(start, stop)
            for start, stop in chunk_row_ranges(self.offsets, size)
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Gather rows by index in the given order; indices may repeat."""
        starts = self.offsets[row_indices]
        indices = ragged_arange(starts, self.offsets[1:][row_indices] - starts)
        return RaggedArray(self.values[indices.values], indices.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, data: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``data``, which must be aligned with ``values``."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), dtype)
        totals[non_empty] = np.add.reduceat(
            data, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_bytes(self, dtype: str | None = None) -> pa.Array:
        """Convert to an Arrow binary array with each row's values packed as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def chunk_row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges that each hold at most ``size`` values, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, stop
        start = stop


def ragged_arange(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return RaggedArray(values, offsets)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view of bytes as ``dtype`` integers, with a one-byte stride."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Binary-search sorted ``keys`` and return each query's value, or ``default`` if missing."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)
