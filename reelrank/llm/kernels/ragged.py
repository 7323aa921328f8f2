"""Ragged arrays: variable-length rows stored in one flat NumPy array."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.kernels import arrays
from reelrank.kernels.arrays import ArrowColumn


@dataclass(frozen=True)
class Ragged:
    """A ragged array, where `values` holds the concatenated rows and `sizes` holds the row lengths."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_lists(cls, lists: ArrowColumn) -> "Ragged":
        return cls(arrays.values(lists), arrays.lengths(lists))

    @classmethod
    def from_binary(cls, column: ArrowColumn, dtype: type | str) -> "Ragged":
        """Reinterpret each binary or string value as a row of `dtype` numbers. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        raw_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(raw_bytes.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize)

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, in order."""
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return per-row sums of `terms`, which is aligned with `values`. Booleans are summed as integers."""
        dtype = np.int64 if terms.dtype == bool else terms.dtype
        totals = np.zeros((len(self), *terms.shape[1:]), dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            terms, self.starts[is_nonempty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[arrays.concat_ranges(self.starts[rows], self.sizes[rows])],
            self.sizes[rows],
        )

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, size in zip(self.starts.tolist(), self.sizes.tolist()):
            values[start : start + size].sort()
        return Ragged(values, self.sizes)

    def run_heads(self) -> np.ndarray:
        """Return a mask marking the start of each run of equal values within a row."""
        is_run_start = np.ones(len(self.values), bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_run_start[1:])
        is_run_start[self.starts[self.sizes > 0]] = True
        return is_run_start

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_heads())

    def padded(self, pad_width: int) -> "Ragged":
        """Return a copy with `pad_width` zeros appended to each row."""
        values = np.zeros(len(self.values) + pad_width * len(self), self.values.dtype)
        values[np.arange(len(self.values)) + pad_width * self.owners] = self.values
        return Ragged(values, self.sizes + pad_width)

    def to_lists(self) -> pa.ListArray:
        return arrays.to_list_array(self.values, self.sizes)

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each row as one binary value, which is much cheaper for Spark to transfer than a list."""
        offsets = np.append(0, np.cumsum(self.sizes * self.values.itemsize)).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate
