"""Conversions between Arrow lists and NumPy arrays, and index arithmetic on ragged data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return values(lists).reshape(len(lists), -1 if len(lists) else 0)


def to_list_array(elements: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), elements
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges. For example, starts (5, 0) and sizes (2, 3) give [5, 6, 0, 1, 2]."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def run_starts(array: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(array) > 0, array[1:] != array[:-1]))


def positions_by_value(codes: np.ndarray) -> list[np.ndarray]:
    """Group the indices of a non-negative integer array by value, in ascending order of value."""
    order = np.argsort(codes.astype(np.min_scalar_type(codes.max())), kind="stable")
    return np.split(order, run_starts(codes[order])[1:])


def find(sorted_values: np.ndarray, search_values: np.ndarray) -> np.ndarray:
    """Return the index of each search value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(search_values), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, search_values), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == search_values, indices, -1)


def rank_key(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Scale scores by `10**decimals` and round half away from zero, matching the `rank_key` column function."""
    scaled = scores * 10.0**decimals
    return np.trunc(scaled + np.copysign(0.5, scaled))


def top_k_per_row(rows: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` keys per row, sorted by row, then key descending. Ties keep input order."""
    order = np.lexsort((-keys, rows.astype(np.min_scalar_type(rows.max(initial=0)))))
    return order[concat_ranges(0, np.bincount(rows)) < k]
