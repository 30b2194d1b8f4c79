"""Ragged arrays: variable-length lists stored as a flat NumPy array plus lengths or offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    dtype = np.int64 if values.dtype.kind in "biu" else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def to_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into an Arrow list array. Values must be sorted by parent index."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
