"""Ragged arrays in NumPy: flat values plus offsets (``bounds``), where list ``i`` is ``bounds[i]:bounds[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds for lists of the given sizes: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start:start + size`` into one index array."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    bounds = bounds_from_sizes(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per list, without copying ``values``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def to_struct_lists(
    list_indices: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``n_lists`` lists of structs from ``fields``. The ascending ``list_indices`` map structs to lists."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_lists + 1)), structs
    )
