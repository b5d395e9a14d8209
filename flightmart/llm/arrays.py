"""Utilities for ragged NumPy arrays, including conversion to and from Arrow.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator: its increment and its two mixing constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default), returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    reduced = ufunc.reduceat(values[: bounds[-1]], bounds[nonempty_rows])
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), reduced.dtype)
    result[nonempty_rows] = reduced
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 ``values`` with the SplitMix64 finalizer. Each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    rows: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to ``(values, bounds)``. Rows must not be null."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
