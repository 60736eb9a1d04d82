"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy code.

``bounds`` holds the offsets: sequence ``i`` of ``values`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths) -> np.ndarray:
    """Return the bounds of consecutive sequences with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = bounds_from_lengths(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def from_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, which must have no nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    buffers = map(pa.py_buffer, ((bounds * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), bounds_from_lengths(lengths)


def to_lists(values, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the sequences. A dict of columns produces lists of structs."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


class Lockstep:
    """Time-major traversal order: the first value of every sequence, then the second, and so on.

    Each step is sorted by descending sequence length, so the sequences still active are a prefix
    of the previous step.

    Attributes:
        order: Flat array indices in traversal order.
        steps: Start and end offsets of each step in ``order``.
    """

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        sorted_starts = bounds[np.argsort(-lengths, kind="stable")]
        step_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        step_bounds = bounds_from_lengths(step_sizes)
        self.order = sorted_starts[
            ranges(np.zeros_like(step_sizes), step_sizes)
        ] + owners(step_bounds)
        self.steps = list(pairwise(step_bounds.tolist()))
