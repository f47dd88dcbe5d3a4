"""Ragged arrays stored as a flat numpy array plus row offsets, and vectorized hash functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX64_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The two multipliers of MurmurHash3's 32-bit finalizer.
_MIX32_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values across all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values across all ``columns``."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the new offsets. Sorts ``values`` in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_run_start = changes(values)
    is_run_start[offsets[offsets < len(values)]] = True
    return values[is_run_start], lengths_to_offsets(row_sums(is_run_start, offsets))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary or string column to a flat ``dtype`` array and row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offset_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each row to a single binary value containing the bytes of its elements."""
    offset_buf = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buf = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buf, data_buf]
    )


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _MIX64_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def mix32(values: np.ndarray) -> np.ndarray:
    """Hash 32-bit integers bijectively, at a fraction of the cost of :func:`mix64`."""
    hashes = values ^ (values >> np.uint32(16))
    for multiplier, shift in zip(_MIX32_MULTIPLIERS, (13, 16)):
        hashes *= multiplier
        hashes ^= hashes >> np.uint32(shift)
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned ``values``, in log(width) passes."""
    window_size = 1
    modulus = 2 ** (8 * values.itemsize)
    while window_size < width:
        step = min(window_size, width - window_size)
        hashes = values[:-step] * values.dtype.type(
            (pow(_GOLDEN_RATIO_64, window_size, modulus) | 3) ^ 4
        )
        hashes += values[step:]
        values, window_size = hashes, window_size + step
    return values
