"""Hashing and ragged indexing on NumPy arrays.

A ragged array is stored as flat values plus the length of each run (contiguous segment).
"""

import numpy as np
import pandas as pd
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GATHER_BLOCK_SIZE = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits. `data` needs eight padding bytes after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    span_ids, block_indices = enumerate_runs((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[span_ids]
    offsets = 8 * (block_indices + 1)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks + mix64(offsets)))
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    return run_indices(lengths), concat_ranges(
        np.zeros(len(lengths), np.int64), lengths
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_runs(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Concatenate the runs at `indices`, using Arrow to copy each run in bulk."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    selected = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).take(
        indices
    )
    return np.frombuffer(selected.buffers()[2], values.dtype)


def gather_into(values: np.ndarray, indices: np.ndarray, out: np.ndarray) -> None:
    """Fill `out` with `values[indices]`, in blocks so that the upcast indices fit in CPU cache."""
    for start in range(0, len(indices), _GATHER_BLOCK_SIZE):
        block = slice(start, start + _GATHER_BLOCK_SIZE)
        values.take(indices[block], out=out[block], mode="wrap")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the inverse mapping."""
    codes, uniques = pd.factorize(keys, size_hint=len(keys) // 4)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, codes


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices with a total size of at most `limit` each.

    An element larger than `limit` gets its own slice.
    """
    offsets = lengths_to_offsets(sizes)
    slices = []
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        slices.append(slice(start, end))
        start = end
    return slices


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Group the bytes of all values by byte position (byte shuffle) to improve compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.ravel()


def from_byte_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    """Restore the values from the output of `to_byte_planes`."""
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
