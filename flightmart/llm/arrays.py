"""Vectorized operations on text batches within a task, using NumPy views of Arrow buffers.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_VECTORS_PER_CACHE_BLOCK = 1 << 12
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(values.view(np.uint8))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets (a prefix sum starting at 0)."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into one concatenated array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows, each smaller than ``limit`` when its last row is excluded."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes or list elements to bound task memory usage."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return chunk_by_size(sizes.fill_null(0).to_numpy(), limit)


def make_segment_summer(
    indices: np.ndarray, offsets: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums the vectors selected by each row of the ragged array ``indices``.

    Rows of equal length are summed together, in blocks small enough to fit in the CPU cache.
    """
    order = np.argsort(np.diff(offsets), kind="stable")
    sizes = np.diff(offsets)[order]
    starts = offsets[order]
    inverse_order = np.argsort(order)
    bounds = pairwise(
        find_run_offsets(
            sizes, sizes_to_offsets(sizes)[:-1] // _VECTORS_PER_CACHE_BLOCK
        ).tolist()
    )
    blocks = [
        (lo, hi, indices.take(starts[lo:hi] + np.arange(sizes[lo])[:, None]))
        for lo, hi in bounds
    ]

    def sum_segments(vectors: np.ndarray) -> np.ndarray:
        sums = np.empty((len(sizes), vectors.shape[1]), vectors.dtype)
        ones = np.ones(sizes.max(initial=0), vectors.dtype)
        for lo, hi, block_idx in blocks:
            out = sums[lo:hi].ravel()
            np.dot(
                ones[: len(block_idx)],
                vectors.take(block_idx, axis=0).reshape(len(block_idx), len(out)),
                out=out,
            )
        return sums.take(inverse_order, axis=0)

    return sum_segments


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of 64-bit word hashes per text. A word is a run of bytes where ``in_word`` is true."""
    prev_in_word = np.append(False, in_word)
    curr_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != curr_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & curr_in_word)
    lengths = np.flatnonzero(is_boundary & prev_in_word) - starts
    windows = sliding_uint64(data)

    def hash_chunk(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    idx = np.repeat(long_words, n_extra_chunks)
    skip = 8 * expand_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(hashes, idx, hash_chunk(starts[idx] + skip, lengths[idx] - skip))
    return hashes, np.searchsorted(starts, offsets)
