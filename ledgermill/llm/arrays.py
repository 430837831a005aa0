"""Executor-side helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sequence ``hashes`` updated with one more value appended to each sequence."""
    return splitmix64(hashes * _ODD_MULTIPLIER + values)


def window_keys(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of the window of ``size`` unsigned ``values`` at each index in ``starts``."""
    hashes = np.full(len(starts), size, np.uint64)
    for offset in range(size):
        hashes *= _ODD_MULTIPLIER
        hashes += values[offset:].take(starts)
    return splitmix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row ``sizes`` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and absolute position."""
    range_indices = sizes_to_row_indices(sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def members(
    offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in the selected rows, return its row's position in ``row_indices`` and its flat index."""
    return expand_ranges(
        offsets[row_indices], offsets[row_indices + 1] - offsets[row_indices]
    )


def find_matching_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``keys`` and ``sorted_keys`` of all pairs of equal values."""
    if not len(sorted_keys):
        return np.zeros((2, 0), np.int64)
    # Probing in sorted order improves CPU cache locality on large tables.
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.searchsorted(sorted_keys, keys)
    matches = np.flatnonzero(sorted_keys.take(starts, mode="clip") == keys)
    match_indices, positions = expand_ranges(
        starts[matches],
        np.searchsorted(sorted_keys, keys[matches], "right") - starts[matches],
    )
    return order[matches[match_indices]], positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_end_offsets(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the exclusive end offset of its run of equal rows."""
    offsets = np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))
    return np.repeat(offsets[1:], np.diff(offsets))


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Values must be below 2**31."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight exceeds ``limit`` by at most one row's weight."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one Arrow list per row. They must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=row_count)).astype(
            np.int32
        ),
        values,
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def compress_integers(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes, drop unused high-order planes and compress with zstd."""
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    )
    return (
        bytes([byte_width])
        + len(values).to_bytes(4)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers` into unsigned 64-bit integers."""
    byte_width = compressed[0]
    count = int.from_bytes(compressed[1:5])
    value_bytes = np.zeros((count, 8), np.uint8)
    if byte_width:
        planes = np.frombuffer(
            pa.decompress(compressed[5:], byte_width * count, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(planes.reshape(byte_width, count)):
            value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()
