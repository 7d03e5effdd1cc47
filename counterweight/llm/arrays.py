"""NumPy helpers for hashing and for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers well.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + 8]`` read as a 64-bit integer."""
    return np.ndarray((max(len(data) - 7, 0),), dtype, data, strides=(1,))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 where it is absent."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array that has no nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().to_numpy()
    )
