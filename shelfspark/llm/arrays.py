"""NumPy helpers for vectorized processing within Spark tasks.

Ragged arrays (lists of lists) are stored as a flat ``values`` array plus ``offsets``, where list
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack values and offsets into an Arrow binary array, which Spark treats as opaque bytes."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    data_buf = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    offsets_buf = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array that has no nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.frombuffer(b"", dtype), lengths_to_offsets([])
    _, offsets_buf, data_buf = column.buffers()
    offset_type = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buf, offset_type, column.offset + len(column) + 1)[
        column.offset :
    ]
    values = np.frombuffer((data_buf or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets.astype(np.int64) - offsets[0]) // np.dtype(dtype).itemsize


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort unsigned 64-bit keys, ignoring the low bits needed to store an index."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value.

    A direct sort is several times faster than an argsort, so small values are sorted with their
    index packed into the unused bits. Large values are deduplicated before the argsort.
    """
    index_bits = len(values).bit_length()
    if values.min(initial=0) >= 0 and int(values.max(initial=0)) < 1 << 64 - index_bits:
        order = argsort_by_high_bits(values.astype(np.uint64) << index_bits)
        sorted_values = values.take(order)
        ranks = np.empty(len(values), np.int32)
        is_first = changes(sorted_values)
        ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return sorted_values.compress(is_first), ranks
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    distinct_ranks = np.empty(len(order), np.int32)
    distinct_ranks[order] = np.arange(len(order), dtype=np.int32)
    return distinct[order], distinct_ranks.take(encoded.indices.to_numpy())


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return ~changes(np.maximum.accumulate(codes))


def index_in(lookup: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a small unsorted lookup array, or -1 if not found."""
    return pc.index_in(pa.array(values), pa.array(lookup)).fill_null(-1).to_numpy()


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in a sorted array, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries)
    indices[sorted_keys.take(indices, mode="clip") != queries] = -1
    return indices


class KeyIndex:
    """A hash index over sorted 64-bit ``keys``, used in place of ``find`` for repeated lookups.

    Each key hashes to a slot that stores its index. Collisions fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = len(keys).bit_length() + 3
        slots = self._slots(keys)
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[slots] = np.arange(len(keys))
        self._places[slots[self._places[slots] != np.arange(len(keys))]] = -1

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query among the keys, or -1 if not found."""
        if not len(self._keys):
            return np.full(len(queries), -1)
        indices = self._places.take(self._slots(queries)).astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._keys, queries.take(collisions))
        return (indices + 1) * (self._keys.take(indices, mode="clip") == queries) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.asarray(keys, np.int64).view(np.uint64) * 0x9E3779B97F4A7C15
        return (hashes >> 64 - self._bits).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one unsigned value to each sequence."""
    return mix64(hashes * 0x9E3779B97F4A7C15 + values + 1)


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` values in each list of hashes.

    A non-empty list shorter than ``width`` produces a single window.
    """
    padding = width - 1
    padded = np.insert(values, np.repeat(offsets[1:], padding), 0)
    hashes = padded[: len(padded) - padding]
    for shift in range(1, width):
        hashes = extend_hash(hashes, padded[shift : shift + len(hashes)])

    lengths = np.diff(offsets)
    counts = np.maximum(lengths - padding, lengths > 0)
    starts = offsets[:-1] + padding * np.arange(len(lengths))
    return hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
