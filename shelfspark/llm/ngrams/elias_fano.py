"""Elias-Fano encoding of a non-decreasing sequence, queried without decompressing it.

Each value's low bits are stored verbatim and its high bits in unary: the value at index ``i`` sets
bit ``high + i``. This takes about ``2 + log2(universe / length)`` bits per value.
"""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16
# Capped so that a value's low bits can be read with a single unaligned 8-byte load.
_MAX_WIDTH = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode sorted values from 0 to ``2**63 - 1`` as bytes: header, low bits, then high bits."""
    values, length = values.astype("<i8"), len(values)
    max_value = int(values[-1]) if length else 0
    width = min(max((max_value // max(length, 1)).bit_length() - 1, 0), _MAX_WIDTH)
    value_bytes = values.view(np.uint8).reshape(length, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    high = np.zeros(length + (max_value >> width) + 64, bool)
    high[(values >> width) + np.arange(length)] = True
    header = np.array([length, width], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *(np.packbits(bits, bitorder="little") for bits in (low, high))]
    )


class EliasFano:
    """A view over an encoded sequence. The select indexes are built lazily."""

    def __init__(self, encoded: np.ndarray):
        self._length, self._width = encoded[:_HEADER_BYTES].view("<i8").tolist()
        low_bytes = (self._length * self._width + 7) // 8
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", encoded, _HEADER_BYTES, strides=(1,)
        )
        self._high = encoded[_HEADER_BYTES + low_bytes :]

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones.take(places) - places) << self._width | self._low(places)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Zeros in the high bit vector delimit the bucket of values that share a target's high bits.
        Buckets are small and are binary searched on their low bits.
        """
        buckets = targets >> self._width
        target_low_bits = targets & (1 << self._width) - 1
        indices, ends = (
            self._bucket_starts.take(b, mode="clip") for b in (buckets, buckets + 1)
        )
        active = np.flatnonzero(indices < ends)
        lo, hi = indices.take(active), ends.take(active)
        while len(active):
            mid = (lo + hi) >> 1
            is_below = self._low(mid) < target_low_bits.take(active)
            lo = lo + is_below * (mid + 1 - lo)
            hi = mid + is_below * (hi - mid)
            indices[active] = lo
            remaining = np.flatnonzero(lo < hi)
            active = active.take(remaining)
            lo = lo.take(remaining)
            hi = hi.take(remaining)
        return indices, (indices < ends) & (self._low(indices) == target_low_bits)

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zeros = np.flatnonzero(np.unpackbits(~self._high, bitorder="little").view(bool))
        return np.append(0, zeros - np.arange(len(zeros)))
