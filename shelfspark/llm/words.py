"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfspark.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Spans longer than this are hashed individually instead of in vectorized eight-byte chunks.
_LONG_SPAN_BYTES = 48
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, upper or lower case."""
    return between(data | 0x20, "a", "z")


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ASCII characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words, within a batch of texts.

    Span ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the spans by text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def runs(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        mask: np.ndarray,
        split_before: np.ndarray | None = None,
    ) -> "Spans":
        """Build spans from runs of true ``mask`` values.

        Runs are split at ``text_offsets`` and before each byte flagged in ``split_before``.
        """
        is_continuation = np.zeros(len(data) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=is_continuation[1:-1])
        is_continuation[text_offsets] = False
        if split_before is not None:
            is_continuation[:-1] &= ~split_before
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the spans at ``indices`` as an Arrow string array."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - self.starts[indices]
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).view(pa.utf8())

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each span's full contents."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def read_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _PREFIX_MASKS.take(remaining, mode="clip")

        hashes = mix64(read_chunk(self.starts, lengths)) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = read_chunk(self.starts[pending] + offset, remaining)
            hashes[pending] = mix64(hashes[pending]) ^ chunk
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                padded[self.starts[span] : self.ends[span]]
            )
        return mix64(hashes)


def lower_case_words(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters and split each text into words on ASCII whitespace."""
    data, text_offsets = from_binary_array(pc.ascii_lower(texts))
    return Spans.runs(data, text_offsets, ~is_space(data))


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, text_offsets = from_binary_array(texts)
    after_space = np.append(True, is_space(data))
    in_word = ~after_space[1:]
    after_space[text_offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(np.flatnonzero(in_word & after_space[:-1]), text_offsets)
        )
    )
