"""A word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import from_list_array, lengths_to_offsets, concat_ranges
from shelfspark.llm.words import Spans


class WordCache:
    """A fixed-size, direct-mapped cache from word hashes to token ids, wrapping a slow ``encode``.

    A word's hash determines its slot, and a collision evicts the existing entry. Token ids are
    appended to a pool of dtype ``id_type``. The whole cache is cleared when the pool overflows.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        slots: int = 2**22,
        pool: int = 2**24,
        id_type=np.int32,
    ):
        self._encode = encode
        self._hashes = np.zeros(slots, np.uint64)
        self._places = np.zeros((slots, 2), np.int32)
        self._pool = np.empty(pool, id_type)
        self._used = 0

    def encode(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return the concatenated token ids with per-text offsets."""
        hashes = words.hashes()
        slots = (hashes >> 1).view(np.int64) % len(self._hashes)
        pool_ranges = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes.take(slots) != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]

        new_ids, offsets = from_list_array(self._encode(words.texts(unique_misses)))
        new_ranges = np.stack([self._used + offsets[:-1], np.diff(offsets)], axis=1)
        pool_ranges[misses] = new_ranges[inverse]
        if self._used + len(new_ids) <= len(self._pool):
            pool = self._pool
            pool[self._used : self._used + len(new_ids)] = new_ids
            self._used += len(new_ids)
            self._hashes[slots[unique_misses]], self._places[slots[unique_misses]] = (
                hashes[unique_misses],
                new_ranges,
            )
        else:
            pool = np.concatenate([self._pool[: self._used], new_ids])
            self._hashes[:], self._used = 0, 0

        starts, lengths = pool_ranges.T
        token_ids = pool.take(concat_ranges(starts, lengths)).astype(
            np.int32, copy=False
        )
        return token_ids, lengths_to_offsets(lengths)[words.offsets]
