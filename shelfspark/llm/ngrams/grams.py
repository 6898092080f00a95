"""N-gram extraction and shard routing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    to_binary_array,
    changes,
    extend_hash,
    from_binary_array,
    index_in,
    argsort_by_high_bits,
    mix64,
)
from shelfspark.llm.words import lower_case_words

# Sentinel hashes for the start-of-text and end-of-text tokens.
START, END = mix64(np.array([1, 2])) >> 1

FAN_OUT = 8192

_ROUTE_BITS = 28


class Ngrams(NamedTuple):
    """N-grams as word hashes: 63 bits for the ``first`` word, and 32 for each of the ``rest``.

    Later words need fewer bits because they only have to be unique within their context.
    """

    first: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> tuple["Ngrams", np.ndarray]:
        """Return the n-gram starting at each token, sentinels included, and per-text offsets."""
        words = lower_case_words(texts)
        offsets = words.offsets + 2 * np.arange(len(texts) + 1)
        sentinels = np.tile([START, END], len(texts))
        tokens = np.insert(
            words.hashes() >> 1, np.repeat(words.offsets, 2)[1:-1], sentinels
        )
        rest = np.empty((len(tokens), order - 1), np.uint32)
        shifted = tokens.astype(np.uint32)
        for position in range(order - 1):
            shifted = np.roll(shifted, -1)
            shifted[offsets[1:] - 1] = 0
            rest[:, position] = shifted
        return cls(tokens, rest), offsets

    @classmethod
    def from_columns(cls, messages: pa.Table | pa.RecordBatch, order: int) -> "Ngrams":
        """Deserialize the output of ``to_columns``, concatenating all rows."""
        first, _ = from_binary_array(messages["first"], np.uint64)
        return cls(
            first,
            from_binary_array(messages["rest"], np.uint32)[0].reshape(-1, order - 1),
        )

    def to_columns(self, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Serialize to binary columns for a Spark shuffle, with one row per offset range."""
        return {
            name: to_binary_array(values, offsets)
            for name, values in self._asdict().items()
        }

    def take(self, indices: np.ndarray) -> "Ngrams":
        """Return the n-grams at the given indices."""
        return Ngrams(self.first.take(indices), self.rest.take(indices, axis=0))

    def context_keys(self) -> Iterator[np.ndarray]:
        """Yield the n-grams' prefix hashes for each prefix length from 1 to ``order - 1``."""
        keys = self.first
        yield keys
        for words in self.rest.T[:-1]:
            keys = extend_hash(keys, words)
            yield keys


class RoutedNgrams(NamedTuple):
    """Deduplicated ``grams`` grouped by shard; ``places`` maps each input n-gram to its index."""

    grams: Ngrams
    places: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ShardRouter:
    """Partitions n-grams by first word, so that n-grams sharing a context are co-located.

    Contexts in ``hot`` would skew their shard, so they are further partitioned by the next word.

    If every block wrote to every shard, the message count would be quadratic in the corpus size.
    Instead, a sender writes to at most ``fan_out`` *spans* (contiguous ranges of shards), and relay
    stages forward the messages to the individual shards.
    """

    shard_count: int
    hot: np.ndarray
    fan_out: int = FAN_OUT

    @property
    def spans(self) -> list[int]:
        """The number of shards a message covers at each hop, using as few hops as possible."""
        num_hops = next(n for n in count(1) if self.fan_out**n >= self.shard_count)
        branching_factor = next(n for n in count(1) if n**num_hops >= self.shard_count)
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    def route(self, ngrams: Ngrams, span: int) -> RoutedNgrams:
        """Sort n-grams by shard span and deduplicate. A few harmless duplicates may remain."""
        contexts = list(ngrams.context_keys())
        routing_keys = ngram_hashes = extend_hash(contexts[-1], ngrams.rest[:, -1])
        for keys in reversed(contexts):
            routing_keys = np.where(index_in(self.hot, keys) >= 0, routing_keys, keys)
        # The high bits determine the shard; the low bits make duplicate n-grams adjacent.
        sort_keys = (
            mix64(routing_keys) << 64 - _ROUTE_BITS | ngram_hashes >> _ROUTE_BITS
        )
        sort_order = argsort_by_high_bits(sort_keys)
        is_new = changes(ngram_hashes.take(sort_order))
        inverse = np.empty(len(sort_order), np.uint32)
        unique_indices = sort_order.compress(is_new)
        inverse[sort_order] = np.cumsum(is_new, dtype=np.uint32) - 1

        routing_hashes = sort_keys.take(unique_indices) >> 64 - _ROUTE_BITS
        shards = (routing_hashes * self.shard_count >> _ROUTE_BITS).astype(
            np.int32
        ) // span
        starts = np.flatnonzero(changes(shards))
        return RoutedNgrams(
            ngrams.take(unique_indices),
            inverse,
            shards[starts],
            np.append(starts, len(shards)),
        )
