"""A single model shard: an n-gram trie whose levels are Elias-Fano sequences.

Based on Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). Each
level lists the children of the previous level, grouped by parent. ``pointers`` holds the offset of
each parent's children. ``words`` holds each child's word id plus the last value before its sibling
group, which makes the level one increasing sequence, so a child is found by a successor search for
that sum. Each child stores its discounted probability in one byte, and each parent stores its
backoff weight in one byte.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from shelfspark.llm.arrays import (
    changes,
    dense_ranks,
    extend_hash,
    index_in,
    lengths_to_offsets,
)
from shelfspark.llm.ngrams.elias_fano import EliasFano, encode
from shelfspark.llm.ngrams.grams import START, Ngrams

CERTAIN, IMPOSSIBLE = 0, 255
# The codebook covers 16 orders of magnitude, with the finest resolution near probability 1.
_DECADES = 16
PROBABILITIES = np.append(10.0 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest ``PROBABILITIES`` entry for each probability."""
    scaled = np.sqrt(-np.log10(probabilities.clip(10.0**-_DECADES, 1)) / _DECADES)
    return np.rint(scaled * (IMPOSSIBLE - 1)).astype(np.uint8)


class TrieShard(NamedTuple):
    """A shard's encoded ``arrays`` and its partial sums of the cross-shard statistics.

    A node split across shards is weighted by the fraction of its occurrences in this shard, so it
    is counted exactly once in the total.
    """

    arrays: dict[str, np.ndarray]
    tokens: int
    vocabulary: float
    hot_probabilities: np.ndarray
    hot_backoffs: np.ndarray


def build_trie(
    ngrams: Ngrams,
    counts: np.ndarray,
    hot_keys: np.ndarray,
    hot_counts: np.ndarray,
    discount: float,
) -> TrieShard:
    """Build a trie with absolute discounting, summing the counts of duplicate n-grams."""

    def get_global_counts(
        keys: np.ndarray, local_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = index_in(hot_keys, keys)
        return indices, np.where(
            indices >= 0, np.append(hot_counts, 0)[indices], local_counts
        )

    def sum_by_hot_key(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(indices + 1, weights, len(hot_keys) + 1)[1:]

    keys, nodes = dense_ranks(ngrams.first)
    local_counts = np.bincount(nodes, counts)
    hot_indices, totals = get_global_counts(keys, local_counts)
    num_tokens = int(local_counts[keys != START].sum())
    vocab_size = (local_counts / totals)[keys != START].sum()
    lexicon, word_ids = dense_ranks(ngrams.rest.reshape(-1))
    sequences = {
        "roots": keys,
        "counts": lengths_to_offsets(totals),
        "lexicon": lexicon,
    }
    arrays = {name: encode(values) for name, values in sequences.items()}
    hot_probabilities, hot_backoffs = np.zeros((2, len(hot_keys)))

    for level, words in enumerate(word_ids.reshape(ngrams.rest.shape).T):
        children, nodes = dense_ranks(nodes.astype(np.int64) * len(lexicon) + words)
        parents, words = np.divmod(children, len(lexicon))
        num_children = np.bincount(parents)
        parent_totals = totals
        parent_hot_indices = hot_indices[parents]
        keys, local_counts = extend_hash(keys[parents], lexicon[words]), np.bincount(
            nodes, counts
        )
        hot_indices, totals = get_global_counts(keys, local_counts)
        probabilities = (totals - discount) / parent_totals[parents]
        local_fractions = local_counts / totals
        hot_probabilities += sum_by_hot_key(
            hot_indices, local_fractions * probabilities
        )
        hot_backoffs += sum_by_hot_key(
            parent_hot_indices, local_fractions * discount / parent_totals[parents]
        )

        deltas = np.where(changes(parents), words + 1, np.diff(words, prepend=0))
        arrays[f"pointers{level}"] = encode(lengths_to_offsets(num_children))
        arrays[f"words{level}"] = encode(lengths_to_offsets(deltas))
        arrays[f"probabilities{level}"] = quantise(probabilities)
        arrays[f"backoffs{level}"] = quantise(discount * num_children / parent_totals)
    return TrieShard(
        arrays, num_tokens, float(vocab_size), hot_probabilities, hot_backoffs
    )


class LookupResult(NamedTuple):
    """For each n-gram, the ``counts`` of its first word and quantised codes for each later word.

    ``probabilities`` encodes the word's discounted probability given its context, and ``backoffs``
    that context's backoff weight. Past the longest matching prefix, they decode to 0 and 1.
    """

    counts: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


def lookup_ngrams(
    arrays: Mapping[str, np.ndarray] | None, ngrams: Ngrams
) -> LookupResult:
    """Look up each n-gram's longest matching prefix. ``arrays`` is None for an empty shard."""
    counts = np.zeros(len(ngrams.first), np.int64)
    probabilities = np.full(ngrams.rest.shape, IMPOSSIBLE, np.uint8)
    backoffs = np.full(ngrams.rest.shape, CERTAIN, np.uint8)
    if arrays is None:
        return LookupResult(counts, probabilities, backoffs)

    lexicon = EliasFano(arrays["lexicon"])
    cumulative_counts = EliasFano(arrays["counts"])
    nodes, found = EliasFano(arrays["roots"]).successor(ngrams.first.view(np.int64))
    rows, nodes = np.flatnonzero(found), nodes[found]
    counts[rows] = cumulative_counts[nodes + 1] - cumulative_counts[nodes]
    for level in range(ngrams.rest.shape[1]):
        pointers = EliasFano(arrays[f"pointers{level}"])
        words = EliasFano(arrays[f"words{level}"])
        backoffs[rows, level] = arrays[f"backoffs{level}"].take(nodes)
        unique_hashes, inverse = dense_ranks(ngrams.rest[rows, level])
        word_ids, in_lexicon = (
            array.take(inverse)
            for array in lexicon.successor(unique_hashes.astype(np.int64))
        )
        # ``words`` has a leading zero, so a pointer indexes the value just before its sibling group.
        indices, found = words.successor(words[pointers[nodes]] + word_ids + 1)
        found &= in_lexicon & (indices <= pointers[nodes + 1])
        rows, nodes = rows[found], indices[found] - 1
        probabilities[rows, level] = arrays[f"probabilities{level}"].take(nodes)
    return LookupResult(counts, probabilities, backoffs)
