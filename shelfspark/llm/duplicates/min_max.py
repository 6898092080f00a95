"""Shingling, min-max hash signatures and exact Jaccard comparison.

Based on Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity" (2013). Under a random
permutation, two sets share their maximum with the same probability as their minimum: their Jaccard
similarity. Keeping both halves the number of permutations needed for a given signature length, and
since the two cannot be the same element, the estimate's variance is slightly lower.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    changes,
    dense_ranks,
    extend_hash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    window_hashes,
)
from shelfspark.llm.words import lower_case_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    Texts are near-duplicates if their sets of ASCII-lowercased ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent``. Each band holds the minimum and maximum under
    ``band_permutations`` permutations. With the defaults, the probability that a pair shares no
    band is about 3e-6 at the threshold and 2e-9 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_permutations: int = 3

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as flat values and offsets.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """
        words = lower_case_words(texts)
        shingles, offsets = window_hashes(
            words.hashes(), words.offsets, self.shingle_words
        )
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = changes(shingles)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its min and max under each permutation, or zeros if empty."""
        # Multiplying by an odd number permutes the 32-bit integers.
        seeds = np.arange(1, self.bands * self.band_permutations + 1)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        extrema = np.zeros((len(offsets) - 1, len(multipliers), 2), np.uint32)
        for i, multiplier in enumerate(multipliers):
            permuted = values * multiplier
            extrema[non_empty, i, 0] = np.minimum.reduceat(permuted, offsets[non_empty])
            extrema[non_empty, i, 1] = np.maximum.reduceat(permuted, offsets[non_empty])
        return extrema.reshape(len(extrema), 2 * len(multipliers))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature with the LSH bucket hash of each band."""
        bands = signatures.reshape(
            len(signatures), self.bands, 2 * self.band_permutations
        )
        hashes = mix64(np.arange(1, self.bands + 1))
        for i in range(bands.shape[2]):
            hashes = extend_hash(hashes, bands[:, :, i])
        return hashes

    def link(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component of near-duplicates.

        Uses exact Jaccard similarity and is intended for a few thousand sets. The symmetric
        difference of two sets equals that of their diffs from the majority set. These diffs are
        small for texts based on one template, and an inverted index finds the sets that share each
        diff entry. Visited sets are never compared again.
        """
        sizes, (set_ids, diff_shingles) = np.diff(offsets), _diff_from_majority(
            shingles, offsets
        )
        diff_sizes = np.bincount(set_ids, minlength=len(sizes))
        posting_sizes = np.bincount(diff_shingles)
        diff_offsets = lengths_to_offsets(diff_sizes)
        posting_offsets = lengths_to_offsets(posting_sizes)
        postings = np.sort(diff_shingles << 32 | set_ids).astype(np.int32)

        components = np.arange(len(sizes))
        unvisited = np.arange(len(sizes))
        while len(unvisited):
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier and len(unvisited):
                current = frontier.pop()
                current_diff = diff_shingles[
                    diff_offsets[current] : diff_offsets[current + 1]
                ]
                matching_sets = postings.take(
                    concat_ranges(
                        posting_offsets[current_diff], posting_sizes[current_diff]
                    )
                )
                overlap = np.bincount(matching_sets, minlength=len(sizes))[unvisited]
                sym_diff_sizes = (
                    diff_sizes[current] + diff_sizes[unvisited] - 2 * overlap
                )
                total_sizes = sizes[current] + sizes[unvisited]
                is_similar = 100 * (total_sizes - sym_diff_sizes) >= self.percent * (
                    total_sizes + sym_diff_sizes
                )
                components[unvisited[is_similar]] = components[current]
                frontier += unvisited[is_similar].tolist()
                unvisited = unvisited[~is_similar]
        return components


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (set index, shingle ID) pairs where a set differs from the majority of sets."""
    (_, shingle_ids), set_ids, num_sets = (
        dense_ranks(shingles),
        parent_indices(offsets),
        len(offsets) - 1,
    )
    is_majority = 2 * np.bincount(shingle_ids) > num_sets
    majority_ids = np.flatnonzero(is_majority)
    in_majority = is_majority[shingle_ids]
    is_missing = np.ones((num_sets, len(majority_ids)), bool)
    is_missing[
        set_ids[in_majority], lengths_to_offsets(is_majority)[shingle_ids[in_majority]]
    ] = False
    missing_rows, missing_columns = np.nonzero(is_missing)
    pairs = np.concatenate(
        [
            (set_ids << 32 | shingle_ids)[~in_majority],
            missing_rows << 32 | majority_ids[missing_columns],
        ]
    )
    pairs.sort()
    return pairs >> 32, pairs & 0xFFFFFFFF
