"""Language-independent numeric features for lines of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    changes,
    extend_hash,
    from_binary_array,
    list_sums,
    parent_indices,
    mix64,
    is_duplicate,
)
from shelfspark.llm.words import (
    Spans,
    between,
    is_letter,
    is_one_of,
    is_space,
    lower_case_words,
)

FEATURE_COUNT = 18


class LineFeatures(NamedTuple):
    """The feature vector and length of each non-blank line, with per-text ``offsets``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for every non-blank line of the texts. Lengths are in code points."""
    data, text_offsets = from_binary_array(texts)
    words = lower_case_words(texts)
    lines = _non_blank_line_spans(data, text_offsets, words)
    byte_offsets = np.append(lines.starts, len(data))
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    word_counts = np.diff(word_offsets)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return list_sums(byte_mask, byte_offsets, np.int32)

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return list_sums(word_mask, word_offsets, np.int32) / word_counts

    lengths = lines.ends - lines.starts - count_bytes(data & 0xC0 == 0x80)
    letter_mask = is_letter(data) | (data >= 0x80)
    digit_mask = between(data, "0", "9")
    punctuation_mask = is_one_of(data, b".,;:'\"()-")
    symbol_mask = ~(letter_mask | digit_mask | punctuation_mask | is_space(data))
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    line_word_keys = hashes + mix64(parent_indices(word_offsets))
    text_word_keys = hashes + mix64(parent_indices(words.offsets))
    previous_hashes = np.where(
        changes(parent_indices(words.offsets)), 0, np.roll(hashes, 1)
    )

    features = [
        np.log1p(lengths) / 5,
        np.log(lengths / word_counts) / 2,
        1 / word_counts,
        count_bytes(between(data, "A", "Z")) / lengths,
        count_bytes(digit_mask) / lengths,
        count_bytes(punctuation_mask) / lengths,
        count_bytes(symbol_mask) / lengths,
        between(data[lines.starts], "A", "Z"),
        is_one_of(data[lines.ends - 1], b".?\"'"),
        word_fraction(word_lengths <= 3),
        word_fraction(word_lengths > 20),
        word_fraction(~letter_mask[words.starts]),
        word_fraction(symbol_mask[words.ends - 1]),
        word_fraction(punctuation_mask[words.ends - 1]),
        word_fraction(~changes(line_word_keys)),
        word_fraction(is_duplicate(line_word_keys)),
        word_fraction(is_duplicate(extend_hash(text_word_keys, previous_hashes))),
        is_duplicate(lines.hashes() + mix64(parent_indices(lines.offsets))),
    ]
    return LineFeatures(
        np.stack(features, axis=1, dtype=np.float32), lengths, lines.offsets
    )


def _non_blank_line_spans(
    data: np.ndarray, text_offsets: np.ndarray, words: Spans
) -> Spans:
    """Return the span of each non-blank line, trimmed to its first and last word."""
    lines = Spans.runs(data, text_offsets, data != ord("\n"))
    first, stop = np.searchsorted(words.starts, [lines.starts, lines.ends])
    starts = words.starts[first[first < stop]]
    ends = words.ends[stop[first < stop] - 1]
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))
