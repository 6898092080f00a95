"""Tests for the array helpers shared by all operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm.arrays import (
    KeyIndex,
    to_binary_array,
    from_binary_array,
    list_sums,
    is_duplicate,
)
from shelfspark.llm.tasks import chunk_slices
from shelfspark.llm.words import count_words, lower_case_words
from tests.llm.corpus import words


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x00\x1c aAzZé😀", max_size=30), max_size=6))
def test_word_splitting_matches_regex_reference(texts):
    spans = lower_case_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = spans.texts(np.arange(len(spans.starts))).to_pylist()
    assert actual == [word for text in texts for word in words(text)]
    assert np.diff(spans.offsets).tolist() == [len(words(text)) for text in texts]


def test_word_hash_uses_every_byte_and_ignores_context():
    variants = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(12)
        for char in "b\x00"
    ]
    shuffled = random.Random(1).sample(variants, len(variants))
    hashes, shuffled_hashes = (
        dict(
            zip(
                ordering,
                lower_case_words(pa.array([" ".join(ordering)])).hashes(),
                strict=True,
            )
        )
        for ordering in (variants, shuffled)
    )
    assert hashes == shuffled_hashes and len(set(hashes.values())) == len(variants)


def test_array_helpers_handle_empty_lists_at_any_position():
    values = np.array([1, 2, 1])
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert list_sums(values, offsets).tolist() == [0, 3, 0, 1, 0]
    assert is_duplicate(values).tolist() == [False, False, True]
    restored = from_binary_array(to_binary_array(values, offsets)[2:], np.int64)
    assert [part.tolist() for part in restored] == [[1], [0, 0, 1, 1]]


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    chunks = chunk_slices(pa.array([4, None, 4, 50, 1, 1]), limit=10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 4), (4, 6)]
    assert not list(chunk_slices(pa.array([], pa.int32())))


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\v\f\r\x08\x0e\x85\xa0"), max_size=8))
def test_counts_words_per_text(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert count_words(sliced).to_pylist() == [
        len(text.encode().split()) for text in texts
    ]


def test_key_index_finds_all_keys_without_false_positives():
    rng = random.Random(4)
    for count in (0, 1, 5000):
        keys = sorted({rng.randrange(-(2**63), 2**63) for _ in range(count)})
        positions = {key: pos for pos, key in enumerate(keys)}
        lookup_keys = [0, -1, 2**63 - 1, *keys, *(key ^ 1 for key in keys)]
        actual = KeyIndex(np.array(keys, np.int64)).find(np.array(lookup_keys))
        assert actual.tolist() == [
            positions.get(lookup_key, -1) for lookup_key in lookup_keys
        ]
