"""Byte-level BPE encoding with the ``tokenizers`` library, encoding each distinct word once.

A byte-level tokenizer preserves whitespace and attaches a space to the following word. Its
pre-tokenizer regex never matches across the start of a whitespace run or from a letter into
punctuation, so text can be split at those boundaries and the parts encoded independently.
"""

import json
import os
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfspark.llm.arrays import to_list_array, from_binary_array, lengths_to_offsets
from shelfspark.llm.tokens.library_encoder import LibraryEncoder
from shelfspark.llm.tokens.word_cache import WordCache
from shelfspark.llm.words import Spans, between, is_letter, is_one_of

_SPACES, _PUNCTUATION = b" \n", b".,"
# Words the pre-tokenizer never splits: an optional space, then Latin, Greek or Cyrillic letters.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρά-ώЀ-ҁ]+$"
# Printable bytes map to their Latin-1 character; the rest map to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 256 + np.arange(len(_UNPRINTABLE_BYTES))


class ByteLevelEncoder:
    """Byte-level BPE encoder that matches ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        # Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether a tokenizer uses the byte-level regex and is safe to apply per word."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"[\s.,]|^\w+$", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        return self._cache.encode(_words(texts))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_pretoken = pc.match_substring_regex(words, _SINGLE_PRETOKEN_PATTERN)
        others = words.filter(pc.invert(is_pretoken)).to_pylist()
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ]

        data, offsets = from_binary_array(words.filter(is_pretoken))
        chars = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        model = self._tokenizer.model
        for start, end in pairwise(offsets.tolist()):
            ids.append([token.id for token in model.tokenize(chars[start:end])])

        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        encoded = to_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))
        return encoded.take(np.argsort(pc.sort_indices(is_pretoken), kind="stable"))


def _words(texts: pa.Array) -> Spans:
    """Split at unambiguous starts of whitespace runs and between a letter and punctuation."""
    data, offsets = from_binary_array(texts)
    # Besides printable ASCII, two-byte UTF-8 characters from U+00C0 up are never whitespace.
    ends_non_space = between(data, "!", "~")
    ends_non_space[1:] |= between(data[:-1], "\xc3", "\xdf")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & is_one_of(data[1:], _SPACES)
    is_boundary[1:-1] |= is_letter(data[:-1]) & is_one_of(data[1:], _PUNCTUATION)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


@lru_cache(maxsize=1)
def fastest_encoder(definition: str) -> ByteLevelEncoder | LibraryEncoder:
    """Return the fastest encoder for a tokenizer JSON, cached so a worker's tasks share it."""
    return (ByteLevelEncoder if ByteLevelEncoder.suits(definition) else LibraryEncoder)(
        definition
    )
