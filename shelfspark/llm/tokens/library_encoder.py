"""Text encoding with the ``tokenizers`` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfspark.llm.arrays import to_list_array, from_binary_array, from_list_array
from shelfspark.llm.tokens.word_cache import WordCache
from shelfspark.llm.words import Spans, is_letter, is_one_of, is_space

_BATCH_TEXTS = 4096
_IDS_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = " It's 42  o'clock,\tsaid\n\nZoë.\r\n-- x\x0by\x0c! the quick, jumbled fox?!' vows:zap.gz "


class LibraryEncoder:
    """Encoder that matches ``tokenizers`` with ``add_special_tokens=False``.

    A tokenizer that splits on whitespace and punctuation encodes words independently. In that case
    each distinct word is encoded once, and lowercase ASCII words go straight to the model because
    they need no normalization or pre-tokenization. This fast path is enabled only if it produces
    the same ids as full encoding on a set of probe texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        self.by_word = self._treats_words_alone()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        if self.by_word:
            return self._cache.encode(_words(texts))
        return from_list_array(pa.array(self._encode_in_full(texts), _IDS_TYPE))

    def _encode_in_full(self, texts: pa.Array) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), _BATCH_TEXTS):
            batch = texts[start : start + _BATCH_TEXTS].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_lower = pc.match_substring_regex(words, "^[a-z]+$")
        model = self._tokenizer.model
        lowercase_tokens = map(model.tokenize, words.filter(is_lower).to_pylist())
        ids = self._encode_in_full(words.filter(pc.invert(is_lower)))
        ids += [[token.id for token in tokens] for tokens in lowercase_tokens]
        return pa.array(ids, _IDS_TYPE).take(
            np.argsort(pc.sort_indices(is_lower), kind="stable")
        )

    def _treats_words_alone(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if pre_tokenizer is None or pre_tokenizer.pre_tokenize_str(" \t\n\x0b\x0c\r"):
            return False
        probes = pa.array(
            [_PROBE_TEXT, *(f"a{token.content}z" for token in added_tokens.values())]
        )
        ids_by_word = to_list_array(*self._cache.encode(_words(probes)))
        return ids_by_word.to_pylist() == self._encode_in_full(probes)


def _words(texts: pa.Array) -> Spans:
    """Split on whitespace and before punctuation that follows a letter."""
    data, offsets = from_binary_array(texts)
    is_trailing_punct = is_one_of(data, b".,:;!?") & np.roll(is_letter(data), 1)
    return Spans.runs(data, offsets, ~is_space(data), is_trailing_punct)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> LibraryEncoder:
    """Return the encoder for a tokenizer JSON, cached so a worker's tasks share its word cache."""
    return LibraryEncoder(definition)
