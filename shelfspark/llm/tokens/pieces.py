"""Row-wise SentencePiece encoding and decoding of columns, without a shuffle.

Token ids match the SentencePiece library and are computed as shortest paths through a transducer.
Null text is treated as empty and encodes to no ids; null ids decode to an empty string. Decoding is
lossless, except that a literal U+2581 becomes a space and some models collapse spaces.
"""

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shelfspark.llm.tasks import CHUNK_BYTES, chunk_slices, map_texts, ship_library
from shelfspark.llm.tokens.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from shelfspark.llm.tokens.transducer import Transducer
from shelfspark.llm.tokens.word_cache import WordCache
from shelfspark.llm.words import Spans

_LATTICE_BYTES = 2**15


class SentencePieceTokenizer:
    """Tokenizer that reads a model file on the driver and serializes it with the tasks."""

    def __init__(self, model_path: str):
        self._content = Path(model_path).read_bytes()
        PieceModel.parse(self._content)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each text as an array of piece ids."""
        return map_texts(
            lambda texts: _load_codec(self._content).encode(texts), text, "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode id arrays to text, skipping control ids. Invalid UTF-8 becomes U+FFFD."""

        def apply(id_lists: pa.Array) -> pa.Array:
            return _load_codec(self._content).decode(id_lists)

        ship_library(SparkSession.active())
        return F.arrow_udf(apply, "string")(F.array_compact(ids))

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for each input row.

        ``round_trip`` is true if the ids decode back to the original text. Duplicate rows are
        kept, other columns are ignored, and empty input gives an empty result. A span fully
        covered by overlapping pieces, such as a repeated letter, is searched one character at a
        time.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            codec = _load_codec(self._content)
            ids = codec.encode(texts)
            round_trip = pc.equal(codec.decode(ids), texts)
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return_type = "struct<ids: array<int>, round_trip: boolean>"
        encoded_col = map_texts(
            encode_and_verify, "text", return_type, CHUNK_BYTES // 8
        )
        n_tokens = F.size("coded.ids").cast("long").alias("n_tokens")
        encoded_df = docs.select("doc_id", encoded_col.alias("coded"))
        return encoded_df.select("doc_id", "coded.ids", n_tokens, "coded.round_trip")


class PieceCodec:
    """Encodes and decodes Arrow arrays within a task."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._collapse_spaces = model.collapse_spaces
        self._transducer = Transducer(model)
        id_type = np.min_scalar_type(len(model.pieces))
        self._cache = WordCache(self._search, slots=2**19, pool=2**22, id_type=id_type)
        inner_space = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        self._pieces_span_words = any(
            inner_space.search(piece.text) for piece in model.pieces
        )
        surfaces = [
            _surface_bytes(piece, model.unknown_surface) for piece in model.pieces
        ]
        self._surfaces, self._surface_offsets = from_binary_array(
            pa.array(surfaces, pa.binary())
        )
        self._begins_word = np.array(
            [piece.text.startswith(SPACE_MARK) for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts. If no piece spans a word boundary, each distinct word is encoded once."""
        data, offsets = from_binary_array(self._normalise(texts))
        is_word_boundary = np.zeros(len(data), bool)
        if not self._pieces_span_words:
            # The second check avoids splitting after a literal U+2581, detected by its last byte.
            after_non_space = (data[:-1] != ord(" ")) & (
                data[:-1] != SPACE_MARK.encode()[-1]
            )
            is_word_boundary[1:] = (data[1:] == ord(" ")) & after_non_space
        words = Spans.runs(data, offsets, np.ones(len(data), bool), is_word_boundary)
        return to_list_array(*self._cache.encode(words))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Each id has a single surface form, so no search is needed."""
        slices = chunk_slices(id_lists.value_lengths(), CHUNK_BYTES // 8)
        return pa.array(
            [text for s in slices for text in self._decode(id_lists[s])], pa.string()
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._collapse_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        if self._dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return (
            pc.utf8_rtrim(texts, f" {SPACE_MARK}") if self._collapse_spaces else texts
        )

    def _search(self, words: pa.Array) -> pa.ChunkedArray:
        slices = chunk_slices(pc.binary_length(words), _LATTICE_BYTES)
        encoded_chunks = [self._transducer.encode(words[s]) for s in slices]
        return pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))

    def _decode(self, id_lists: pa.ListArray) -> list[str]:
        ids, offsets = from_list_array(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._begins_word):
            raise ValueError("an id lies outside the vocabulary")
        starts = self._surface_offsets.take(ids)
        ends = self._surface_offsets[1:].take(ids)
        if self._dummy_prefix:
            non_empty = np.append(np.flatnonzero(ends > starts), len(ids))
            first_idx = non_empty[np.searchsorted(non_empty, offsets[:-1])]
            first_idx = first_idx[first_idx < offsets[1:]]
            starts[first_idx] += self._begins_word[ids[first_idx]]
        lengths = ends - starts
        content = self._surfaces.take(concat_ranges(starts, lengths))
        texts = to_binary_array(content, lengths_to_offsets(lengths)[offsets])
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def _surface_bytes(piece: Piece, unknown_surface: str) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    special_surfaces = {PieceType.CONTROL: "", PieceType.UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.kind, piece.text.replace(SPACE_MARK, " ")
    ).encode()


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(content))
