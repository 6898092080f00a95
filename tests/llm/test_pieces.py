"""Tests for the SentencePiece transducer against the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfspark.llm.queries import (
    load_sentencepiece_model,
    read_table,
    sentence_pieces,
    resolve_tokenizer_path,
)
from shelfspark.llm.tokens.piece_model import PieceType, PieceModel
from shelfspark.llm.tokens.pieces import PieceCodec
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import create_df, sort_rows, collect_sorted, get_sample_dir


@pytest.fixture(scope="module")
def content():
    return Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field. Its number must be below 2,048, and ints or byte lengths below 128."""
    wire_type = {int: 0, bytes: 2, float: 5}[type(value)]
    tag = field_number << 3 | wire_type
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    if isinstance(value, bytes):
        return tag_bytes + bytes([len(value)]) + value
    return tag_bytes + struct.pack("<f" if wire_type else "B", value)


def make_synthetic_model(
    model_type: int, prefix: int, collapse: int, fallback: int = 1
) -> bytes:
    """Build a serialized model with randomly scored pieces that may span words and merge in any order."""
    rng = random.Random(model_type)
    multi_char_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)]
    for text in ["a", "b", "▁", *rng.sample(multi_char_pieces, 70)]:
        score = -rng.uniform(1, 9)
        pieces.append(
            (text, score if model_type == 1 else float(round(score)), PieceType.NORMAL)
        )
    entries = (
        field(1, t.encode()) + field(2, s) + field(3, int(k)) for t, s, k in pieces
    )
    trainer_spec = field(3, model_type) + field(35, fallback)
    normalizer_spec = field(3, prefix) + field(4, collapse)
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


def test_encode_and_decode_match_library_on_random_text(content, library):
    rng = random.Random(1)
    codec = PieceCodec(PieceModel.parse(content))

    def generate_fragment() -> str:
        piece = library.id_to_piece(int(259 * (32_000 / 259) ** rng.random()))
        repeated_chars = rng.choice(" ▁=-.a\n😀\x00") * rng.randint(1, 40)
        return rng.choice([piece.replace("▁", " "), piece.strip("▁"), repeated_chars])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 10)))
        for _ in range(3000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    ids = [
        *library.encode(texts),
        [1, 272, 2],
        [0, 272],
        [3 + 0xFF, 272],
        [3 + ord(" "), 272],
        [],
    ]
    assert codec.decode(pa.array(ids)).to_pylist() == list(map(library.decode, ids))
    with pytest.raises(ValueError, match="outside the vocabulary"):
        codec.decode(pa.array([[32_000]]))


@pytest.mark.parametrize("model_type", [1, 2])
@pytest.mark.parametrize(("prefix", "collapse"), list(product((0, 1), repeat=2)))
def test_unigram_and_bpe_models_match_library_for_each_normalizer(
    model_type, prefix, collapse
):
    content = make_synthetic_model(model_type, prefix, collapse)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabbb  é", k=rng.randint(0, 25))) for _ in range(500)
    ]
    library = SentencePieceProcessor(model_proto=content)
    encoded = PieceCodec(PieceModel.parse(content)).encode(pa.array(texts)).to_pylist()
    for actual, expected in zip(encoded, library.encode(texts), strict=True):
        # Ignore order for unigram models: the same pieces in another order have the same path score.
        assert (
            sorted(actual) == sorted(expected)
            if model_type == 1
            else actual == expected
        )
        assert library.decode(actual) == library.decode(expected)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(make_synthetic_model(2, 1, 0, fallback=0))


def test_edge_case_rows_are_fully_encoded(spark, library):
    rows = [*make_edge_case_rows(), (1, "a literal ▁ mark")]
    encoded = library.encode([text or "" for _, text in rows])
    expected = [
        (doc_id, ids, len(ids), doc_id != 1)
        for (doc_id, _), ids in zip(rows, encoded, strict=True)
    ]
    assert collect_sorted(
        load_sentencepiece_model().encode_documents(documents(spark, rows))
    ) == sort_rows(expected)


def test_column_decode_round_trips_and_handles_nulls(spark):
    model = load_sentencepiece_model()
    round_trip_df = documents(spark, make_edge_case_rows()).select(
        "text", model.decode(model.encode("text"))
    )
    assert all(decoded == (text or "") for text, decoded in round_trip_df.collect())
    null_ids_df = create_df(spark, [(None,), ([272, None],)], "ids array<int>")
    assert collect_sorted(null_ids_df.select(model.decode("ids"))) == [("",), ("the",)]


def test_job_matches_library_on_sample_data(spark, library):
    sample_dir = get_sample_dir("sf0.01")
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = collect_sorted(
        sentence_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in rows]


def test_long_text_without_whitespace_matches_library(spark, library):
    (row,) = (
        load_sentencepiece_model()
        .encode_documents(documents(spark, [(1, "a" * 30_001)]))
        .collect()
    )
    assert row.ids == library.encode("a" * 30_001) and row.round_trip


def test_empty_input_returns_no_rows(spark):
    assert (
        load_sentencepiece_model().encode_documents(documents(spark, [])).collect()
        == []
    )
