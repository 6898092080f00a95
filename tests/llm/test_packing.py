"""Tests for sequence packing: each token is packed once, windows are full and steps are balanced."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm import queries
from shelfspark.llm.arrays import to_list_array
from shelfspark.llm.packing.inputs import (
    IGNORE_INDEX,
    build_model_inputs,
    shuffle_steps,
)
from shelfspark.llm.packing.sequences import pack_documents, explode_pieces
from shelfspark.llm.packing.steps import balance_steps
from shelfspark.llm.packing.tiers import pack_windows
from shelfspark.llm.tokens.byte_level import ByteLevelEncoder, fastest_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted, get_sample_dir

INTERNAL_COLUMN_NAMES = "context n_tokens cost pieces start length doc_tokens offset sequence_id lot".split()


def get_vocabulary_path() -> str:
    return queries.resolve_tokenizer_path("byte_bpe_50k.json")


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path())


def plain_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def layout(lengths: list[int], tiers: tuple[int, ...]) -> list[tuple]:
    return sorted(
        (w.size, [piece.length for piece in w.pieces])
        for w in pack_windows(lengths, tiers)
    )


def test_per_word_encoding_matches_full_text_encoding():
    parts = [*" \n\t.,'1sA  \x85\x1cà漢", "  ", "éя", "ll", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(parts, repeat=3)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    rng = random.Random(5)
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(3000)]
    texts += [
        f"x {chr(code_point)}a{chr(code_point)}\n\n y" for code_point in range(0x600)
    ]

    encoder = fastest_encoder(Path(get_vocabulary_path()).read_text(encoding="utf-8"))
    assert isinstance(encoder, ByteLevelEncoder)
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_byte_level_encoder_rejects_unsupported_tokenizer():
    tokenizer_json = Path(
        queries.resolve_tokenizer_path("word_bpe_49k.json")
    ).read_text(encoding="utf-8")
    assert not ByteLevelEncoder.suits(tokenizer_json)


def test_documents_are_assigned_to_smallest_fitting_tier():
    assert layout([16, 8, 3, 1, 4], (4, 8, 16)) == [
        (4, [3, 1]),
        (4, [4]),
        (8, [8]),
        (16, [16]),
    ]
    assert layout([40], (4, 8, 16)) == [(8, [8]), (16, [16]), (16, [16])]
    assert layout([5, 11, 6, 10], (4, 16)) == [(16, [10, 6]), (16, [11, 5])]


def test_gaps_are_filled_from_shorter_tiers_without_splitting_where_possible():
    assert layout([9, 10, 7, 5, 4, 2], (8, 16)) == [
        (8, [5]),
        (16, [9, 7]),
        (16, [10, 4, 2]),
    ]
    assert layout([14, 6], (4, 8, 16)) == [(4, [4]), (16, [14, 2])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 90)), st.sets(st.integers(1, 40), min_size=1, max_size=4)
)
def test_tokens_are_packed_exactly_once_with_at_most_one_partial_window(lengths, tiers):
    windows = list(pack_windows(lengths, list(tiers)))
    doc_by_position = [
        doc_index for doc_index, length in enumerate(lengths) for _ in range(length)
    ]
    pieces = [
        range(start, start + length) for w in windows for start, length in w.pieces
    ]
    assert sorted(position for piece in pieces for position in piece) == list(
        range(len(doc_by_position))
    )
    assert all(
        doc_by_position[piece[0]] == doc_by_position[piece[-1]] for piece in pieces
    )
    assert all(0 <= window.gap < window.size in tiers for window in windows)
    assert [window.size for window in windows if window.gap] in ([], [min(tiers)])


def test_documents_that_fit_a_window_are_rarely_split():
    rng = random.Random(2)
    lengths = [min(1024, 1 + int(rng.lognormvariate(5.5, 1))) for _ in range(3000)]
    windows = list(pack_windows(lengths, (256, 512, 1024)))
    assert {window.size for window in windows} == {256, 512, 1024}
    assert sum(len(window.pieces) for window in windows) < 1.1 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, rng.randrange(60))) for n in range(200)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows).select(
        "*", *(F.lit(0).alias(name) for name in INTERNAL_COLUMN_NAMES)
    )
    sequences_df = pack_documents(
        docs_df.repartition(6), get_vocabulary_path(), 7, (16, 64), 1000
    )

    actual = Counter()
    for piece in explode_pieces(sequences_df).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    encoded = [(doc_id, [*plain_ids(text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )

    sizes = collect_sorted(
        sequences_df, "sequence_id", "context", "n_tokens", F.length("ids")
    )
    assert len({size[0] for size in sizes}) == len(sizes)
    assert all(4 * n_tokens == n_bytes for *_, n_tokens, n_bytes in sizes)
    assert sum(context != n_tokens for _, context, n_tokens, _ in sizes) <= 1


def test_empty_input_returns_no_sequences_or_steps(spark):
    sequences_df = pack_documents(documents(spark, []), get_vocabulary_path(), 0)
    assert (
        explode_pieces(sequences_df).collect()
        == balance_steps(sequences_df, 8, 1024).collect()
        == []
    )
    assert build_model_inputs(sequences_df, 0).collect() == []


def test_model_inputs_respect_piece_boundaries(spark):
    sequences_df = pack_documents(
        documents(spark, make_edge_case_rows()), get_vocabulary_path(), 0, (97, 256)
    )
    expected = []
    for row in sequences_df.collect():
        ids, pad_length = (
            np.frombuffer(row.ids, "<u4").tolist(),
            row.context - row.n_tokens,
        )
        segments = [
            ids[piece.offset : piece.offset + piece.length] for piece in row.pieces
        ]
        positions = [
            position for segment in segments for position in range(len(segment))
        ] + [0] * pad_length
        targets = [
            id_ for segment in segments for id_ in (*segment[1:], IGNORE_INDEX)
        ] + [IGNORE_INDEX] * pad_length
        boundaries = list(accumulate(map(len, segments), initial=0))
        expected.append(
            (row.sequence_id, boundaries, ids + [-1] * pad_length, positions, targets)
        )

    assert any(-1 in inputs[2] for inputs in expected)
    assert collect_sorted(
        build_model_inputs(sequences_df, pad_id=-1, chunk_tokens=1000)
    ) == sort_rows(expected)


def test_training_order_shuffles_whole_steps_across_tiers(spark):
    rows = [(n, 4 << n % 2, n // 6) for n in range(120)]
    steps_df = create_df(spark, rows, "sequence_id long, context long, step long")
    order = collect_sorted(shuffle_steps(steps_df, seed=1), "turn", "context", "step")

    assert set(Counter(order).values()) == {3}
    assert [position for position, *_ in order[::3]] == list(range(40))
    assert {context for _, context, _ in order[:30]} == {4, 8}
    for seed in (1, 2):
        repartitioned_order = collect_sorted(
            shuffle_steps(steps_df.repartition(3), seed), "turn", "context", "step"
        )
        assert (repartitioned_order == order) == (seed == 1)


def test_steps_group_by_similar_cost_and_assign_devices_in_snake_order(spark):
    rows = (
        [(n, 4, 100 - n) for n in range(9)]
        + [(n, 8, 5) for n in (10, 11, 12)]
        + [(20, 16, 1)]
    )
    sequences_df = create_df(spark, rows, "sequence_id long, context long, cost long")
    steps = collect_sorted(balance_steps(sequences_df, devices=2, device_tokens=8))
    assert [step[2] for step in steps] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 0, 0, 1, 0]
    assert [step[3] for step in steps] == [0, 1, 1, 0, 0, 1, 1, 0, 0, 0, 1, 0, 0]


def test_sample_data_is_packed_without_gaps_or_padding(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()

    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sort_rows(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        doc_offsets[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc}
    assert sum(size not in (256, 512, 1024) for size in sequence_offsets.values()) <= 1
