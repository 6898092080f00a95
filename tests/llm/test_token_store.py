"""Tests for the wavelet matrix and the token store."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfspark.llm.arrays import to_list_array
from shelfspark.llm.queries import read_table, token_shards, resolve_tokenizer_path
from shelfspark.llm.tokens.library_encoder import LibraryEncoder
from shelfspark.llm.tokens.store import TokenStore
from shelfspark.llm.tokens.wavelet import WaveletMatrix
from shelfspark.llm.tokens.word_cache import WordCache
from shelfspark.llm.words import lower_case_words
from shelfspark.sinks.workspace import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    create_hadoop_only_dir,
)
from tests.support import create_df, sort_rows, collect_sorted, get_sample_dir

VOCABULARY_FILE = "word_bpe_49k.json"
MANY_SHARDS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_token_ids(texts: list, name: str = VOCABULARY_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (512, 2), (1023, 3), (5000, 256), (200_000, 100_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, symbols):
    ids = np.random.default_rng(length).integers(0, symbols, length) * 3
    matrix = WaveletMatrix.from_arrays(WaveletMatrix.of(ids).to_arrays())
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in [*ids[:20], ids[-1], 1]:
        assert matrix.count(token) == np.count_nonzero(ids == token)
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))


def test_undersized_word_cache_returns_correct_ids():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    rng = random.Random(1)
    cache = WordCache(encode_as_bytes, slots=8, pool=60)
    for _ in range(200):
        texts = [generate_text(rng, rng.randint(0, 12), 40) for _ in range(3)]
        actual = to_list_array(
            *cache.encode(lower_case_words(pa.array(texts)))
        ).to_pylist()
        assert actual == [list(text.replace(" ", "").encode()) for text in texts]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "it 's <|endoftext|> ́a ΟΔΟΣ 12 x"
    ]
    rng = random.Random(3)
    texts += [
        "".join(rng.choices("asStlé1'.,!:-< \n\u0301\u00a0", k=30)) for _ in range(2000)
    ]
    encoder = LibraryEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert to_list_array(
        *encoder.encode(pa.array(texts))
    ).to_pylist() == reference_token_ids(texts, name)
    assert encoder.by_word == (name == VOCABULARY_FILE)


@pytest.mark.parametrize("mounted", [True, False])
def test_store_round_trips_and_queries_edge_case_rows(
    spark, tmp_path, out_dir, mounted
):
    rng = random.Random(8)
    store_dir = out_dir if mounted else create_hadoop_only_dir(spark, tmp_path)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, 20)) for n in rng.sample(range(900), 100)
    ]
    docs_df = documents(spark, rows)
    with session_settings(spark, MANY_SHARDS_CONF):
        store = TokenStore.write(
            docs_df,
            store_dir,
            resolve_tokenizer_path(VOCABULARY_FILE),
            1,
            shard_tokens=500,
        )
    assert store.manifest().count() > 4 and any(tmp_path.rglob("*.wavelet")) == mounted

    stored = store.documents().orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    doc_ids, texts = zip(*rows, strict=True)
    expected = sort_rows(
        zip(doc_ids, [[*ids, 1] for ids in reference_token_ids(texts)], strict=True)
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    assert (
        sort_rows(zip((row.doc_id for row in stored), token_ids, strict=True))
        == expected
    )
    assert [row.start for row in stored] == [0, *accumulate(map(len, token_ids[:-1]))]

    corpus = [
        (row.doc_id, token)
        for row, ids in zip(stored, token_ids, strict=True)
        for token in ids
    ]
    eos_occurrences = [
        (pos, doc_id) for pos, (doc_id, token) in enumerate(corpus) if token == 1
    ]
    assert collect_sorted(store.occurrences(1)) == eos_occurrences
    assert collect_sorted(store.counts([1, 49_000])) == [
        (1, len(eos_occurrences)),
        (49_000, 0),
    ]
    positions = [*range(0, len(corpus), 997), len(corpus) - 1]
    positions_df = create_df(
        spark, [(p,) for p in [*positions, -1, len(corpus), None]], "position long"
    )
    assert collect_sorted(store.tokens_at(positions_df)) == [
        (pos, *corpus[pos]) for pos in positions
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, out_dir):
    write_args = (
        documents(spark, []),
        out_dir,
        resolve_tokenizer_path(VOCABULARY_FILE),
        1,
    )
    assert TokenStore.write(*write_args).documents().collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_token_shards_reports_expected_checksums(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = []
    start = 0
    doc_ids, texts = zip(
        *collect_sorted(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert collect_sorted(token_shards(spark, data_dir)) == expected
