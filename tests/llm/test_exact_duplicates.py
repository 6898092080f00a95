"""Tests for exact deduplication."""

from collections import defaultdict
from hashlib import sha256

import pytest

from shelfspark.llm.duplicates.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from shelfspark.llm.queries import exact_duplicate_groups
from shelfspark.statements import load_statement
from tests.llm.corpus import documents, lower, make_edge_case_rows
from tests.support import assert_matches_sql, sort_rows, collect_sorted, get_sample_dir

COMMON_PREFIX = "the same beginning " * 10
ROWS = [
    *make_edge_case_rows(),
    (1, COMMON_PREFIX + "one"),
    (2, COMMON_PREFIX + "two"),
    (3, COMMON_PREFIX.upper() + "ONE"),
    (4, "É"),
    (5, "é"),
    (6, "Café"),
    (7, "cAFé"),
    (None, "café"),
    *((n, "a hot text") for n in range(100, 400)),
]


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[lower(text)].append(doc_id)
    return ids_by_text


def max_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("prefix_chars", [1, 64])
def test_groups_duplicates_by_full_text(spark, prefix_chars):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), prefix_chars, with_sha256=True
    )
    assert collect_sorted(result_df) == sort_rows(
        (
            doc_id,
            max_id(ids),
            len(ids),
            doc_id == max_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups().items()
        for doc_id in ids
    )


def test_skips_later_hash_stages_once_text_is_unique(spark):
    texts = ["a length of its own", "abcd", "wxyz", "same start 1", "same start 2"]
    flagged_df = flag_duplicate_candidates(
        documents(spark, enumerate(texts)).select("doc_id", "text"), prefix_chars=4
    )
    hashes = collect_sorted(flagged_df, "doc_id", "prefix", "digest")
    assert [2 - row.count(None) for row in hashes] == [0, 1, 1, 2, 2]


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = [
        (lower(row.text), row.doc_id, row.digest) for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (text, max_id(ids), "extra") for text, ids in groups().items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    result_df = exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_statement("exact_duplicate_groups"))
