"""Tests for the source divergence audit and prefix refinement against pure-Python references."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.divergence.audit import audit_sources
from shelfspark.llm.divergence.iceberg import refine_prefixes
from shelfspark.llm.divergence.pairs import compute_pairwise_divergences
from shelfspark.llm.divergence.postings import build_term_postings
from shelfspark.sinks.workspace import materialize
from shelfspark.statements import load_statement
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS, lower
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted,
    get_sample_dir,
)

SCHEMA = "lang string, source string, text string"
INTERNAL_COLUMN_NAMES = (
    "term prefix opens uses p q total terms sources item value part slice panel".split()
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def gap(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def reference_audit(rows: list[tuple], min_documents: int) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_weights(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        smoothed_total = sum(term_counts[term] + 2 for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // smoothed_total
            for term in vocab
        }

    def rank_items(scores: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [(item, scores[item], rank) for rank, item in enumerate(sorted_items, 1)]

    result = []
    for lang, counts_by_source in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = compute_weights(sum(counts_by_source.values(), Counter()), vocab)
        weights = {
            source: compute_weights(term_counts, vocab)
            for source, term_counts in counts_by_source.items()
        }
        for source, p in weights.items():
            pair_scores = {
                other: sum(gap(p[t], weights[other][t]) for t in vocab)
                for other in weights
                if other != source
            }
            term_scores = {
                t: gap(p[t], q[t])
                for t in vocab
                if counts_by_source[source][t] and p[t] > q[t]
            }
            result += [
                (lang, source, "pair", *entry) for entry in rank_items(pair_scores)
            ]
            result += [
                (lang, source, "term", *entry) for entry in rank_items(term_scores)[:10]
            ]
    return sort_rows(result)


@pytest.fixture(scope="module")
def rows():
    """Generate documents whose terms share long prefixes and have lengths around each level's width."""
    rng = random.Random(11)
    stems = ["a" * size for size in (1, 3, 4, 7, 8, 15, 16, 33)] + [
        "abcé",
        "ÀB",
        "漢字漢",
        "😀",
        "￠",
    ]

    def make_text() -> str:
        words = (
            rng.choice(stems) + "".join(rng.choices("bCé", k=n % 4)) for n in range(12)
        )
        return rng.choice([" ", "1", "_", "'\n"]).join(words)

    langs = ["en", "en", "de", "", None]
    sources = ["hot"] * 5 + ["é", "z", "Z", "😀", "￠", "", None]
    records = [
        (rng.choice(langs), rng.choice(sources), make_text()) for _ in range(300)
    ]
    records += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 4
    records += [("en", "silent", "1 2 3"), ("bare", "a", "rare"), ("bare", "b", None)]
    return records + [("alone", "only", "the same words")] * 5


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_audit_matches_reference(spark, rows, block_bytes):
    extra_columns = (
        F.lit("extra").alias(name)
        for name in ("doc_id", *COLLIDING_COLUMN_NAMES, *INTERNAL_COLUMN_NAMES)
    )
    docs = create_df(spark, rows, SCHEMA).select("*", *extra_columns)
    audit_df = audit_sources(docs, min_documents=4, block_bytes=block_bytes)
    actual = collect_sorted(audit_df)
    assert actual == reference_audit(rows, 4)
    assert ("bare", "a", "pair", "b", 0, 1) in actual
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(audit_df))


def test_each_level_keeps_exactly_the_frequent_prefixes(spark, rows):
    docs = create_df(spark, rows, SCHEMA).fillna("")
    levels = refine_prefixes(
        materialize(build_term_postings(docs, block_bytes=2000)), min_documents=5
    )
    assert [level.width for level in levels] == [4, 8, 16, 32, 64]
    for prev_width, level in zip([0, 4, 8, 16, 32], levels, strict=True):
        doc_freqs = Counter()
        for lang, _, text in rows:
            terms = [term.encode() for term in extract_terms(text)]
            doc_freqs.update(
                {(t[: level.width], lang or "") for t in terms if len(t) >= prev_width}
            )
        frequent_prefixes = [
            (*prefix, doc_freq)
            for prefix, doc_freq in doc_freqs.items()
            if doc_freq >= 5
        ]
        assert collect_sorted(level.survivors) == sort_rows(frequent_prefixes)
        assert len(frequent_prefixes) < len(doc_freqs)


def test_tiled_pairwise_divergences_match_brute_force(spark):
    rng = random.Random(3)
    sources = "abcdefghijk"
    terms = [f"t{n}" for n in range(40)]
    default_p = {source: rng.randrange(1, 1000) for source in sources}
    p = {
        (s, t): rng.randrange(10**9) + 2
        for s in sources[1:]
        for t in rng.sample(terms, 9)
    }
    lang_columns = {
        "sources": F.lit(len(sources)),
        "terms": F.lit(len(terms)),
        "lang": F.lit("en"),
    }
    observed_df = create_df(
        spark, [(*cell, p[cell]) for cell in p], "source string, term string, p long"
    )
    defaults_df = create_df(spark, default_p.items(), "source string, p long")

    result_df = compute_pairwise_divergences(
        observed_df.withColumns(lang_columns),
        defaults_df.withColumns(lang_columns),
        2,
        slice_terms=7,
    )
    assert collect_sorted(result_df) == [
        (
            "en",
            a,
            b,
            sum(
                gap(p.get((a, t), default_p[a]), p.get((b, t), default_p[b]))
                for t in terms
            ),
        )
        for a, b in permutations(sources, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_sql_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    audit_df = queries.source_divergence(spark, sample_dir)
    assert_matches_sql(audit_df, sample_dir, load_statement("source_divergence"))
