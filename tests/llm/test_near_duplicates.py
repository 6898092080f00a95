"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.duplicates.min_max import SimilarityConfig
from shelfspark.llm.duplicates.near import find_near_duplicates
from shelfspark.llm.queries import near_duplicate_classes, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import sort_rows, collect_sorted, get_sample_dir, shuffle_meter


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= 80 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in shingle_sets
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 30,
        *(edited(rng, original, rng.randint(1, 8)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randint(10, 40))}" for _ in range(60)),
        *(make_numbered_words("chain", 8 * step, 100) for step in range(60)),
        *(make_numbered_words("tie", 0, count) for count in (84, 104)),
        *(make_numbered_words("miss", 0, count) for count in (83, 104)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    expected = brute_force_near_duplicates(rows, 5)
    assert (
        collect_sorted(find_near_duplicates(documents(spark, rows), block_sets=4))
        == expected
    )
    cluster_by_id = {row[0]: row[2] for row in expected}
    at_cutoff_a, at_cutoff_b, below_cutoff_a, below_cutoff_b = (
        cluster_by_id[doc_id] for doc_id, _ in rows[-4:]
    )
    assert at_cutoff_a == at_cutoff_b and below_cutoff_a != below_cutoff_b


def make_templated_documents(count: int, choices: int) -> list[tuple]:
    """Generate documents from a 400-word template with 20 fields of `choices` values each."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        field_values = (f"f{n}-{rng.randrange(choices)}" for n in range(20))
        rows.append(
            (
                doc_id,
                " ".join(
                    next(field_values) if n % 20 == 9 else f"w{n}" for n in range(400)
                ),
            )
        )
    return rows


def test_templated_document_clusters_match_brute_force(spark):
    rows = make_templated_documents(300, choices=6)
    expected = brute_force_near_duplicates(rows, 4)
    clusters_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4), block_sets=2
    )
    assert (
        collect_sorted(clusters_df) == expected
        and 100 < sum(is_canonical for *_, is_canonical in expected) < 280
    )


def test_shuffle_size_scales_linearly_for_templated_documents(spark):
    def measure_shuffle_bytes(count: int) -> int:
        docs_df = documents(spark, make_templated_documents(count, choices=12))
        with shuffle_meter(spark) as shuffle_metrics:
            find_near_duplicates(docs_df, SimilarityConfig(shingle_words=4)).count()
        return shuffle_metrics.bytes

    assert measure_shuffle_bytes(2000) < 5 * measure_shuffle_bytes(500)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_null_ids_rank_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (None, "alone"),
        (8, ""),
        (9, None),
    ]
    assert collect_sorted(find_near_duplicates(documents(spark, rows))) == [
        (7, 1, 7, True),
        (7, 1, 7, True),
        (8, 0, 8, True),
        (9, 0, 9, True),
        (None, 1, 7, False),
        (None, 1, None, True),
    ]


def test_job_matches_brute_force_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_sorted(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_near_duplicates(rows, 4)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        make_numbered_words(f"p{pair}-", start, 8)
        for pair in range(2000)
        for start in (0, 2)
    ]
    signatures = config.signatures(*config.shingle_sets(pa.array(texts)))
    matches = signatures[::2] == signatures[1::2]
    assert matches[:, ::2].mean() == pytest.approx(0.6, abs=0.005)
    assert matches[:, 1::2].mean() == pytest.approx(0.6, abs=0.005)
    assert np.var(matches.mean(axis=1)) < 0.6 * 0.4 / matches.shape[1]
