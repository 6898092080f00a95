"""Tests for source mixing by entropy balancing."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from shelfspark.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from shelfspark.llm.queries import read_table, source_mix
from shelfspark.sinks.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_rows, words
from tests.support import sort_rows, collect_sorted, get_sample_dir, shuffle_meter

WEIGHTS = cyclic_weights((5, 2, 1))


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    counts = {"B": 8, "a": 300, "b": 900, "é": 120, "￿": 150, "😀": 200, None: 250}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources, 2000)
    ]
    return (
        rows
        + [(*row, "b") for row in make_edge_case_rows()]
        + [(1, "tied " * 9, "a")] * 40
    )


@pytest.fixture(scope="module")
def plan(spark):
    rows_by_source = defaultdict(list)
    for row in plan_mix(documents(spark, make_corpus()), WEIGHTS).collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_plan_includes_every_row_with_its_word_count(plan):
    actual = [
        (row.doc_id, row.size, row.source) for rows in plan.values() for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(words(text)), source) for doc_id, text, source in make_corpus()
    )


def test_excess_quota_of_capped_sources_is_redistributed_by_weight(plan):
    sizes = {source: sum(row.size for row in rows) for source, rows in plan.items()}
    weights = {"B": 5, "a": 2, "b": 1, "é": 5, "￿": 2, "😀": 1, None: 5}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not sources_over_cap:
            break
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]
    targets = capped_targets | {
        source: weight * scale for source, weight in weights.items()
    }
    assert capped_targets and weights
    for source, rows in plan.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.002
        )


def test_sampling_rates_meet_target_with_one_exponential_tilt_per_source(plan):
    for rows in plan.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=1
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-9 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        for row in rows:
            assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            assert row.taken == row.copies * row.size


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, plan):
    docs_df = documents(spark, make_corpus()[::-1]).repartition(7)
    mixed_df = mix_sources(docs_df, WEIGHTS)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter()
    for row in (row for rows in plan.values() for row in rows):
        expected[row.doc_id, row.size, "extra"] += row.copies
    actual = Counter(
        (row.doc_id, len(words(row.text)), row.copies) for row in mixed_df.collect()
    )
    assert actual == expected


def test_drops_unweighted_source_and_keeps_source_with_no_words(spark):
    rows = [
        (1, "a b", "books"),
        (2, "c d", "spam"),
        (3, "", "spam"),
        (4, None, "blank"),
    ]
    plan_df = plan_mix(documents(spark, rows), named_weights({"books": 1, "blank": 1}))
    assert sort_rows(plan_df.select("doc_id", "target", "copies").collect()) == [
        (1, 4.0, 2),
        (2, 0.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 1),
    ]


def test_mix_does_not_shuffle_document_text(spark):
    rng = random.Random(6)
    rows = [(n, rng.randbytes(10_000).hex(), "ab"[n % 2]) for n in range(400)]
    docs_df = materialize(documents(spark, rows))
    with shuffle_meter(spark) as shuffle_metrics:
        assert materialize(mix_sources(docs_df, WEIGHTS)).count() == 400
    assert shuffle_metrics.bytes < 400 * 10_000 / 10


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), WEIGHTS).collect() == []


def reference_mix(rows: list[tuple]) -> dict[int, tuple]:
    """Return size, source size, target and rate by ID, using bisection over all documents."""

    def bisect(func, target_value: float, low: float, high: float) -> float:
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if func(middle) < target_value else (low, middle)
        return high

    def compute_rate(tilt: float, size: int) -> float:
        return math.exp(min(tilt * size, math.log(3)))

    def compute_target(scale: float, source: str) -> float:
        return min(scale * weights[source], 3 * totals[source])

    sizes = defaultdict(dict)
    for doc_id, text, source in rows:
        sizes[source][doc_id] = len(words(text))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    scale = bisect(
        lambda x: sum(compute_target(x, name) for name in sizes),
        sum(totals.values()),
        0,
        1e12,
    )

    expected = {}
    for source, doc_sizes in sizes.items():
        target, lengths = compute_target(scale, source), list(doc_sizes.values())
        tilt = bisect(
            lambda x, lengths=lengths: sum(
                size * compute_rate(x, size) for size in lengths
            ),
            target,
            -9,
            2,
        )
        expected |= {
            doc_id: (n, totals[source], target, compute_rate(tilt, n))
            for doc_id, n in doc_sizes.items()
        }
    return expected


def test_job_matches_reference_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = collect_sorted(
        read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    expected = reference_mix(rows)
    sampled_sizes = Counter()
    for row in source_mix(spark, sample_dir).collect():
        size, source_size, target, rate = expected.pop(row.doc_id)
        assert (row.size, row.source_size, row.target) == (
            size,
            source_size,
            pytest.approx(target),
        )
        assert (
            row.rate == pytest.approx(rate, abs=0.005)
            and abs(row.copies - rate) < 1.005
        )
        sampled_sizes[row.source, target] += row.taken
    assert not expected
    assert list(sampled_sizes.values()) == pytest.approx(
        [target for _, target in sampled_sizes], rel=0.03
    )
