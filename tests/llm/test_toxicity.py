"""Tests for the factorization machine and toxicity scoring."""

import random
import re
import string
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm.arrays import from_binary_array
from shelfspark.llm.classifiers.factorization import FactorizationMachine
from shelfspark.llm.classifiers.toxicity import ToxicityModel
from shelfspark.llm.queries import read_table, toxicity_scores
from shelfspark.llm.words import Spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted, get_sample_dir

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    # The insult and group name are synthetic. A text is toxic only if it contains both.
    rng = random.Random(4)
    suffixes = ["", "vile", "Zorks", "Zorks are vile!"]
    rows = [(n, f"{generate_text(rng, 30)} {suffixes[n % 4]}") for n in range(800)]
    labels = [(n, int(n % 4 == 3)) for n in range(800)] + [
        (None, 1),
        (1000, None),
        (999, 1),
    ]
    rows = [(n, f"are {text}") for n, text in rows] + make_edge_case_rows()
    return ToxicityModel.fit(
        documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(-1.0, rng.normal(size=5), rng.normal(size=(5, 3)))
    examples = [[0, 2, 3, 4], [], [1]]
    log_odds = [
        -1.0
        + fm.weights[features].sum()
        + sum(fm.factors[a] @ fm.factors[b] for a, b in combinations(features, 2))
        for features in examples
    ]
    actual = fm.probabilities(np.array([0, 2, 3, 4, 1]), np.array([0, 4, 4, 5]))
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))


def reference_term_hashes(text: str | None) -> set[int]:
    def hash_terms(terms: list[bytes]) -> np.ndarray:
        data, offsets = from_binary_array(pa.array(terms, pa.binary()))
        return Spans(data, offsets[:-1], offsets[1:], offsets).hashes()

    words = re.findall(b"[a-z0-9\x80-\xff]+", lower(text).encode())
    prefixes = [word[:size] for word in words for size in (4, 5, 7) if len(word) > size]
    return {int(value) >> 33 for value in (*hash_terms(words), *~hash_terms(prefixes))}


def test_scores_match_reference_implementation(spark):
    sample_df = read_table(spark, get_sample_dir("sf0.001"), "documents")
    rows = collect_sorted(sample_df, "doc_id", "text") + make_edge_case_rows()
    rng = np.random.default_rng(2)
    terms = sorted(set().union(*(reference_term_hashes(text) for _, text in rows)))[
        ::40
    ]
    weights = rng.normal(0, 0.2, len(terms))
    factors = rng.normal(0, 0.05, (len(terms), 3))
    model = ToxicityModel(
        np.array(terms, np.int32), FactorizationMachine(-1.0, weights, factors)
    )

    for text, score in (
        documents(spark, rows).select("text", model.score("text")).collect()
    ):
        features = np.flatnonzero(np.isin(terms, list(reference_term_hashes(text))))
        interactions = sum(
            factors[a] @ factors[b] for a, b in combinations(features, 2)
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(1 - weights[features].sum() - interactions))
        )
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_model_learns_positive_term_interaction(spark, model):
    texts = ["", "vile weather", "zorks sing", "VILE, those zorks"]
    scores = np.array(
        spark.range(1).select(*(model.score(F.lit(t)) for t in texts)).first()
    )
    assert scores[:3].max() < 0.3 and scores[3] > 0.9
    neither, insult, group, both = np.log(scores / (1 - scores))
    assert both - neither > (insult - neither) + (group - neither) + 1


def test_edge_case_rows_score_low_and_long_text_is_not_truncated(spark, model):
    rows = [*make_edge_case_rows(), (1, f"vile {EDGE_CASE_TEXTS[-1]} zorks")]
    actual = documents(spark, rows).select("doc_id", model.score("text")).collect()
    assert len(actual) == len(rows)
    assert all(
        0.9 < score <= 1 if doc_id == 1 else 0 <= score < 0.3
        for doc_id, score in actual
    )


def test_feature_selection_drops_weakly_correlated_term(spark):
    texts = ["the", "vile the"] * 5 + ["", "vile the"] + ["", "vile"] * 4
    rows = [(n, f"{n} {texts[n % 20]}") for n in range(4000)]
    labels_df = create_df(spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    assert len(ToxicityModel.fit(documents(spark, rows), labels_df).terms) == 1


def test_detects_unseen_variant_of_short_insult(spark):
    # The insult is synthetic and has a different suffix in each example.
    rng = random.Random(5)
    insults = [
        f"grob{''.join(rng.choices(string.ascii_lowercase, k=3))}" for _ in range(300)
    ]
    rows = [
        (n, f"{generate_text(rng, 30)} {insults[n] * (n % 10 == 0)}")
        for n in range(300)
    ]
    labels_df = create_df(spark, [(n, int(n % 10 == 0)) for n, _ in rows], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    toxic_score, clean_score = (
        spark.range(1).select(*map(model.score, map(F.lit, ["grob0", "grow0"]))).first()
    )
    assert toxic_score > 0.7 > 0.1 > clean_score


def test_learns_every_insult_in_large_vocabulary(spark):
    # The insults are synthetic strings of random letters.
    rng = random.Random(6)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1000)]
    rows = [(n, f"{n} {insults[n // 24] * (n % 4 == 0)}") for n in range(24_000)]
    labels_df = create_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    assert (
        documents(spark, enumerate(insults)).where(model.score("text") < 0.7).count()
        == 0
    )


def test_learns_interaction_between_insult_and_class_neutral_group_term(spark):
    # The insult and group names are synthetic. Each group appears in half of each class.
    toxic = ["vile zorks", "vile blens"]
    clean = ["vile", "zorks", "blens", "zorks blens"]
    texts = toxic + clean * 2
    rows = [(n, f"{n} {texts[n % 10]}") for n in range(1000)]
    labels_df = create_df(spark, [(n, int(n % 10 < 2)) for n, _ in rows], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    scores = (
        spark.range(1)
        .select(*(model.score(F.lit(text)) for text in toxic + clean))
        .first()
    )
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.3


def test_empty_training_set_gives_neutral_score(spark):
    model = ToxicityModel.fit(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert spark.range(1).select(model.score(F.lit("a"))).first()[0] == pytest.approx(
        0.5
    )


def test_job_predicts_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    test_rows = scored_df.where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in test_rows)
    assert np.mean([row.predicted for row in test_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in test_rows if not row.toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    scores = toxicity_scores(spark, data_dir).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)).collect(), scores)
