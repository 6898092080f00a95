"""Tests for the linear-chain CRF and document quality scoring."""

import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm.classifiers.chain_crf import ChainCrf, ChainLayout
from shelfspark.llm.classifiers.quality import QualityModel
from shelfspark.llm.queries import quality_scores, read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, create_df, collect_sorted, get_sample_dir

OFFSETS = np.array([0, 0, 1, 5, 5, 7])
LABEL_SCHEMA = "doc_id long, label int"


def good_line(chance: random.Random) -> str:
    return f"{generate_text(chance, chance.randint(8, 30)).capitalize()}."


def junk_line(chance: random.Random) -> str:
    # Synthetic test text, deliberately corrupted.
    return generate_text(chance, chance.randint(8, 30)).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    generators = [junk_line, good_line]
    rows = [
        (n, "\n".join(generators[n % 2](rng) for _ in range(4))) for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (None, 1),
        (1000, None),
        (999, 0),
        (1, 1),
    ]
    return QualityModel.fit(
        documents(spark, rows + make_edge_case_rows()),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(7, 2))
    crf = ChainCrf(rng.normal(size=7), 0.8)
    inputs = ChainLayout(OFFSETS).with_neighbours(features)
    labels = np.array([1, 0, 0, 1, 1, 0, 1])
    unary_scores = inputs @ crf.weights
    marginals = []
    expected_loss = 0.0
    for start, end in pairwise(OFFSETS):
        weights = {
            y: np.exp(
                unary_scores[start:end] @ y + 0.8 * sum(a == b for a, b in pairwise(y))
            )
            for y in product((0, 1), repeat=end - start)
        }
        marginals += list(
            sum(np.array(y) * w for y, w in weights.items()) / sum(weights.values())
        )
        expected_loss -= np.log(
            weights[tuple(labels[start:end])] / sum(weights.values())
        )
    assert crf.marginals(features, OFFSETS) == pytest.approx(marginals)

    loss, gradient = crf.loss(inputs, labels, ChainLayout(OFFSETS))
    assert loss == pytest.approx(expected_loss)
    for derivative, step in zip(gradient, np.eye(8) * 1e-6, strict=True):
        perturbed_crf = ChainCrf(crf.weights + step[:-1], crf.cohesion + step[-1])
        loss_delta = perturbed_crf.loss(inputs, labels, ChainLayout(OFFSETS))[0] - loss
        assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(9)
    lines = [
        make_line(rng)
        for make_line in [good_line] * 4 + [junk_line] * 3 + [good_line] * 2
    ]
    docs_df = documents(spark, [(1, "\n \n".join(lines))])
    score, line_scores = docs_df.select(
        model.score("text"), model.line_scores("text")
    ).first()
    assert [round(p) for p in line_scores] == [1, 1, 1, 1, 0, 0, 0, 1, 1]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in lines])
    )


def test_edge_case_scores_are_independent_of_adjacent_rows(spark, model):
    rows = make_edge_case_rows() + make_edge_case_rows()[::-1]
    actual = (
        documents(spark, rows).coalesce(1).select("text", model.score("text")).collect()
    )
    assert len(actual) == len(rows)
    for text, score in actual:
        assert score == pytest.approx(dict(actual)[text])
        assert 0 <= score <= 1 if words(text) else score == 0


def reference_line_features(text: str | None) -> list[tuple[int, list[float]]]:
    """Return the length and feature vector of each non-blank line."""
    letter = "A-Za-z\x80-\U0010ffff"
    punct = ".,;:'\"()\\-"
    symbol = f"[^{letter}0-9{punct} \t-\r]"
    line_features = []
    seen_lines = set()
    seen_bigrams = set()
    prev_word = None
    for line in filter(
        None, (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
    ):
        tokens, repeated_bigrams = words(line), 0
        for word in tokens:
            repeated_bigrams += (prev_word, word) in seen_bigrams
            seen_bigrams.add((prev_word, prev_word := word))
        char_counts = [
            len(re.findall(regex, line))
            for regex in ("[A-Z]", "[0-9]", f"[{punct}]", symbol)
        ]
        edge_regexes = (f"^[^{letter}]", rf"{symbol}\Z", rf"[{punct}]\Z")
        word_counts = [
            sum(len(word.encode()) <= 3 for word in tokens),
            sum(len(word.encode()) > 20 for word in tokens),
            *(
                sum(bool(re.search(regex, word)) for word in tokens)
                for regex in edge_regexes
            ),
            sum(a == b for a, b in pairwise(tokens)),
            len(tokens) - len(set(tokens)),
            repeated_bigrams,
        ]
        features = [
            math.log1p(len(line)) / 5,
            math.log(len(line) / len(tokens)) / 2,
            1 / len(tokens),
        ]
        features += [count / len(line) for count in char_counts]
        features += ["A" <= line[0] <= "Z", line[-1] in ".?\"'"]
        features += [count / len(tokens) for count in word_counts]
        line_features.append((len(line), [*features, line in seen_lines]))
        seen_lines.add(line)
    return line_features


def reference_crf_score(crf: ChainCrf, text: str | None) -> float:
    """Score a text with the standard forward-backward algorithm in probability space."""
    if not (lines := reference_line_features(text)):
        return 0.0
    lengths, features = zip(*lines, strict=True)
    inputs = zip(
        features,
        features[:1] + features[:-1],
        features[1:] + features[-1:],
        strict=True,
    )
    emissions = [
        np.array([1, math.exp(crf.weights @ [*a, *b, *c, 1])]) for a, b, c in inputs
    ]

    def compute_messages(sequence: list) -> list:
        messages = [np.ones(2)]
        for emission in sequence[:-1]:
            message = np.exp(crf.cohesion * np.eye(2)) @ (messages[-1] * emission)
            messages.append(message / message.sum())
        return messages

    beliefs = (
        np.array(compute_messages(emissions))
        * emissions
        * compute_messages(emissions[::-1])[::-1]
    )
    return np.average(beliefs[:, 1] / beliefs.sum(axis=1), weights=lengths)


def test_scores_match_reference_implementation(spark):
    sample_df = read_table(spark, get_sample_dir("sf0.001"), "documents")
    rows = collect_sorted(sample_df, "doc_id", "text") + make_edge_case_rows()
    crf = ChainCrf(np.random.default_rng(3).normal(scale=0.5, size=55), 0.7)
    actual = (
        documents(spark, rows).select("text", QualityModel(crf).score("text")).collect()
    )
    expected = [reference_crf_score(crf, text) for text, _ in actual]
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-5)


def test_scoring_handles_empty_input_and_long_documents(spark, model):
    assert documents(spark, []).select(model.score("text")).collect() == []
    assert (
        spark.range(1)
        .select(model.score(F.repeat(F.lit("A### B\n"), 100_000)))
        .first()[0]
        < 0.1
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = QualityModel.fit(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert spark.range(1).select(model.score(F.lit("a\nb"))).first()[
        0
    ] == pytest.approx(0.5)


def test_job_predicts_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    test_rows = scored_df.where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in test_rows if row.quality == label]
            )
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    scores = quality_scores(spark, data_dir).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)).collect(), scores)
