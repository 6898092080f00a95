"""Toxicity classifier based on a factorization machine over hashed terms.

Besides per-term weights, the model learns pairwise interactions, such as an insult that is only
toxic when a group of people is also mentioned. A term is an ASCII-lowercased alphanumeric token or
the stem of a longer token, which lets the model generalize to unseen word forms. Features are
binary: term frequency and position are ignored.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.arrays import (
    to_list_array,
    changes,
    from_binary_array,
    index_in,
    parent_indices,
)
from shelfspark.llm.classifiers.examples import (
    sample_labelled_examples,
    deduplicate_examples,
)
from shelfspark.llm.classifiers.factorization import (
    FactorizationMachine,
    TrainingConfig,
)
from shelfspark.llm.tasks import map_texts
from shelfspark.llm.words import Spans, between, is_letter
from shelfspark.operators.joins import attach, broadcast_if_small
from shelfspark.sinks.workspace import materialize

MAX_EXAMPLES = 30_000
STEM_BYTES = (4, 5, 7)
# Critical value of the G statistic at a significance level of 0.001.
MIN_EVIDENCE = 10.83
# Minimum change in the label's log odds. In a large sample even common words are significant, and
# their many pairwise interactions would cause any long text to be classified as toxic.
MIN_EFFECT = 1.0
# Number of probability bins used to stratify examples for the score test.
SCORE_BANDS = 10

_HASH_BITS = 31


@dataclass(frozen=True)
class ToxicityModel:
    """Selected term hashes and the model fitted on them. Scoring is per row, without a shuffle."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train a model on ``labels`` (``doc_id``, ``label``), where 1 is toxic.

        Feature selection runs in Spark over every term of at most ``max_examples`` full documents,
        and occurrences of the selected terms are collected to the driver for training. Terms that
        explain the residuals are then added and the model is refitted until no new term is found.
        Duplicate texts count as one example, and other columns are ignored. With no examples,
        every text scores 0.5.
        """
        examples = sample_labelled_examples(docs, labels, max_examples)
        hashed = examples.withColumn(
            "terms", map_texts(_extract_term_sets, "text", "array<int>")
        )
        examples = materialize(deduplicate_examples(hashed, "terms"))
        label_table = examples.select("key", "label").toArrow().sort_by("key")
        keys = label_table["key"].to_numpy()
        targets = label_table["label"].to_numpy()

        occurrences = examples.select("key", "label", F.explode("terms").alias("term"))

        def collect_occurrences(selected_terms: DataFrame) -> pa.Table:
            terms = broadcast_if_small(materialize(selected_terms))
            return attach(occurrences, terms, "term").select("key", "term").toArrow()

        collected = collect_occurrences(
            _select_terms_by_g_test(occurrences, len(targets), int(targets.sum()))
        )
        while True:
            terms, features = np.unique(
                collected["term"].to_numpy(), return_inverse=True
            )
            rows = np.searchsorted(keys, collected["key"].to_numpy())
            feature_sets = _distinct_per_row(rows, features, len(keys))
            machine = FactorizationMachine.fit(
                *feature_sets, targets, len(terms), training
            )
            significant_terms = _select_terms_by_score_test(
                occurrences, keys, targets, machine.probabilities(*feature_sets)
            )
            new_terms = pa.table({"term": np.setdiff1d(significant_terms, terms)})
            if not len(new_terms):
                return cls(terms, machine)
            collected = pa.concat_tables(
                [
                    collected,
                    collect_occurrences(docs.sparkSession.createDataFrame(new_terms)),
                ]
            )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and blank texts score like harmless ones."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            rows, terms = _terms(texts)
            features = index_in(self.terms, terms)
            feature_sets = _distinct_per_row(
                rows[features >= 0], features[features >= 0], len(texts)
            )
            return pa.array(self.machine.probabilities(*feature_sets))

        return map_texts(predict_batch, text, "double")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    data, offsets = from_binary_array(pc.ascii_lower(texts))
    words = Spans.runs(
        data, offsets, is_letter(data) | between(data, "0", "9") | (data >= 0x80)
    )
    rows = [parent_indices(words.offsets)]
    hashes = [words.hashes()]
    for stem_length in STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > stem_length)
        stems = replace(
            words,
            starts=words.starts[longer_words],
            ends=words.starts[longer_words] + stem_length,
        )
        rows.append(rows[0][longer_words])
        hashes.append(~stems.hashes())
    return np.concatenate(rows), (np.concatenate(hashes) >> (64 - _HASH_BITS)).astype(
        np.int32
    )


def _distinct_per_row(
    rows: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate the values within each row and return flat values and row offsets."""
    pairs = np.sort(rows << _HASH_BITS | values)
    pairs = pairs[changes(pairs)]
    offsets = np.searchsorted(pairs, np.arange(num_rows + 1) << _HASH_BITS)
    return (pairs & (1 << _HASH_BITS) - 1).astype(np.int32), offsets


def _extract_term_sets(texts: pa.Array) -> pa.Array:
    return to_list_array(*_distinct_per_row(*_terms(texts), len(texts)))


def _select_terms_by_g_test(
    occurrences: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Select terms whose presence is associated with the label, using a G-test."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        summands = (
            count * F.log(F.try_divide(count, total))
            for count in (positives, total - positives)
        )
        return sum(F.coalesce(summand, F.lit(0.0)) for summand in summands)

    def log_odds(positives: Column, total: Column) -> Column:
        return F.log((positives + 0.5) / (total - positives + 0.5))

    positives, total = F.sum("label"), F.count("*")
    split_log_likelihood = log_likelihood(positives, total) + log_likelihood(
        num_toxic - positives, num_examples - total
    )
    statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_examples))
    )
    effect_size = F.abs(
        log_odds(positives, total)
        - log_odds(num_toxic - positives, num_examples - total)
    )
    return _filter_significant_terms(occurrences, statistic, effect_size)


def _select_terms_by_score_test(
    occurrences: DataFrame, keys: np.ndarray, targets: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Select terms that predict the label among examples with similar ``scores``, using a score test.

    For example, a group name can be equally common in clean and toxic texts overall, yet be
    predictive among texts that contain an insult.
    """
    bins = (scores * SCORE_BANDS).astype(int)
    expected = np.bincount(bins, targets)[bins] / np.bincount(bins)[bins]
    variances = expected * (1 - expected)
    if not variances.any():
        return np.empty(0, np.int32)
    residuals = pa.table(
        {"key": keys, "error": targets - expected, "variance": variances}
    )
    residuals_df = occurrences.sparkSession.createDataFrame(
        residuals.filter(variances > 0)
    )

    gradient = F.sum("error")
    variance = F.sum("variance")
    # Adding 1 acts as a prior. Without it, every rare word in a mislabelled text would be selected.
    curvature = 1 + variance * (1 - variance / float(variances.sum()))
    statistic = gradient * gradient / curvature
    effect_size = F.abs(gradient) / curvature
    significant_terms = _filter_significant_terms(
        occurrences.join(F.broadcast(residuals_df), "key"), statistic, effect_size
    )
    return significant_terms.toArrow()["term"].to_numpy()


def _filter_significant_terms(
    occurrences: DataFrame, statistic: Column, effect_size: Column
) -> DataFrame:
    term_stats = occurrences.groupBy("term").agg(
        statistic.alias("evidence"), effect_size.alias("effect")
    )
    significant_terms = term_stats.where(
        (F.col("evidence") >= MIN_EVIDENCE) & (F.col("effect") >= MIN_EFFECT)
    )
    return significant_terms.select("term")
