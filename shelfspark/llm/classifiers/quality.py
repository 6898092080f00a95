"""Document quality scoring with a conditional random field that labels each line good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_sums,
)
from shelfspark.llm.classifiers.chain_crf import ChainCrf
from shelfspark.llm.classifiers.examples import (
    sample_labelled_examples,
    deduplicate_examples,
)
from shelfspark.llm.classifiers.line_features import (
    FEATURE_COUNT,
    extract_line_features,
)
from shelfspark.llm.tasks import map_texts
from shelfspark.operators.ordering import with_running_total
from shelfspark.sinks.workspace import materialize

MAX_EXAMPLES = 10_000
MAX_LINES = 120_000
EXAMPLES_PER_CHAIN = 4

_LINE_DTYPE = np.dtype((np.float32, FEATURE_COUNT))


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality row by row, without a shuffle. Blank lines are skipped."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_lines: int = MAX_LINES,
    ) -> "QualityModel":
        """Train on ``labels`` (``doc_id``, ``label``), where 1 means good quality.

        The sample is capped at ``max_examples`` whole documents and ``max_lines`` total lines.
        Each line inherits its document's label, and several documents are concatenated into each
        training chain so that the model also sees transitions between good and bad text. Texts are
        deduplicated, and other columns are ignored. With no examples, every line scores 0.5.
        """
        examples_df = sample_labelled_examples(docs, labels, max_examples)
        features_df = examples_df.withColumn(
            "lines", map_texts(_pack_line_features, "text", "binary")
        )
        sample = _collect_examples(
            materialize(deduplicate_examples(features_df, "lines")), max_lines
        )
        features, offsets = from_binary_array(sample["lines"], _LINE_DTYPE)
        line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
        chain_offsets = np.append(offsets[:-1:EXAMPLES_PER_CHAIN], offsets[-1])
        return cls(ChainCrf.fit(features, line_labels, chain_offsets))

    def score(self, text: ColumnOrName) -> Column:
        """Return the length-weighted mean of the line scores, or 0 for null or blank text.

        Inference is vectorized across each batch, with one step per line of its longest text.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features, lengths, offsets = extract_line_features(texts)
            totals = list_sums(self.crf.marginals(features, offsets) * lengths, offsets)
            return pa.array(
                np.minimum(totals / np.maximum(list_sums(lengths, offsets), 1), 1)
            )

        return map_texts(score_batch, text, "double")

    def line_scores(self, text: ColumnOrName) -> Column:
        """Return an array with each line's probability of being good."""

        def score_lines(texts: pa.Array) -> pa.Array:
            features, _, offsets = extract_line_features(texts)
            return to_list_array(self.crf.marginals(features, offsets), offsets)

        return map_texts(score_lines, text, "array<double>")


def _pack_line_features(texts: pa.Array) -> pa.Array:
    features, _, offsets = extract_line_features(texts)
    return to_binary_array(features, offsets)


def _collect_examples(examples_df: DataFrame, max_lines: int) -> pa.Table:
    """Collect examples to the driver in key order, up to ``max_lines`` total lines."""
    sizes_df = examples_df.select(
        "key", (F.length("lines") / _LINE_DTYPE.itemsize).alias("size")
    )
    eligible_df = sizes_df.where(F.col("size") <= max_lines)
    cumulative_df = with_running_total(
        eligible_df, [], ["key"], F.col("size"), "so_far", "total"
    )
    selected_df = cumulative_df.where(F.col("so_far") <= max_lines)
    return examples_df.join(selected_df, "key", "left_semi").toArrow().sort_by("key")
