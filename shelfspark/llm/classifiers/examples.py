"""Sampling and deduplication of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.documents import coalesce_empty
from shelfspark.operators.joins import attach


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning ``key`` (text hash), ``text``, ``label``.

    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1). Null IDs and labels are ignored, and
    conflicting labels resolve to 1. IDs are sampled by hash, so the sample is deterministic.
    """
    valid_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .dropna()
    )
    matched_df = attach(
        valid_df, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts_df = docs.select("doc_id", coalesce_empty("text").alias("text"))
    examples_df = texts_df.join(F.broadcast(sampled_df), "doc_id")
    return examples_df.select(F.xxhash64("text").alias("key"), "text", "label")


def deduplicate_examples(examples_df: DataFrame, features_col: str) -> DataFrame:
    """Keep one example per ``key``, with its majority label, so duplicates don't skew training."""
    return examples_df.groupBy("key").agg(
        F.round(F.avg("label")).cast("int").alias("label"),
        F.first(features_col).alias(features_col),
    )
