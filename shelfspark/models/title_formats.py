"""Predict formats for titles that lack one."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import all_non_empty
from shelfspark.operators.joins import join_code_lookup
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract, requires_tables

HASH_BUCKETS = 2**14
SMOOTHING = 0.001


@requires_tables("titles", "copies", "code_lists")
def predict_title_format(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Predict a format for titles that lack a listed one and so bypass the hold thresholds.

    A Naive Bayes classifier uses the media types and shelving locations of the title's copies,
    its call number prefix and which identifiers it has. Titles whose ``bid`` is a multiple of
    ``hold_out_every`` are held out from training and also returned, with their ``known_format``.
    """
    titles_df = materialize(_build_title_features(Extract(spark, data_dir)))
    is_training = F.col("known_format").isNotNull() & (
        F.col("bid") % hold_out_every != 0
    )
    train_df = titles_df.where(is_training)
    scoring_df = titles_df.where(~is_training)

    # Safe to collect: at most one value per listed format.
    formats = train_df.agg(F.sort_array(F.collect_set("known_format"))).first()[0]
    if len(formats) > 1:
        label = F.array_position(F.lit(formats), F.col("known_format")) - 1
        hashing_tf = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=HASH_BUCKETS
        )
        pipeline = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)])
        scoring_df = pipeline.fit(train_df.withColumn("label", label)).transform(
            scoring_df
        )
        predicted = F.lit(formats)[F.col("prediction").cast("int")]
    else:
        predicted = F.lit(formats[0] if formats else None).cast("int")
    return scoring_df.select("bid", "known_format", predicted.alias("predicted_format"))


def _build_title_features(tables: Extract) -> DataFrame:
    """Return each title's ``known_format`` and feature tokens (``clues``), at most one per code."""
    copy_tokens_df = tables.copies.groupBy("bid").agg(
        F.collect_set(_feature_token("media", F.col("media"))).alias("media"),
        F.collect_set(_feature_token("location", F.col("location"))).alias("locations"),
    )
    title_tokens = F.array(
        _feature_token("call", F.regexp_extract("callnumber", r"^\s*(\p{L}*)", 1)),
        F.when(all_non_empty("isbn"), "isbn").otherwise("no isbn"),
        F.when(all_non_empty("upc"), "upc").otherwise("no upc"),
    )
    tokens = F.array_compact(
        F.flatten(F.array_compact(F.array(title_tokens, "media", "locations")))
    )
    return (
        join_code_lookup(
            tables.titles, tables.code_lists, "format", "format", "left", listed="code"
        )
        .join(copy_tokens_df, "bid", "left")
        .select(
            "bid",
            F.col("listed").cast("int").alias("known_format"),
            tokens.alias("clues"),
        )
    )


def _feature_token(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name} "), value.cast("string"))
