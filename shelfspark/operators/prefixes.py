"""Prefix search as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_prefixes(
    df: DataFrame, text_col: str, prefixes_df: DataFrame, prefix_col: str
) -> DataFrame:
    """Explode ``text_col`` into its prefixes, one per length found in ``prefixes_df[prefix_col]``.

    A ``startswith`` join compares every pair of rows. This result can instead be aggregated by
    ``prefix_col``, which collapses the short prefixes that most rows share, and then equi-joined.
    The empty prefix is excluded, and ``text_col`` is dropped.
    """
    lengths = (
        prefixes_df.where(F.col(prefix_col) != "")
        .agg(F.collect_set(F.length(prefix_col)))
        .scalar()
    )
    return (
        df.withColumn("_length", F.explode(lengths))
        .where(F.col("_length") <= F.length(text_col))
        .withColumn(prefix_col, F.substring(text_col, 1, F.col("_length")))
        .drop(text_col, "_length")
    )
