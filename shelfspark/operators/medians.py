"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    bucket_width: float,
) -> DataFrame:
    """Return ``keys`` and each group's ``median``, averaging the middle values for an even count.

    ``histogram_df`` must have one row per key and value, with its occurrence count, and no nulls.
    It is scanned twice: bucket totals locate the one or two buckets containing the median ranks,
    and only those are sorted by value. Set ``bucket_width`` to about the square root of the number
    of possible values, multiplied by the step between values.
    """
    bucketed_df = histogram_df.withColumn(
        "_bucket", F.floor(F.col(value_col) / bucket_width)
    )
    group_window = Window.partitionBy(*keys)
    median_buckets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_last_rank", F.sum("_size").over(group_window.orderBy("_bucket")))
        .where(_contains_median_rank("_size"))
        .select(
            *keys,
            "_bucket",
            "_total",
            (F.col("_last_rank") - F.col("_size")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        bucketed_df.join(median_buckets_df, [*keys, "_bucket"])
        .withColumn(
            "_last_rank", F.col("_before") + F.sum(count_col).over(bucket_window)
        )
        .where(_contains_median_rank(count_col))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def _contains_median_rank(size_col: str) -> Column:
    """Return whether the ``size_col`` ranks ending at ``_last_rank`` include a median rank."""
    last_rank = F.col("_last_rank")
    total = F.col("_total")
    return (2 * last_rank >= total) & (2 * (last_rank - F.col(size_col)) <= total)
