"""Find a column's frequent values (heavy hitters) without shuffling the column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256
MAX_ONE_IN = 100_000

HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_SAMPLE_COUNT = 30


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values in at least ``1 / one_in`` of non-null rows, with ``estimate`` and ``total``.

    Each task keeps a fixed-size frequent-items sketch. A sketch tracking ``10 * one_in`` values
    never undercounts, and overcounts by less than a third of the threshold, so no qualifying value
    is missed and fewer than ``2 * one_in`` are returned.
    """
    max_items_tracked = 10 * one_in
    sketches_df = (
        df.where(F.col(column).isNotNull())
        .select(
            F.col(column).alias("value"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows: Spark cannot combine zero sketches.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total"),
    )
    return (
        merged_df.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "total"
        )
        .toDF(column, "estimate", "total")
        .where(F.col("estimate") * one_in >= F.col("total"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_hot_key_shares(df: DataFrame, key: str) -> dict[object, float]:
    """Estimate the row share of each key that would fill over half an average shuffle partition.

    The estimates come from a sample, so use them only to choose a query plan, never to determine
    a result. Fewer than four keys are returned per shuffle partition.
    """
    one_in = min(2 * get_shuffle_partitions(df.sparkSession), MAX_ONE_IN)
    frequent_df = find_frequent_values(
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0), key, one_in
    )
    hot_keys_df = frequent_df.where(F.col("estimate") >= HOT_KEY_MIN_SAMPLE_COUNT)
    return {value: estimate / total for value, estimate, total in hot_keys_df.collect()}


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys from ``estimate_hot_key_shares``, most frequent first."""
    return list(estimate_hot_key_shares(df, key))
