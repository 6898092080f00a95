"""Approximate distinct borrower counts by period and branch.

Hourly distinct counts are not additive, because a patron can appear in several hours. Fixed-size
sketches are mergeable, so the log is scanned once and patron IDs are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import all_non_empty
from shelfspark.sinks.workspace import materialize

# Sketches have 2 ** HLL_LG_CONFIG_K buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
ROLLUP_LABEL = "*"


def build_daily_sketches(checkouts_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of borrowers for each ``branch`` and ``circdate``."""
    return (
        checkouts_df.where(all_non_empty("patronid"))
        .groupBy(
            F.col("envbranch").alias("branch"),
            F.to_date("systemtimestamp").alias("circdate"),
        )
        .agg(F.hll_sketch_agg("patronid", HLL_LG_CONFIG_K).alias("sketch"))
    )


def monthly_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate ``borrowers`` per branch and month, labeling subtotals and the grand total ``*``."""
    monthly_df = sketches_df.groupBy(
        F.col("branch").cast("string"),
        F.date_format("circdate", "yyyy-MM").alias("month"),
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        monthly_df.cube("branch", "month")
        .agg(estimate.alias("borrowers"))
        .fillna(ROLLUP_LABEL)
    )


def estimate_branch_overlap(checkouts_df: DataFrame) -> DataFrame:
    """Estimate the borrower union (``in_either``) and intersection (``in_both``) per branch pair.

    Uses one theta sketch per branch to avoid a self-join on patrons or checkouts.
    """
    sketches_df = materialize(
        checkouts_df.where(all_non_empty("patronid"))
        .groupBy(F.col("envbranch").alias("branch"))
        .agg(F.theta_sketch_agg("patronid", HLL_LG_CONFIG_K).alias("sketch"))
    )
    higher_branch_ids = F.filter("branches", lambda branch: branch > F.col("branch_a"))
    pairs_df = (
        sketches_df.agg(F.collect_list("branch").alias("branches"))
        .withColumn("branch_a", F.explode("branches"))
        .repartition("branch_a")
        .select("branch_a", F.explode(higher_branch_ids).alias("branch_b"))
        .join(sketches_df.toDF("branch_a", "sketch_a"), "branch_a")
        .join(sketches_df.toDF("branch_b", "sketch_b"), "branch_b")
    )
    union_count = _estimate_distinct_count(
        F.theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    intersection_count = _estimate_distinct_count(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs_df.withColumn("in_either", union_count).select(
        "branch_a",
        "branch_b",
        "in_either",
        F.least(intersection_count, "in_either").alias("in_both"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")
