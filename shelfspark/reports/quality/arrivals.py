"""Ingestion latency of the circulation log in the reporting database."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import days_between


def delay_profile(txlog: DataFrame) -> DataFrame:
    """Count log rows by branch and ingestion delay, with each branch's cumulative share.

    Delays are rounded up to whole days. A row loaded at or before its event time, which implies
    clock skew, has a delay of 0.
    """
    delay_days = F.greatest(
        F.ceil(days_between("systemtimestamp", "loaded_at")), F.lit(0)
    )
    branch_window = Window.partitionBy("branch")
    cumulative_share = F.sum("log_rows").over(
        branch_window.orderBy("delay_days")
    ) / F.sum("log_rows").over(branch_window)
    return (
        txlog.where(all_not_null("systemtimestamp", "envbranch"))
        .groupBy(F.col("envbranch").alias("branch"), delay_days.alias("delay_days"))
        .agg(F.count("*").alias("log_rows"))
        .withColumn("share_arrived", cumulative_share)
    )
