"""Consistency checks between copy statuses and the circulation log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.reports.circulation.events import (
    CHECKOUT,
    is_transaction_type,
    filter_movements,
)

# Statuses for copies that are checked out (OUT) or in the library's possession (IN).
OUT_STATUSES = ("C", "CT")
IN_STATUSES = ("S", "ST", "H", "HT", "I", "IT", "IH")


def find_status_mismatches(copies: DataFrame, txlog: DataFrame) -> DataFrame:
    """Return copies whose checked-in or checked-out status contradicts their latest movement."""
    event_time = F.col("systemtimestamp")
    latest_movements = (
        filter_movements(txlog)
        .groupBy("item")
        .agg(
            F.max(event_time).alias("last_seen"),
            F.max(F.when(is_transaction_type(CHECKOUT), event_time)).alias("lent"),
        )
    )
    is_out_in_log = F.col("lent").eqNullSafe(F.col("last_seen"))
    status = F.col("status")
    return (
        copies.join(latest_movements, "item")
        .where(
            (is_out_in_log & status.isin(*IN_STATUSES))
            | (~is_out_in_log & status.isin(*OUT_STATUSES))
        )
        .withColumn("log_says", F.when(is_out_in_log, "out").otherwise("in"))
        .select("item", "branch", "status", "last_seen", "log_says")
    )
