"""Detect failed, anomalous and missing mail runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import to_timestamp_ntz, within
from shelfspark.functions.text import all_non_empty
from shelfspark.operators.joins import is_broadcastable
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.operators.ordering import with_running_total
from shelfspark.reports.monitoring.runs import (
    BOUNCE,
    KINDS,
    NOTICE,
    MonitorRules,
    first_message_per_thread,
)
from shelfspark.sinks.tables import StoredTable
from shelfspark.sinks.workspace import materialize


def filter_thread_starts(
    logs: DataFrame, after: datetime, before: datetime
) -> DataFrame:
    """Return the first message of each thread started strictly between ``after`` and ``before``.

    Older messages are needed to distinguish replies from thread starts. Unless the mailbox is
    small, they are pruned to threads with a recent message and lose their bodies before the shuffle.
    """
    candidates = logs.where(within("sent_at", end=before))
    is_recent = F.col("sent_at") > to_timestamp_ntz(after)
    if not is_broadcastable(logs):
        recent = materialize(candidates.where(is_recent))
        older = candidates.where(~is_recent).select(
            "thread_id", "sent_at", "message_id"
        )
        thread_history = BloomKeyFilter(recent, "thread_id").keep(older, "thread_id")
        candidates = recent.unionByName(thread_history, allowMissingColumns=True)
    return first_message_per_thread(candidates).where(is_recent)


def generate_alerts(runs: DataFrame, rules: MonitorRules) -> DataFrame:
    """Return one row per parsed log and triggered ``alert``, dated by the message's ``sent_at``."""
    kind, failed = F.col("kind"), F.col("failed")
    volume = F.when(F.col("all_sent"), F.col("sent").cast("double"))
    bounces = F.col("bounces").cast("double")
    conditions = {
        "notice_failure": (kind == NOTICE) & failed,
        "high_volume": volume > rules.most_notices,
        "low_volume": volume < rules.fewest_notices,
        "bounce_incomplete": (kind == BOUNCE) & failed,
        "high_bounce": bounces > rules.most_bounces,
        "low_bounce": bounces < rules.fewest_bounces,
    }
    triggered_alerts = F.array(
        *(F.when(condition, alert) for alert, condition in conditions.items())
    )
    return runs.select(
        "message_id",
        F.explode(triggered_alerts).alias("alert"),
        "sent_at",
        F.to_date("sent_at").alias("alert_date"),
    ).where(F.col("alert").isNotNull())


class AlertLog:
    """Persistent alert history, partitioned by ``alert_date``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "message_id long, alert string, sent_at timestamp_ntz, alert_date date"
        self._table = StoredTable(spark, path, schema, partition_by=["alert_date"])

    def between(self, after: datetime, before: datetime) -> DataFrame:
        """Return the alerts for messages sent strictly between ``after`` and ``before``."""
        return (
            self._table.read()
            .where(F.col("alert_date").between(after.date(), before.date()))
            .where(
                (F.col("sent_at") > to_timestamp_ntz(after))
                & within("sent_at", end=before)
            )
        )

    def record(self, alerts: DataFrame, after: datetime, before: datetime) -> None:
        """Append the period's ``alerts``, skipping any that are already in the log."""
        existing = self.between(after, before)
        self._table.append(alerts.join(existing, ["message_id", "alert"], "left_anti"))
        self._table.compact()


def find_missing_runs(runs: DataFrame, end_date: date) -> DataFrame:
    """Return the dates with no run, per mailer and kind, from the mailer's first run to ``end_date``.

    Dates are collected into sets per mailer, whose size is bounded by the number of days in range.
    """
    run_date = F.to_date("sent_at")
    dates_by_mailer = (
        runs.where(all_non_empty("sender") & (run_date <= end_date))
        .groupBy("sender")
        .agg(
            F.sequence(F.min(run_date), F.lit(end_date)).alias("owed"),
            *(
                F.collect_set(F.when(F.col("kind") == kind, run_date)).alias(kind)
                for kind in KINDS
            ),
        )
    )
    return dates_by_mailer.unpivot(["sender", "owed"], KINDS, "kind", "days").select(
        "sender", "kind", F.explode(F.array_except("owed", "days")).alias("run_date")
    )


def find_failure_streaks(runs: DataFrame, min_length: int) -> DataFrame:
    """Return streaks of at least ``min_length`` consecutive failed runs, per mailer and kind.

    Uses gaps-and-islands grouping: failures with the same running success count form one streak.
    """
    group_keys = ["sender", "kind"]
    with_success_counts = with_running_total(
        runs.where(all_non_empty("sender")).select(
            *group_keys, "sent_at", "message_id", "failed"
        ),
        keys=group_keys,
        order=["sent_at", "message_id"],
        value=(~F.col("failed")).cast("int"),
        running="successes_before",
        total="successes",
    )
    return (
        with_success_counts.where("failed")
        .groupBy(*group_keys, "successes_before", "successes")
        .agg(
            F.min(F.struct("sent_at", "message_id")).alias("first"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("runs"),
        )
        .where(F.col("runs") >= min_length)
        .select(
            F.col("first.message_id").alias("first_message_id"),
            *group_keys,
            F.col("first.sent_at").alias("started_at"),
            "ended_at",
            "runs",
            (F.col("successes_before") == F.col("successes")).alias("ongoing"),
        )
    )
