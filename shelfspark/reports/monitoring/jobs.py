"""Jobs that monitor the mail runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.monitoring import alerts, runs
from shelfspark.reports.monitoring.runs import MonitorRules
from shelfspark.sinks.tables import rebalance_by, publish_table
from shelfspark.sinks.workspace import new_temp_path
from shelfspark.sources.extract import Extract, requires_tables
from shelfspark.sources.mailbox import read_exported_messages


@requires_tables("monitor_messages")
def monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exported_messages: str | None = None,
    as_of: datetime = RUN_TIME,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Generate and record failure and volume alerts for the runs of the last 24 hours.

    ``exported_messages`` is a path to JSON files to read instead of the message table.
    """
    if exported_messages:
        messages = read_exported_messages(spark, exported_messages)
    else:
        messages = Extract(spark, data_dir).monitor_messages
    since = as_of - timedelta(days=1)
    logs = alerts.filter_thread_starts(
        runs.filter_log_messages(messages, rules), since, as_of
    )
    alert_log = alerts.AlertLog(
        spark, out_dir or new_temp_path(spark, "monitor_alerts")
    )
    alert_log.record(
        alerts.generate_alerts(runs.parse_logs(logs, rules), rules), since, as_of
    )
    return alert_log.between(since, as_of).select("message_id", "alert")


@requires_tables("monitor_messages")
def log_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Write each run's counts to a date-partitioned table. Counts that overflow a long become null."""
    count_columns = ("sent", "total", "bounces")
    parsed = runs.extract_mail_runs(
        Extract(spark, data_dir).monitor_messages, rules, *count_columns, "markers_ok"
    )
    metrics = parsed.select(
        "message_id",
        "sender",
        "sent_at",
        "kind",
        *(F.col(name).try_cast("long") for name in count_columns),
        "markers_ok",
        F.to_date("sent_at").alias("run_date"),
    )
    output_path = out_dir or new_temp_path(spark, "log_metrics")
    published = publish_table(
        rebalance_by(metrics, "run_date"), output_path, partition_by=["run_date"]
    )
    return published.drop("run_date")


@requires_tables("monitor_messages")
def newest_threads(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 4,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Return the ``places`` most recently started log threads. Replies do not affect the ranking."""
    logs = runs.filter_log_messages(Extract(spark, data_dir).monitor_messages, rules)
    threads = runs.first_message_per_thread(
        logs.select("thread_id", "message_id", "sent_at", "subject")
    )
    latest_threads = runs.newest(threads, places)
    return latest_threads.select(
        "place", "thread_id", "message_id", "sent_at", "subject", "messages"
    )


@requires_tables("monitor_messages")
def missing_mail_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Find the days, up to yesterday, on which a mailer sent no notice log or no bounce log."""
    all_runs = runs.extract_mail_runs(Extract(spark, data_dir).monitor_messages, rules)
    return alerts.find_missing_runs(all_runs, as_of.date() - timedelta(days=1))


@requires_tables("monitor_messages")
def mail_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest: int = 2,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Group a mailer's consecutive failed runs into incidents, so an outage is reported once."""
    all_runs = runs.extract_mail_runs(
        Extract(spark, data_dir).monitor_messages, rules, "failed"
    )
    return alerts.find_failure_streaks(all_runs, shortest)
