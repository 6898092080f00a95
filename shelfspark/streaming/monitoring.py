"""Structured Streaming job that generates alerts from log messages."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.reports.monitoring.alerts import generate_alerts
from shelfspark.reports.monitoring.runs import (
    MonitorRules,
    filter_log_messages,
    parse_logs,
)
from shelfspark.streaming.feeds import ParquetStreamSource, run_available


class LiveAlerts:
    """Checks each log message once, including replies, and writes alerts partitioned by date."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: MonitorRules = MonitorRules()
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def run(self, source: ParquetStreamSource) -> None:
        """Generate alerts for all available messages."""
        logs = filter_log_messages(
            source.stream(self._spark, "monitor_messages"), self._rules
        )
        alerts = generate_alerts(parse_logs(logs, self._rules), self._rules)
        writer = alerts.writeStream.format("parquet").partitionBy("alert_date")
        writer.option("path", f"{self._folder}/alerts")
        run_available(self._spark, self._folder, alerts=writer)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        reader = self._spark.read.schema(
            "message_id long, alert string, alert_date date"
        )
        return reader.parquet(f"{self._folder}/alerts")
