"""The deduplicated circulation log, built incrementally from overlapping batches."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.dates import month_start
from shelfspark.functions.text import nullify_empty_strings
from shelfspark.sinks.tables import KeyedTable, StoredTable, rebalance_by
from shelfspark.sources.log_index import list_files
from shelfspark.sources.schemas import LOG_DATE_COLUMN, SCHEMAS, enforce_schema

EVENT_COLUMNS = [name for name in SCHEMAS["txlog"].names if name != "loaded_at"]
REQUIRED_COLUMNS = ("item", "transactiontype", "systemtimestamp")
NEW_EVENT = "event"
EARLIER_ARRIVAL = "earlier_arrival"
_DEDUP_KEY = [LOG_DATE_COLUMN, "event"]


class EventStore:
    """Deduplicated log events partitioned by date, each with its earliest load time.

    Events are append-only, so late-arriving rows do not require rewriting stored data. If batches
    arrive out of order, an event's earlier load time is recorded in a separate entry. Ingestion is
    idempotent: any batch can be replayed, whether or not it completed.
    """

    def __init__(self, spark: SparkSession, path: str):
        log_schema = SCHEMAS["txlog"]
        event_ddl = ", ".join(
            f"{name} {log_schema[name].dataType.simpleString()}"
            for name in EVENT_COLUMNS
        )
        self._entries = StoredTable(
            spark,
            f"{path}/events",
            f"{event_ddl}, first_loaded_at timestamp_ntz, entry string, month date, {LOG_DATE_COLUMN} date",
            partition_by=["entry", "month", LOG_DATE_COLUMN],
        )
        self._quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{event_ddl}, loaded_at timestamp_ntz, reason string",
            key=log_schema.names,
        )

    def ingest(self, batch_df: DataFrame) -> None:
        """Merge a batch of log rows, quarantining those that lack a required value."""
        reason = first_match(
            (F.isnull(name), f"no {name}") for name in REQUIRED_COLUMNS
        )
        df = nullify_empty_strings(enforce_schema(batch_df, "txlog")).withColumns(
            {"reason": reason, LOG_DATE_COLUMN: F.to_date("systemtimestamp")}
        )
        days = self._quarantine_and_find_days(df)
        entries = self._new_entries(df.where(F.isnull("reason")), days)
        self._entries.append(
            rebalance_by(entries, LOG_DATE_COLUMN).withColumn(
                "month", month_start(LOG_DATE_COLUMN)
            )
        )
        self._entries.compact()

    def read(self) -> DataFrame:
        """Return all events. Filtering on ``event_date`` enables partition pruning."""
        entries = _with_event_key(self._entries.read())
        events = entries.where(F.col("entry") == NEW_EVENT)
        earlier_arrivals = entries.where(F.col("entry") == EARLIER_ARRIVAL)
        if not earlier_arrivals.isEmpty():
            earliest_df = earlier_arrivals.groupBy(*_DEDUP_KEY).agg(
                F.min("first_loaded_at").alias("earliest")
            )
            events = events.join(earliest_df, _DEDUP_KEY, "left")
            events = events.withColumn(
                "first_loaded_at", F.least("first_loaded_at", "earliest")
            )
        return events.select(*EVENT_COLUMNS, "first_loaded_at", LOG_DATE_COLUMN)

    def as_log(self) -> DataFrame:
        """Return the events with the ``txlog`` columns that the reports expect."""
        return self.read().withColumnRenamed("first_loaded_at", "loaded_at")

    def files(self) -> DataFrame:
        """List the files of committed batches, with a ``days`` column as in ``LogIndex``."""
        files = list_files(self._entries.spark, *self._entries.versions.current())
        day = F.regexp_extract(
            "file_path", f"/{LOG_DATE_COLUMN}=([^/]*)/[^/]*$", 1
        ).try_cast("date")
        return files.withColumn("days", F.array(day))

    def quarantined(self) -> DataFrame:
        """Return the distinct invalid rows, each with its ``reason``."""
        return self._quarantine.read()

    def _quarantine_and_find_days(self, df: DataFrame) -> list[date]:
        """Quarantine rows with a ``reason`` and return the valid rows' dates in a single pass.

        Valid rows are projected to their date, so they add only one distinct row per day.
        """
        is_valid = F.isnull("reason")
        observation = Observation()
        quarantine_columns = (
            F.when(~is_valid, F.col(name)).alias(name)
            for name in SCHEMAS["txlog"].names
        )
        day = F.when(is_valid, F.col(LOG_DATE_COLUMN)).alias(LOG_DATE_COLUMN)
        distinct_df = df.select(*quarantine_columns, "reason", day).distinct()
        # Observe after the shuffle: Spark may eliminate an empty stage along with its metrics.
        distinct_df = distinct_df.observe(
            observation, F.collect_set(LOG_DATE_COLUMN).alias("days")
        )
        self._quarantine.upsert(distinct_df.where(~is_valid))
        return observation.get["days"]

    def _new_entries(self, valid_df: DataFrame, days: list[date]) -> DataFrame:
        """Return new events and earlier arrivals, relative to the events stored for ``days``."""
        stored_df = _with_event_key(
            self.read().where(F.col(LOG_DATE_COLUMN).isin(days))
        )
        existing_df = stored_df.select(
            *_DEDUP_KEY, F.col("first_loaded_at").alias("known_since")
        )
        entry_type = first_match(
            [
                (F.isnull("known_since"), NEW_EVENT),
                (F.col("first_loaded_at") < F.col("known_since"), EARLIER_ARRIVAL),
            ]
        )
        return (
            _with_event_key(valid_df)
            .groupBy(*_DEDUP_KEY)
            .agg(F.min("loaded_at").alias("first_loaded_at"))
            .join(existing_df, _DEDUP_KEY, "left")
            .select(
                "event.*", "first_loaded_at", entry_type.alias("entry"), LOG_DATE_COLUMN
            )
            .where(all_not_null("entry"))
        )


def _with_event_key(df: DataFrame) -> DataFrame:
    """Add an ``event`` struct of the event columns for use as a null-safe join key."""
    return df.withColumn("event", F.struct(*EVENT_COLUMNS))
