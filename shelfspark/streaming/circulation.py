"""Structured Streaming jobs over the circulation log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import epoch_micros, within
from shelfspark.functions.text import all_non_empty, null_if_empty
from shelfspark.operators.joins import attach
from shelfspark.reports.circulation.events import (
    CHECKOUT,
    DISPATCH,
    TrafficRules,
    is_desk_checkout,
    is_movement,
    is_transaction_type,
)
from shelfspark.reports.circulation.history import (
    HOUR_KEY,
    BorrowerHistory,
    with_hour_key,
)
from shelfspark.reports.collection.catalogue import last_checkout_table
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.tables import StoredTable
from shelfspark.streaming.clock import (
    EVENT_TIME_COLUMN,
    GRACE_PERIOD,
    LATE,
    MicroBatch,
    WatermarkedLogStream,
    format_interval,
)
from shelfspark.streaming.feeds import (
    ParquetStreamSource,
    deduplicate_stream,
    run_available,
)


class LiveBorrowerHistory:
    """Incrementally maintains the hourly borrower history.

    Hourly counts are updated on every micro-batch. Patron deduplication state is evicted after
    the grace period. Every checkout is either counted or quarantined by ``log``, never both.
    ``<folder>/history`` covers the finalized days and can be passed to any job as ``history_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace: timedelta = GRACE_PERIOD,
        rules: TrafficRules = TrafficRules(),
    ):
        self.log = WatermarkedLogStream(
            spark, folder, is_desk_checkout(rules), grace, timedelta(hours=1)
        )
        self._history = BorrowerHistory(spark, f"{folder}/history")
        hour_schema = (
            f"{EVENT_TIME_COLUMN} timestamp, circdate date, circhour int, branch int"
        )
        self._additions = StoredTable(
            spark, f"{folder}/additions", f"{hour_schema}, patrons long"
        )

    def run(self, source: ParquetStreamSource) -> None:
        """Update the hourly counts from all available log rows."""
        self.log.run(
            source, "history", _deduplicate_hourly_patrons, self._store, "update"
        )
        self._history.hold(self.log.complete_days())

    def read(self) -> DataFrame:
        """Return the current history, including hours that are still open."""
        return self._history.read().drop("year")

    def late_rows(self) -> DataFrame:
        """Return the checkouts excluded for being loaded after the grace period."""
        return self.log.set_aside(LATE)

    def _store(self, batch: MicroBatch) -> None:
        """Upsert counts from a journal of per-batch increments, so replays are idempotent."""
        by_hour = batch.rows.where(batch.is_open).groupBy(EVENT_TIME_COLUMN, *HOUR_KEY)
        new_patron_counts = by_hour.agg(F.count("patronid").alias("patrons"))
        batch_increments = self._additions.append_batch(new_patron_counts, batch.id)
        open_increments = self._additions.read().where(batch.is_open)
        affected = open_increments.join(batch_increments, HOUR_KEY, "left_semi")
        self._history.upsert(
            affected.groupBy(HOUR_KEY).agg(F.sum("patrons").alias("transactions"))
        )
        if self._additions.is_fragmented():
            self._additions.replace(open_increments)


class LastCheckouts:
    """Maintains the latest checkout per copy, so consumers can avoid a full log scan.

    State is one small row per copy, and each micro-batch upserts only the copies it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._table = last_checkout_table(spark, folder)

    def run(self, source: ParquetStreamSource) -> None:
        """Upsert the latest checkouts from all available log rows, in any arrival order."""
        latest_checkouts = (
            source.stream(self._spark, "txlog")
            .where(
                is_transaction_type(CHECKOUT)
                & all_non_empty("item")
                & all_not_null("systemtimestamp")
            )
            .groupBy("item")
            .agg(
                F.max("systemtimestamp").alias("last_circ"),
                _lowest_branch_at_latest(F.col("systemtimestamp")).alias("branch"),
            )
        )
        writer = latest_checkouts.writeStream.outputMode("update")
        writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        run_available(self._spark, self._folder, last_checkouts=writer)

    def read(self) -> DataFrame:
        """Return the time and branch of the latest checkout for each copy."""
        return self._table.read()


class TransitMonitor:
    """Emits an alert when a dispatched copy has no further movement within the transit limit.

    Each copy's movements are grouped into session windows, with the limit as the gap duration.
    A session whose last movement is a dispatch produces an alert when it closes. Closing a
    session also evicts its state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace: timedelta = GRACE_PERIOD,
        rules: TransitRules = TransitRules(),
    ):
        self.log = WatermarkedLogStream(spark, folder, is_movement(), grace)
        self._limit = timedelta(days=rules.max_days)
        schema = "item string, sent_at timestamp_ntz, origin int, due_at timestamp_ntz"
        self._alerts = StoredTable(spark, f"{folder}/alerts", schema)

    def run(self, source: ParquetStreamSource) -> None:
        """Process all available log rows and write alerts for the sessions that have closed."""
        self.log.run(source, "alerts", self._unanswered, self._store)

    def read(self, due_before: datetime | None = None) -> DataFrame:
        """Return all alerts, or only those due before ``due_before`` if it is given."""
        return self._alerts.read().where(within("due_at", end=due_before))

    def _unanswered(self, movements: DataFrame) -> DataFrame:
        dispatched_at = F.when(is_transaction_type(DISPATCH), F.col("systemtimestamp"))
        return (
            movements.groupBy(
                "item",
                F.session_window(EVENT_TIME_COLUMN, format_interval(self._limit)),
            )
            .agg(
                F.max("systemtimestamp").alias("last_seen"),
                F.max(dispatched_at).alias("sent_at"),
                _lowest_branch_at_latest(dispatched_at).alias("origin"),
            )
            .where(F.col("sent_at") == F.col("last_seen"))
            .select(
                "item",
                "sent_at",
                "origin",
                (F.col("sent_at") + self._limit).alias("due_at"),
            )
        )

    def _store(self, batch: MicroBatch) -> None:
        self._alerts.append_batch(batch.rows, batch.id)
        self._alerts.compact()


class PatronVisits:
    """Sessionizes checkouts by patron and branch into visits separated by an inactivity gap.

    An institutional card can keep a session open all day, so state holds only each visit's start
    and end timestamps. Checkouts are appended to a journal, and distinct items are counted from
    it with a regular batch aggregation once the visit closes. The journal is periodically pruned
    to the checkouts of open visits.
    """

    VISIT_KEY = ("patronid", "branch", "started_at", "ended_at")
    SLOT_KEY = ("patronid", "branch", "slot")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: timedelta = timedelta(minutes=30),
        grace: timedelta = GRACE_PERIOD,
        rules: TrafficRules = TrafficRules(),
    ):
        self.log = WatermarkedLogStream(
            spark, folder, is_desk_checkout(rules) & all_non_empty("patronid"), grace
        )
        self._pause = session_gap
        visit_schema = "patronid string, branch int, started_at timestamp_ntz, ended_at timestamp_ntz"
        self._visits = StoredTable(
            spark, f"{folder}/visits", f"{visit_schema}, items long"
        )
        self._journal = StoredTable(
            spark, f"{folder}/journal", f"{visit_schema}, item string, slot long"
        )

    def run(self, source: ParquetStreamSource) -> None:
        """Process all available log rows and write the finalized visits."""
        self.log.run(source, "visits", self._entries, self._store)

    def read(self) -> DataFrame:
        """Return the finalized visits. Send a heartbeat to flush the last ones when the log ends."""
        return self._visits.read()

    def _entries(self, checkouts: DataFrame) -> DataFrame:
        branch = F.col("envbranch").alias("branch")
        time_col = "systemtimestamp"
        visit_window = F.session_window(EVENT_TIME_COLUMN, format_interval(self._pause))
        closed_visits = (
            checkouts.groupBy("patronid", branch, visit_window)
            .agg(F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at"))
            .select(*self.VISIT_KEY)
        )
        checkout_entries = checkouts.select(
            "patronid", branch, "item", self._slot(time_col).alias("slot")
        )
        return closed_visits.unionByName(checkout_entries, allowMissingColumns=True)

    def _store(self, batch: MicroBatch) -> None:
        new_entries = self._journal.append_batch(batch.rows, batch.id)
        journal = self._journal.read()
        checkouts = journal.where(all_not_null("slot"))
        closed_slots = self._slots_of_visits(new_entries)
        min_slot, max_slot = closed_slots.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is not None:
            candidates = checkouts.where(F.col("slot").between(min_slot, max_slot))
            visits = (
                attach(
                    candidates.select(*self.SLOT_KEY, "item"),
                    closed_slots,
                    self.SLOT_KEY,
                )
                .groupBy(*self.VISIT_KEY)
                .agg(F.count_distinct(null_if_empty("item")).alias("items"))
            )
            self._visits.append_batch(visits, batch.id)
        if self._journal.is_fragmented():
            processed_slots = self._slots_of_visits(journal)
            self._journal.replace(
                attach(checkouts, processed_slots, self.SLOT_KEY, "left_anti")
            )

    def _slots_of_visits(self, entries: DataFrame) -> DataFrame:
        slots = F.sequence(self._slot("started_at"), self._slot("ended_at"))
        closed_visits = entries.where(all_not_null("started_at"))
        return closed_visits.select(*self.VISIT_KEY, F.explode(slots).alias("slot"))

    def _slot(self, time_col: str) -> Column:
        """Bucket a timestamp by the session gap, so visits with the same key never share a slot."""
        gap_micros = self._pause // timedelta(microseconds=1)
        return F.floor(epoch_micros(time_col).cast("decimal(19,0)") / gap_micros).cast(
            "long"
        )


def _deduplicate_hourly_patrons(checkouts: DataFrame) -> DataFrame:
    patron_id = null_if_empty("patronid").alias("patronid")
    return deduplicate_stream(
        with_hour_key(checkouts).select(EVENT_TIME_COLUMN, *HOUR_KEY, patron_id)
    )


def _lowest_branch_at_latest(timestamp: Column) -> Column:
    """Aggregate to the lowest non-null ``envbranch`` among rows with the latest ``timestamp``."""
    return F.max_by("envbranch", F.struct(timestamp, -F.col("envbranch").cast("long")))
