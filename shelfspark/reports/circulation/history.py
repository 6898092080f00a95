"""The history of distinct borrowers per date, hour and branch."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import to_timestamp_ntz, within
from shelfspark.functions.days import DaySet
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.joins import attach
from shelfspark.reports.circulation.events import filter_by_period, filter_by_days
from shelfspark.sinks.day_records import DayManifest
from shelfspark.sinks.tables import KeyedTable, publish_table
from shelfspark.sinks.workspace import materialize

HOUR_KEY = ["circdate", "circhour", "branch"]
HOURLY_COUNT_COLUMNS = ["circdate", "circday", "circhour", "branch", "transactions"]

_WATERMARK_COLUMNS = ["log_rows", "last_loaded_at"]


class MissingDaysError(ValueError):
    """Raised when the requested ``days`` have not been processed by any run."""

    def __init__(self, days: DaySet):
        super().__init__(f"the borrower history lacks {days}; run catch_up_history")
        self.days = days


class TruncatedLogError(ValueError):
    """Raised when a rebuild finds fewer log rows for ``days`` than their stored counts used."""

    def __init__(self, days: DaySet):
        super().__init__(
            f"the log has lost checkouts of {days}; run close_history if they were archived, "
            "or set log_is_whole to count without them"
        )
        self.days = days


def with_hour_key(checkouts: DataFrame) -> DataFrame:
    """Add the ``HOUR_KEY`` columns to log rows."""
    return checkouts.withColumns(
        {
            "circdate": F.to_date("systemtimestamp"),
            "circhour": F.hour("systemtimestamp"),
            "branch": F.col("envbranch"),
        }
    )


def hourly_borrowers(checkouts: DataFrame) -> DataFrame:
    """Count distinct patrons, as ``transactions``, per date, hour and branch.

    The count is 0 if no checkout in the hour has a patron ID. ``circday`` ranges from 1 (Sunday)
    to 7 (Saturday).
    """
    return _with_calendar_columns(_hourly_counts_with_watermarks(checkouts)).select(
        HOURLY_COUNT_COLUMNS
    )


def is_late_arrival() -> Column:
    """Return true for log rows loaded after the midnight reporting cutoff for their event date."""
    return F.col("loaded_at") > to_timestamp_ntz(
        F.date_add(F.to_date("systemtimestamp"), 1)
    )


class BorrowerHistory:
    """Stored hourly borrower counts, partitioned by year, with a manifest of processed days.

    A day without rows means zero borrowers only if it is in the ``held`` manifest. Each run adds
    its date range to the manifest after writing its counts, so the days of an interrupted run are
    treated as missed and are reprocessed.

    Each hourly count is written with a watermark: the number of source log rows and their latest
    load time. An hour is stale if its watermark differs from the one computed from the log,
    regardless of the order in which the rows arrived.

    The history may be retained longer than the log. Archiving old batches leaves their days'
    late-arriving rows behind, so a repair treats a lower watermark or count as partial data and
    keeps the stored values. A *closed* day is final: no run reads its log rows or updates its
    counts again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._held = DayManifest(spark, f"{path}/held")
        self._closed = DayManifest(spark, f"{path}/closed")
        self._table = KeyedTable(
            spark,
            path,
            "year int, circdate date, circday int, circhour int, branch int, transactions long, "
            "log_rows long, last_loaded_at timestamp_ntz",
            key=["year", *HOUR_KEY],
            partition_by=["year"],
            order_by=["circdate", "branch", "circhour"],
        )

    def is_new(self) -> bool:
        """Return whether the table has never been written."""
        return not self._table.versions.current()

    def held(self) -> DaySet:
        """Return the fully processed days, including those without checkouts."""
        return self._held.read()

    def hold(self, days: DaySet) -> None:
        """Mark ``days`` as processed, meaning all their hourly counts are stored."""
        self._held.add(days)

    def closed(self) -> DaySet:
        """Return the days whose counts are final."""
        return self._closed.read()

    def close(self, days: DaySet) -> None:
        """Mark ``days`` as final. Raises ``MissingDaysError`` if any are unprocessed."""
        self._require(days)
        self._closed.add(days)

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read any stored hourly counts from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self._stored(start, end).drop(*_WATERMARK_COLUMNS)

    def read_days(self, days: DaySet) -> DataFrame:
        """Read hourly counts for ``days``. Raises ``MissingDaysError`` if any are unprocessed."""
        self._require(days)
        return self._stored_on(days).select(HOURLY_COUNT_COLUMNS)

    def calendar(self, start: date, end: date) -> DataFrame:
        """Return one row per day in the period with its ``is_held`` flag, totals and watermark."""
        return _dense_daily_totals(self._stored(start, end), start, end).select(
            "circdate",
            self.held().covers(to_timestamp_ntz("circdate")).alias("is_held"),
            "hourly_rows",
            "transactions",
            *_WATERMARK_COLUMNS,
        )

    def digests(self, days: DaySet) -> DataFrame:
        """Return a checksum (``hours``) of the counts and watermarks of each stored day in ``days``."""
        row_json = F.to_json(F.struct(*HOURLY_COUNT_COLUMNS, *_WATERMARK_COLUMNS))
        checksum = F.bit_xor(F.xxhash64(row_json)).alias("hours")
        return self._stored_on(days).groupBy("circdate").agg(checksum)

    def audit(self, checkouts: DataFrame, start: date, end: date) -> DataFrame:
        """Reconcile each day with the log, returning its ``state`` and log rows gained or lost.

        The state is ``missed`` if no run has processed the day, ``trimmed`` if previously counted
        rows are missing from the log, ``outdated`` if a watermark differs in any other way, and
        ``current`` otherwise. A ``closed`` day is not compared.
        """
        row_delta = _log_row_delta()
        is_closed = self.closed().covers(to_timestamp_ntz("circdate"))
        drift = self._stale_hours(checkouts, DaySet.between(start, end)).groupBy(
            "circdate"
        )
        drift = drift.agg(
            F.sum(F.greatest(row_delta, F.lit(0))).alias("gained_rows"),
            F.sum(F.greatest(-row_delta, F.lit(0))).alias("lost_rows"),
        )
        lost_rows = F.col("lost_rows")
        state_cases = [
            (~F.col("is_held"), "missed"),
            (lost_rows > 0, "trimmed"),
            (lost_rows == 0, "outdated"),
        ]
        return (
            self.calendar(start, end)
            .join(drift, "circdate", "left")
            .withColumn(
                "state", first_match([(is_closed, "closed"), *state_cases], "current")
            )
            .select(
                "circdate",
                "state",
                "transactions",
                "log_rows",
                "gained_rows",
                "lost_rows",
            )
            .fillna(0)
        )

    def upsert(self, counts: DataFrame) -> None:
        """Upsert hourly counts, skipping closed days and leaving all other hours unchanged.

        A null count soft-deletes the hour. The next repair recomputes any hour without a watermark.
        """
        watermark_types = {
            name: self._table.schema[name].dataType for name in _WATERMARK_COLUMNS
        }
        null_columns = {
            name: F.lit(None).cast(watermark_types[name])
            for name in watermark_types.keys() - counts.columns
        }
        open_counts = counts.where(~self.closed().covers(to_timestamp_ntz("circdate")))
        self._table.upsert(
            _with_calendar_columns(open_counts).withColumns(null_columns)
        )

    def store_period(
        self,
        checkouts: DataFrame,
        start: date,
        end: date,
        loaded_until: date | None = None,
        log_is_whole: bool = True,
    ) -> None:
        """Recompute the counts for a period and overwrite those stored for it.

        With ``loaded_until``, only rows loaded by that cutoff are counted. Hours with a later
        watermark are preserved, so replaying an old run never reverts newer data.

        If ``log_is_whole`` is false and an open day has fewer log rows than its stored counts used,
        ``TruncatedLogError`` is raised and nothing is written.
        """
        open_days = DaySet.between() - self.closed()
        period_checkouts = filter_by_period(
            filter_by_days(checkouts, open_days), start, end
        )
        is_newer = F.lit(False)
        if loaded_until:
            period_checkouts = period_checkouts.where(
                F.col("loaded_at") <= to_timestamp_ntz(loaded_until)
            )
            is_newer = F.col("last_loaded_at") > to_timestamp_ntz(loaded_until)
        if self.is_new():
            self._table.replace(
                _with_calendar_columns(_hourly_counts_with_watermarks(period_checkouts))
            )
        else:
            metadata_columns = F.struct(*_WATERMARK_COLUMNS).alias(
                "old_mark"
            ), is_newer.alias("is_newer")
            stored = self._stored(start, end).select(*HOUR_KEY, *metadata_columns)
            updates = _hourly_counts_with_watermarks(period_checkouts).join(
                stored, HOUR_KEY, "full"
            )
            updates = updates.where("is_newer IS NOT TRUE")
            if not log_is_whole:
                updates = materialize(updates)
                _raise_if_truncated(updates, DaySet.between(start, end) & open_days)
            self.upsert(updates)
        self.hold(DaySet.between(start, end))

    def merge_late(
        self,
        checkouts: DataFrame,
        days: DaySet,
        report_folder: str,
        log_is_whole: bool = False,
    ) -> DataFrame:
        """Merge late-arriving rows into the already processed ``days`` and publish the corrections.

        ``old_count`` is null for a new hour. If ``log_is_whole`` is true, rows missing from the log
        are treated as retracted rather than archived: counts may decrease, and an hour with no
        remaining rows is deleted and reported with a null ``new_count``.
        """
        recounted = self._recount(checkouts, days & self.held(), log_is_whole)
        changed = recounted.where(~F.col("transactions").eqNullSafe(F.col("old_count")))
        report = changed.select(
            *HOUR_KEY, "old_count", F.col("transactions").alias("new_count")
        )
        corrections = publish_table(report, report_folder)
        self.upsert(recounted)
        return corrections

    def catch_up(
        self,
        checkouts: DataFrame,
        start: date,
        end: date,
        report_folder: str,
        in_doubt: DaySet = DaySet.between(),
    ) -> DataFrame:
        """Backfill a period's missed days, repair the rest, and publish each day's prior status.

        The status, ``found``, is ``missed`` if no run had processed the day, ``outdated`` if an
        hour was added or changed, ``quiet`` if it has no checkouts, and ``current`` otherwise. Only
        the ``in_doubt`` days are compared with the log; the caller guarantees the rest are current.
        """
        period = DaySet.between(start, end)
        recounted = self._recount(checkouts, period & in_doubt)
        old_count = F.col("old_count")
        new_count = F.col("transactions")
        changes = recounted.groupBy("circdate").agg(
            F.count_if(old_count.isNull()).alias("added_rows"),
            F.sum(new_count - coalesce_zero(old_count)).alias("added"),
            F.bool_or(~new_count.eqNullSafe(old_count)).alias("is_changed"),
        )
        hourly_rows = F.col("hourly_rows") + coalesce_zero("added_rows")
        status_cases = [
            (~F.col("is_held"), "missed"),
            (F.col("is_changed"), "outdated"),
        ]
        daily_totals = self.calendar(start, end).join(changes, "circdate", "left")
        report = daily_totals.select(
            "circdate",
            first_match([*status_cases, (hourly_rows == 0, "quiet")], "current").alias(
                "found"
            ),
            F.when(F.col("is_held"), F.col("transactions")).alias("old_transactions"),
            (F.col("transactions") + coalesce_zero("added")).alias("new_transactions"),
            hourly_rows.alias("hourly_rows"),
        )
        published_report = publish_table(report, report_folder)
        self.upsert(recounted)
        self.hold(period)
        return published_report

    def _require(self, days: DaySet) -> None:
        if missing := days - self.held():
            raise MissingDaysError(missing)

    def _stale_hours(self, checkouts: DataFrame, days: DaySet) -> DataFrame:
        """Return hours on open days whose log watermark differs from the stored ``old_mark``."""
        days -= self.closed()
        watermarks = (
            with_hour_key(filter_by_days(checkouts, days))
            .groupBy(HOUR_KEY)
            .agg(*_watermark_aggregates())
        )
        stored = self._stored_on(days).select(
            *HOUR_KEY,
            F.col("transactions").alias("old_count"),
            F.struct(*_WATERMARK_COLUMNS).alias("old_mark"),
        )
        is_stale = F.isnull("log_rows") | ~F.struct(*_WATERMARK_COLUMNS).eqNullSafe(
            F.col("old_mark")
        )
        return watermarks.join(stored, HOUR_KEY, "full").where(is_stale)

    def _recount(
        self, checkouts: DataFrame, days: DaySet, log_is_whole: bool = False
    ) -> DataFrame:
        """Recompute the stale hours and return them with their ``old_count``.

        Computing watermarks needs a scan but very little shuffle. Distinct counts are not additive,
        so patron IDs are then shuffled for the stale hours only, reading just those days of the log.
        """
        stale = self._stale_hours(checkouts, days)
        min_count = F.lit(0)
        if not log_is_whole:
            stale = stale.where(F.isnotnull("log_rows") & (_log_row_delta() >= 0))
            min_count = F.when(
                F.isnotnull("old_mark.log_rows"), F.col("old_count")
            ).otherwise(0)
        stale = materialize(
            stale.select(*HOUR_KEY, "old_count", min_count.alias("floor"))
        )

        (stale_dates,) = stale.agg(F.collect_set("circdate")).first()
        stale_day_checkouts = with_hour_key(
            filter_by_days(checkouts, DaySet.of(stale_dates))
        )
        counts = _hourly_counts_with_watermarks(
            attach(stale_day_checkouts, stale, HOUR_KEY, "left_semi")
        )
        recounted = stale.join(counts, HOUR_KEY, "left")
        return materialize(
            recounted.where(coalesce_zero("transactions") >= F.col("floor")).drop(
                "floor"
            )
        )

    def _stored(self, start: date | None, end: date | None) -> DataFrame:
        partition_filter = F.col("year").between(
            (start or date.min).year, (end or date.max).year
        )
        hour_start = to_timestamp_ntz("circdate") + F.make_dt_interval(
            hours=F.col("circhour")
        )
        stored = self._table.read().where(F.col("transactions").isNotNull())
        return (
            stored.where(partition_filter & within(hour_start, start, end))
            if start or end
            else stored
        )

    def _stored_on(self, days: DaySet) -> DataFrame:
        stored = self._stored(
            min(days.bounds, default=None), max(days.bounds, default=None)
        )
        return stored.where(days.covers(to_timestamp_ntz("circdate")))


def _watermark_aggregates() -> list[Column]:
    return [F.count("*").alias("log_rows"), F.max("loaded_at").alias("last_loaded_at")]


def _log_row_delta() -> Column:
    return coalesce_zero("log_rows") - coalesce_zero("old_mark.log_rows")


def _raise_if_truncated(hourly_counts: DataFrame, days: DaySet) -> None:
    daily_deltas = hourly_counts.groupBy("circdate").agg(
        F.sum(_log_row_delta()).alias("gain")
    )
    (dates,) = (
        daily_deltas.where(F.col("gain") < 0).agg(F.collect_set("circdate")).first()
    )
    if truncated_days := DaySet.of(dates) & days:
        raise TruncatedLogError(truncated_days)


def _hourly_counts_with_watermarks(checkouts: DataFrame) -> DataFrame:
    keyed_checkouts = with_hour_key(checkouts).withColumn(
        "patronid", null_if_empty("patronid")
    )
    patron_count = F.count_distinct("patronid").alias("transactions")
    return keyed_checkouts.groupBy(HOUR_KEY).agg(patron_count, *_watermark_aggregates())


def _dense_daily_totals(hourly_counts: DataFrame, start: date, end: date) -> DataFrame:
    day_offsets = hourly_counts.sparkSession.range(
        max(0, (end - start).days), numPartitions=1
    )
    date_spine = day_offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("circdate")
    )
    totals = hourly_counts.groupBy("circdate").agg(
        F.count("*").alias("hourly_rows"),
        *(F.sum(name).alias(name) for name in ("transactions", "log_rows")),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return date_spine.join(totals, "circdate", "left").fillna(0)


def _with_calendar_columns(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"year": F.year("circdate"), "circday": F.dayofweek("circdate")}
    )
