"""Structured Streaming jobs for hold demand and pickups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.dates import month_start, within
from shelfspark.functions.text import all_non_empty
from shelfspark.operators.joins import attach
from shelfspark.operators.timeline import asof_join_forward
from shelfspark.reports.circulation.events import CHECKOUT, is_transaction_type
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.notices.rules import PICKUP
from shelfspark.sinks.tables import KeyedTable, StoredTable
from shelfspark.sources.extract import Extract
from shelfspark.streaming.feeds import ParquetStreamSource, run_available


class HoldPressure:
    """Tracks the titles whose ratio of active holds to holdable copies exceeds the threshold.

    State is one counter per title with holds. Each new hold recomputes the title's ratio against
    the current copies, so a title can also drop back below the threshold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: HoldRules = HoldRules()
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        schema = (
            "bid long, holds long, items long, ratio double, latest_hold timestamp_ntz"
        )
        self._titles = KeyedTable(spark, f"{folder}/titles", schema, key=["bid"])

    def run(self, source: ParquetStreamSource, tables: Extract) -> None:
        """Update ratios from all available holds, using the titles and copies in ``tables``."""
        copy_counts = (
            tables.titles.select("bid")
            .join(supply.holdable_per_title(tables.copies, self._rules), "bid", "left")
            .fillna(0, "items")
            .persist()
        )

        def upsert_ratios(batch_df: DataFrame, _: int) -> None:
            ratios = batch_df.join(copy_counts, "bid").withColumn(
                "ratio", supply.holds_per_copy("items")
            )
            self._titles.upsert(ratios)

        hold_counts = (
            supply.filter_active_holds(source.stream(self._spark, "holds"), self._rules)
            .groupBy("bid")
            .agg(F.count("*").alias("holds"), F.max("transdate").alias("latest_hold"))
        )
        writer = hold_counts.writeStream.outputMode("update").foreachBatch(
            upsert_ratios
        )
        try:
            run_available(self._spark, self._folder, titles=writer)
        finally:
            copy_counts.unpersist()

    def read(self) -> DataFrame:
        """Return the titles currently above the general hold ratio threshold."""
        return self._titles.read().where(
            supply.exceeds_hold_ratio("items", self._rules)
        )


class HoldPickups:
    """Matches pickup notices to their corresponding checkouts.

    Either side may arrive first and lateness is unbounded, so a stream-stream join could never
    evict its state. Both sides are instead appended to a journal partitioned by month. Each
    micro-batch reprocesses only the notices with its (item, patron) keys in the affected months.
    """

    HOLD_KEY = ("item", "patronid")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pickup_window: timedelta = timedelta(days=7),
    ):
        self._spark = spark
        self._folder = folder
        self._shelf_time = pickup_window
        self._journal = StoredTable(
            spark,
            f"{folder}/journal",
            "item string, patronid string, is_notice boolean, "
            "at timestamp_ntz, day date, month date",
            partition_by=["month"],
        )
        self._pickups = KeyedTable(
            spark,
            f"{folder}/pickups",
            "item string, patronid string, noticedate timestamp_ntz, picked_up_at timestamp_ntz",
            key=[*self.HOLD_KEY, "noticedate"],
        )

    def run(
        self, notice_source: ParquetStreamSource, log_source: ParquetStreamSource
    ) -> None:
        """Match all available notices and checkouts."""
        notices = notice_source.stream(self._spark, "notices").where(
            F.col("noticetype") == PICKUP
        )
        checkouts = log_source.stream(self._spark, "txlog").where(
            is_transaction_type(CHECKOUT)
        )
        entries = self._entries(notices, "noticedate", is_notice=True).unionByName(
            self._entries(checkouts, "systemtimestamp", is_notice=False)
        )
        writer = entries.writeStream.foreachBatch(self._match)
        run_available(self._spark, self._folder, pickups=writer)

    def read(self, as_of: datetime) -> DataFrame:
        """Return each pickup notice with its outcome: ``collected``, ``expired`` or ``waiting``."""
        outcome = first_match(
            [
                (all_not_null("picked_up_at"), "collected"),
                (within("noticedate", end=as_of - self._shelf_time), "expired"),
            ],
            "waiting",
        )
        return self._pickups.read().withColumn("outcome", outcome)

    def _entries(self, df: DataFrame, time_col: str, is_notice: bool) -> DataFrame:
        return df.where(all_non_empty(*self.HOLD_KEY) & all_not_null(time_col)).select(
            *self.HOLD_KEY,
            F.col(time_col).alias("at"),
            F.lit(is_notice).alias("is_notice"),
            F.to_date(time_col).alias("day"),
            month_start(time_col).alias("month"),
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        new_entries = self._journal.append_batch(batch_df, batch_id)
        notice_months, checkout_months = new_entries.agg(
            self._months_reached(ahead=False), self._months_reached(ahead=True)
        ).first()
        if not notice_months:
            return
        journal = self._journal.read()
        join_keys = list(self.HOLD_KEY)
        month = F.unix_date("month")
        notices = journal.where(F.col("is_notice") & month.isin(notice_months))
        checkouts = journal.where(~F.col("is_notice") & month.isin(checkout_months))
        affected_notices = attach(
            notices, new_entries.select(join_keys).distinct(), join_keys, "left_semi"
        )
        matched = asof_join_forward(
            affected_notices.select(
                *join_keys, F.col("at").alias("noticedate")
            ).distinct(),
            checkouts.withColumnRenamed("at", "lent_at"),
            join_keys,
            "noticedate",
            "lent_at",
            inclusive=True,
        )
        in_pickup_window = F.col("lent_at") <= F.col("noticedate") + self._shelf_time
        self._pickups.upsert(
            matched.withColumn(
                "picked_up_at", F.when(in_pickup_window, F.col("lent_at"))
            )
        )
        self._journal.compact()

    def _months_reached(self, ahead: bool) -> Column:
        """Collect the months within one pickup window before each entry, and after if ``ahead``."""
        window_days = self._shelf_time.days + 1

        def get_window_months(day: Column) -> Column:
            days = F.sequence(
                F.date_sub(day, window_days), F.date_add(day, window_days * ahead)
            )
            return F.transform(days, lambda d: F.unix_date(month_start(d)))

        return F.array_distinct(
            F.flatten(F.transform(F.collect_set("day"), get_window_months))
        )
