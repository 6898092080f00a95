"""Event-time and watermark handling for the circulation log stream.

The log must arrive in ``loaded_at`` order. A row is on time if it was loaded within a grace period
of its event time. This depends only on the row, so results are independent of micro-batch
boundaries, and a watermark delayed by the grace period never drops an on-time row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import TimestampLike, epoch_micros, to_timestamp_ntz
from shelfspark.functions.days import DaySet
from shelfspark.sinks.tables import StoredTable
from shelfspark.sources.literals import create_literal_df
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.streaming.feeds import ParquetStreamSource, run_available

GRACE_PERIOD = timedelta(hours=24)
EVENT_TIME_COLUMN = "event_time"
# Quarantine reasons: the row was loaded after its grace period, or it was loaded on time but
# delivered after later rows had already closed its window.
LATE, OUT_OF_ORDER = "late", "out_of_order"

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive after their window has closed, leaving the output incomplete."""


@dataclass(frozen=True)
class MicroBatch:
    """One batch's output ``rows``. ``is_open`` checks ``EVENT_TIME_COLUMN`` against its cutoff."""

    id: int
    rows: DataFrame
    is_open: Column


class WatermarkedLogStream:
    """Runs a watermarked streaming query over the log rows matching the ``counts`` predicate.

    ``EVENT_TIME_COLUMN`` is the wall-clock time interpreted as UTC and floored to a multiple of
    ``step``. Rejected rows are unioned with the query results and quarantined in the same
    micro-batch. Spark commits the batch only after that write, so an interruption never loses them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counts: Column,
        grace: timedelta,
        step: timedelta = _MICROSECOND,
    ):
        self._spark, self._folder = spark, folder
        self._counts = counts
        self._grace = grace
        self._step = step
        self._arrivals = StoredTable(
            spark, f"{folder}/arrivals", "batch long, low long, high long"
        )
        quarantine_schema = f"{SCHEMAS['txlog'].toDDL()}, reason string"
        self._aside = StoredTable(
            spark, f"{folder}/set_aside", quarantine_schema, ["reason"]
        )

    def run(
        self,
        inbox: ParquetStreamSource,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> None:
        """Apply ``transform`` to accepted rows and call ``write_batch`` on each non-empty result.

        Once out-of-order rows are detected, this run and all later ones raise ``OutOfOrderError``.
        """
        self._refuse_if_incomplete()
        log = inbox.stream(self._spark, "txlog")
        results = transform(self._events(log)).select(F.struct("*").alias("result"))
        combined = results.unionByName(self._every_row(log), allowMissingColumns=True)
        writer = combined.writeStream.outputMode(output_mode)
        writer.foreachBatch(
            lambda batch_df, batch_id: self._handle(batch_df, batch_id, write_batch)
        )
        run_available(self._spark, self._folder, **{name: writer})
        self._refuse_if_incomplete()

    def set_aside(self, reason: str) -> DataFrame:
        """Return the log rows quarantined for ``reason``, either ``LATE`` or ``OUT_OF_ORDER``."""
        return self._aside.read().where(F.col("reason") == reason).drop("reason")

    def complete_days(self) -> DaySet:
        """Return the days that the stream has covered in full and finalized."""
        min_micros, max_micros = (
            self._arrivals.read().agg(F.min("low"), F.max("high")).first()
        )
        if min_micros is None:
            return DaySet()
        earliest, latest = (
            _EPOCH + min(n * _MICROSECOND, datetime.max - _EPOCH)
            for n in (min_micros, max_micros)
        )
        return DaySet.between(min(earliest, latest - self._grace), latest - self._grace)

    def _events(self, log: DataFrame) -> DataFrame:
        is_accepted = self._counts & is_on_time(self._grace)
        timestamp = F.when(is_accepted, F.col("systemtimestamp")).otherwise(
            F.col("loaded_at")
        )
        # Reference the event time column to prevent predicate pushdown below the watermark.
        return self._watermarked(log, timestamp).where(
            is_accepted | F.isnull(EVENT_TIME_COLUMN)
        )

    def _every_row(self, log: DataFrame) -> DataFrame:
        """Return all input rows with a separate watermark based on ``loaded_at``.

        Spark uses the minimum of the two watermarks. Every row, including heartbeats, therefore
        advances the global watermark, but a future timestamp from a faulty desk clock does not.
        """
        return self._watermarked(log, F.col("loaded_at")).select(
            epoch_micros("loaded_at").alias("arrived"),
            F.when(self._counts, F.struct(*log.columns)).alias("row"),
            (~is_on_time(self._grace)).alias("is_late"),
        )

    def _watermarked(self, log: DataFrame, timestamp: Column) -> DataFrame:
        delay = format_interval(self._grace + self._step + timedelta(seconds=1))
        return log.withColumn(
            EVENT_TIME_COLUMN, self._event_time(timestamp)
        ).withWatermark(EVENT_TIME_COLUMN, delay)

    def _event_time(self, timestamp: Column) -> Column:
        micros = epoch_micros(timestamp)
        return F.timestamp_micros(
            micros - F.pmod(micros, F.lit(self._step // _MICROSECOND))
        )

    def _handle(
        self,
        batch_df: DataFrame,
        batch_id: int,
        write_batch: Callable[[MicroBatch], object],
    ) -> None:
        """Process a batch. The cutoff is just ahead of the watermark to avoid silent row drops."""
        previous_batches = self._arrivals.read().where(F.col("batch") < batch_id)
        (max_arrival_micros,) = previous_batches.agg(F.max("high")).first()

        def is_open(event_time: Column) -> Column:
            close_micros = (
                F.unix_micros(event_time) + (self._step + self._grace) // _MICROSECOND
            )
            return (
                F.lit(True)
                if max_arrival_micros is None
                else close_micros > max_arrival_micros
            )

        is_closed = ~is_open(self._event_time(F.col("row.systemtimestamp")))
        reasons = [
            (F.isnull("row"), None),
            (F.col("is_late"), LATE),
            (is_closed, OUT_OF_ORDER),
        ]
        metrics = {"low": F.min("arrived"), "high": F.max("arrived")}
        metrics |= {name: F.count(name) for name in ("result", "reason")}
        observation = Observation()
        output_df = (
            batch_df.withColumn("reason", first_match(reasons))
            .observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
            .where(F.isnotnull("result") | F.isnotnull("reason"))
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            output_df.write.format("noop").mode("append").save()
            if observation.get["result"]:
                results = output_df.where(F.isnotnull("result")).select("result.*")
                write_batch(
                    MicroBatch(batch_id, results, is_open(F.col(EVENT_TIME_COLUMN)))
                )
            if observation.get["high"] is not None:
                arrival_range = {
                    "batch": batch_id,
                    "low": observation.get["low"],
                    "high": observation.get["high"],
                }
                arrival_row = {
                    name: F.lit(value).cast("long")
                    for name, value in arrival_range.items()
                }
                self._arrivals.append_batch(
                    create_literal_df(self._spark, [arrival_row]), batch_id
                )
                self._arrivals.compact()
            if observation.get["reason"]:
                rejected = output_df.where(F.isnotnull("reason")).select(
                    "row.*", "reason"
                )
                self._aside.append_batch(rejected, batch_id)
                self._aside.compact()
        finally:
            output_df.unpersist()

    def _refuse_if_incomplete(self) -> None:
        if not self.set_aside(OUT_OF_ORDER).isEmpty():
            raise OutOfOrderError(
                f"rows came behind the watermark, see {self._folder}/set_aside; "
                "run the whole inbox as one batch into a new folder"
            )


def is_on_time(grace: timedelta) -> Column:
    """Return a predicate for log rows loaded no later than ``grace`` after their event time."""
    return F.col("loaded_at") - F.col("systemtimestamp") <= F.lit(grace)


def send_heartbeat(
    spark: SparkSession, inbox: ParquetStreamSource, complete_until: TimestampLike
) -> None:
    """Append a heartbeat row marking everything loaded up to ``complete_until`` as delivered.

    This advances the watermark, so visit and transit sessions can close while the source is idle.
    """
    heartbeat = create_literal_df(
        spark, [{"loaded_at": to_timestamp_ntz(complete_until)}]
    )
    heartbeat.write.mode("append").parquet(inbox.path)


def end_of_stream_timestamp() -> Column:
    """Return the end-of-stream heartbeat timestamp, later than any date a desk can enter."""
    return F.lit("+10001-01-01").cast("timestamp_ntz")


def format_interval(length: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and windows."""
    return f"{length // _MICROSECOND} microseconds"
