"""Structured Streaming job that renders notices as letters."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.reports.notices import letters, pending
from shelfspark.reports.notices.rules import NoticeRules, Stationery
from shelfspark.sinks.tables import StoredTable
from shelfspark.sinks.versions import VersionedFolder
from shelfspark.sources.extract import Extract
from shelfspark.streaming.feeds import ParquetStreamSource, run_available

ISSUED_SCHEMA = (
    "noticetype string, patronid string, item string, noticedate timestamp_ntz, "
    "amountdebited long, lastname string, title string, sender_name string, holding_name string"
)


class NoticeLetterStream:
    """Renders letters for the notices received since the last run, regardless of notice date.

    Checkpointing replaces the daily job's lookback window, so no letters are missed after a
    holiday or an outage. A patron whose notices span two micro-batches gets two letters.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: NoticeRules = NoticeRules(),
        stationery: Stationery = Stationery(),
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._stationery = stationery
        self._issued = StoredTable(spark, f"{folder}/issued", ISSUED_SCHEMA)
        self._letters = VersionedFolder(spark, f"{folder}/letters")

    def run(self, source: ParquetStreamSource, tables: Extract) -> None:
        """Enrich new notices from ``tables`` and write one print batch per micro-batch."""

        def write_letters(batch_df: DataFrame, batch_id: int) -> None:
            enriched = pending.with_details(batch_df, tables, self._rules).persist()
            try:
                self._issued.append_batch(enriched, batch_id)
                rendered = letters.render_blocks(
                    enriched, self._stationery.under(self._rules)
                )
                print_batch = letters.build_print_batch(rendered)
                self._letters.publish_batch(print_batch.write.format("text"), batch_id)
            finally:
                enriched.unpersist()

        unsent = pending.filter_unsent_letter_notices(
            source.stream(self._spark, "notices"), self._rules
        )
        run_available(
            self._spark,
            self._folder,
            letters=unsent.writeStream.foreachBatch(write_letters),
        )

    def read(self) -> DataFrame:
        """Return one row for each notice included in a letter."""
        return self._issued.read()

    def print_batches(self) -> list[str]:
        """Return the paths of the published print batches, oldest first."""
        return self._letters.current()
