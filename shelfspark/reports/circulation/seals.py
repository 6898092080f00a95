"""Per-day checkpoints that identify which history days to repair without scanning the log.

A repair checkpoints each day it processes with two checksums: one of the log files containing rows
for that day, and one of the day's stored hourly counts. While both are unchanged, the day can be
skipped. Adding, replacing or removing a file invalidates the checkpoints for its days, as does any
other run that changes their counts. Repair cost therefore scales with the days affected by new
batches, not with the length of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import to_timestamp_ntz
from shelfspark.functions.days import DaySet
from shelfspark.reports.circulation.history import BorrowerHistory
from shelfspark.sinks.tables import KeyedTable
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.log_index import FILE_COLUMNS

_CHECKPOINT_SCHEMA = "circdate date, files long, hours long, terms string"


class DayCheckpoints:
    """Checkpoints stored at ``path``, compared with the current ``log_files`` and their ``days``.

    List the files before reading the log, so a file that arrives in between is read without being
    checkpointed, never the reverse. ``terms`` is a fingerprint of the repair configuration; a
    checkpoint written with a different one is invalid.
    """

    def __init__(
        self, history: BorrowerHistory, path: str, log_files: DataFrame, terms: str
    ):
        self._history, self._terms = history, terms
        self._table = KeyedTable(
            log_files.sparkSession, path, _CHECKPOINT_SCHEMA, key=["circdate"]
        )
        files_by_day = log_files.withColumn("circdate", F.explode("days")).groupBy(
            "circdate"
        )
        self._files = materialize(
            files_by_day.agg(F.bit_xor(F.xxhash64(*FILE_COLUMNS)).alias("files"))
        )

    def broken(self, days: DaySet) -> DaySet:
        """Return the ``days`` that have log rows or stored counts but no matching checkpoint."""
        changed = self._fresh(days).subtract(self._table.read())
        (dates,) = changed.agg(F.collect_set("circdate")).first()
        return DaySet.of(dates)

    def renew(self, days: DaySet) -> None:
        """Upsert checkpoints for ``days`` once their repair has been written."""
        if days:
            self._table.upsert(self._fresh(days))

    def _fresh(self, days: DaySet) -> DataFrame:
        file_checksums = self._files.where(days.covers(to_timestamp_ntz("circdate")))
        checksums = file_checksums.join(self._history.digests(days), "circdate", "full")
        return checksums.withColumn("terms", F.lit(self._terms))
