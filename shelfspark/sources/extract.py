"""Access to a directory of Parquet tables, the standard input for reports."""

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.days import DaySet
from shelfspark.sinks.workspace import exists
from shelfspark.sources.event_store import EventStore
from shelfspark.sources.log_index import LogIndex
from shelfspark.sources.schemas import (
    LOG_DATE_COLUMN,
    SCHEMAS,
    SchemaError,
    enforce_schema,
)

EVENT_STORE = "event_store"


def requires_tables(*tables: str) -> Callable[[Callable], Callable]:
    """Declare a job's input ``tables`` so they can be validated before anything is written."""

    def decorator(job: Callable) -> Callable:
        job.tables = tables
        return job

    return decorator


class Extract:
    """Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    Every declared table is exposed as an attribute, such as ``extract.copies``, and is loaded and
    validated against its schema on first access. A DataFrame passed by keyword overrides the stored
    table. If ``<folder>/event_store`` exists, the log is read from there.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self._spark = spark
        self._folder = folder
        self._given = overrides
        self._tables = {
            name: enforce_schema(df, name) for name, df in overrides.items()
        }

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared columns."""
        if name not in self._tables:
            self._tables[name] = enforce_schema(self._open(name), name)
        return self._tables[name]

    def log_files_of(self, days: DaySet, index_dir: str) -> DataFrame:
        """Read the log, skipping files that have no rows for ``days``.

        A date-partitioned or single-file log does not benefit from this and is returned unfiltered.
        Otherwise, a ``LogIndex`` is maintained in ``index_dir``.
        """
        if LOG_DATE_COLUMN in self.txlog.columns or not self._has_many_log_files():
            return self.txlog
        return enforce_schema(self._log_index(index_dir).files_of(days), "txlog")

    def log_files(self, index_dir: str) -> DataFrame | None:
        """Return the log files with their ``days``, or None for a single-file or overridden log."""
        if not self._has_many_log_files():
            return None
        store = self._event_store()
        return store.files() if store else self._log_index(index_dir).refresh()

    def check(self, names: Iterable[str]) -> None:
        """Validate tables up front, raising ``SchemaError`` if any is missing or invalid."""
        for name in names:
            self.table(name)

    def with_tables(self, **overrides: DataFrame) -> "Extract":
        """Return a copy of this extract with the given tables overridden."""
        return Extract(self._spark, self._folder, **{**self._tables, **overrides})

    def _has_many_log_files(self) -> bool:
        return "txlog" not in self._given and len(self.txlog.inputFiles()) > 1

    def _log_index(self, index_dir: str) -> LogIndex:
        return LogIndex(self._spark, f"{self._folder}/txlog.parquet", index_dir)

    def _event_store(self) -> EventStore | None:
        path = f"{self._folder}/{EVENT_STORE}"
        return EventStore(self._spark, path) if exists(self._spark, path) else None

    def _open(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        if name == "txlog" and (store := self._event_store()):
            return store.as_log()
        try:
            return self._spark.read.parquet(path)
        except AnalysisException as error:
            raise SchemaError(f"{name}: no readable table at {path}") from error
