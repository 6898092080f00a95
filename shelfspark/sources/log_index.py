"""A data-skipping index of the dates in each file of an unpartitioned log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import to_timestamp_ntz
from shelfspark.functions.days import DaySet
from shelfspark.sinks.tables import StoredTable
from shelfspark.sinks.workspace import materialize

FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def list_files(spark: SparkSession, *directories: str) -> DataFrame:
    """Recursively list data files with their ``FILE_COLUMNS`` metadata, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(directories)).select("_metadata.*").select(FILE_COLUMNS)
    return files.coalesce(spark.sparkContext.defaultParallelism)


class LogIndex:
    """An index with one row per log file, updated incrementally by scanning only new files.

    It stores each file's distinct dates rather than a min/max range, because late-arriving rows and
    clock skew at a circulation desk widen that range to dates the file does not contain. Files are
    keyed by path, size and modification time, so replaced files are reindexed and deleted files are
    ignored.
    """

    def __init__(self, spark: SparkSession, log_path: str, index_path: str):
        self._spark, self._log_path = spark, log_path
        self._table = StoredTable(
            spark,
            index_path,
            "file_path string, file_size long, file_modification_time timestamp, days array<date>",
        )

    def refresh(self) -> DataFrame:
        """Index new files and return the entries for all files that currently exist."""
        files = materialize(list_files(self._spark, self._log_path))
        new_files = files.join(self._table.read(), FILE_COLUMNS, "left_anti")
        if not new_files.isEmpty():
            log_df = (
                self._open(new_files)
                if self._table.versions.current()
                else self._whole_log()
            )
            days = F.sort_array(F.collect_set(F.to_date("systemtimestamp"))).alias(
                "days"
            )
            days_by_file = log_df.groupBy("_metadata.file_path").agg(days)
            self._table.append(new_files.join(days_by_file, "file_path", "left"))
            self._table.compact()
        return self._table.read().join(files, FILE_COLUMNS, "left_semi")

    def files_of(self, days: DaySet) -> DataFrame:
        """Return all rows from the files that contain data for any of ``days``.

        No other file is opened, except the one whose footer Spark reads to infer the schema.
        """
        overlaps = F.exists("days", lambda day: days.covers(to_timestamp_ntz(day)))
        return self._open(self.refresh().where(overlaps))

    def _open(self, files: DataFrame) -> DataFrame:
        """Read only ``files``, using a path filter that Spark pushes down to its file listing.

        The collected paths are a subset of that listing, which the driver already holds.
        """
        paths = [file.file_path for file in files.select("file_path").collect()]
        return self._whole_log().where(F.col("_metadata.file_path").isin(paths))

    def _whole_log(self) -> DataFrame:
        return self._spark.read.parquet(self._log_path)
