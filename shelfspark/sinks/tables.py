"""Versioned Parquet tables that support replace, append and upsert across job runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfspark.functions.conditions import all_of
from shelfspark.operators.ordering import sort_balanced
from shelfspark.sinks.versions import MERGED, VERSION, VersionedFolder, is_addition

MAX_LIVE_VERSIONS = 32


class StoredTable:
    """A Parquet table backed by a ``VersionedFolder``.

    ``partition_by`` sets the partition columns. ``order_by`` sorts rows within each file (nulls
    last); a full replacement is also globally sorted across files, in filename order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.order_by = list(order_by)

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. A new table is empty."""
        return self._combine(self.versions.current())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and return the stored rows."""
        writer = self._writer(rows, in_order=bool(self.order_by))
        return self._scan([self.versions.publish(writer)]).drop(VERSION)

    def revise(self, transform: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Rewrite the table with ``transform`` (given None for a new table), retrying on conflict."""
        while True:
            snapshot = self.versions.snapshot()
            rows = transform(
                self._combine(snapshot.folders) if snapshot.folders else None
            )
            if folder := self.versions.publish_after(
                snapshot, self._writer(rows, bool(self.order_by))
            ):
                return self._scan([folder]).drop(VERSION)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        self.versions.publish(self._writer(rows), "more")

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a streaming micro-batch exactly once and return its stored rows."""
        return self._scan(
            [self.versions.publish_batch(self._writer(rows), batch_id)]
        ).drop(VERSION)

    def is_fragmented(self) -> bool:
        """Return whether there are enough live versions to justify rewriting the table."""
        return len(self.versions.current()) > MAX_LIVE_VERSIONS

    def compact(self) -> None:
        """Compact incremental versions into one once there are more than ``MAX_LIVE_VERSIONS``.

        Older files are rewritten only when the full and merged versions exceed the same limit.
        """
        folders = self.versions.current()
        incremental_folders = list(filter(is_addition, folders))
        if len(folders) - len(incremental_folders) > MAX_LIVE_VERSIONS:
            self.replace(self.read())
        elif len(incremental_folders) > MAX_LIVE_VERSIONS:
            self.versions.publish(
                self._writer(self._combine(incremental_folders)), MERGED
            )

    def _combine(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).drop(VERSION)

    def _writer(self, rows: DataFrame, in_order: bool = False) -> DataFrameWriter:
        rows = rows.selectExpr(*self.schema.names)
        sort_keys = [*self.partition_by, *map(F.asc_nulls_last, self.order_by)]
        if in_order:
            rows = sort_balanced(rows, *sort_keys)
        elif self.order_by:
            rows = rows.sortWithinPartitions(*sort_keys)
        return rows.write.format("parquet").partitionBy(self.partition_by)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        schema = StructType([*self.schema, StructField(VERSION, StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.versions.path)
        return reader.parquet(*folders).selectExpr(*self.schema.names, VERSION)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key.

    Upserts write only the incoming rows, and reads return the latest row per key. Filters on key
    columns are still pushed down to the scan, so the partition columns should be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by, order_by)
        self.key = list(key)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must be unique by key. The operation is idempotent."""
        self.append(rows)
        self.compact()

    def _combine(self, folders: list[str]) -> DataFrame:
        """Return the latest row per key without aggregating the base version, usually the largest."""
        base_df = self._scan(folders[:1]).drop(VERSION)
        if len(folders) <= 1:
            return base_df
        latest_row = F.max_by(F.struct(*self.schema.names), VERSION).alias("newest")
        updates = self._scan(folders[1:]).groupBy(*self.key).agg(latest_row)
        updated_keys = updates.select(
            *(F.col(name).alias(f"_changed_{name}") for name in self.key)
        )
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in self.key
        )
        columns = (
            name if name in self.key else f"newest.{name}" for name in self.schema.names
        )
        return base_df.join(updated_keys, join_condition, "left_anti").unionByName(
            updates.select(*columns)
        )


def rebalance_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by ``columns`` before a partitioned write to produce fewer, larger files.

    Unlike a repartition, this still splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *columns)


def publish_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the stored rows."""
    return StoredTable(
        rows.sparkSession, path, rows.schema, partition_by, order_by
    ).replace(rows)
