"""Streaming file sources and helpers for running streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.sinks.workspace import is_local, session_settings
from shelfspark.sources.schemas import SCHEMAS

STATE_PARTITIONS_CONF = "spark.shelfspark.statePartitions"
MIN_CLUSTER_STATE_PARTITIONS = 32
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Keep state off-heap in RocksDB with changelog checkpointing. Row count tracking is disabled as it
# adds a read to every write. Sessions are merged before the shuffle to limit skew from hot keys.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files.

    By default, a run reads all new files as one micro-batch. ``batch_bytes`` splits a backlog into
    smaller batches, oldest file first, which requires log files to be written in arrival order.
    """

    path: str
    batch_bytes: int | None = None

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table_name``."""
        options = {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.path)
        )


def run_available(
    spark: SparkSession, folder: str, **writers: DataStreamWriter
) -> None:
    """Run the named streaming queries concurrently until all available data is processed.

    Each query checkpoints to ``<folder>/progress/<name>``. If one fails, all are stopped.
    """
    defaults = {
        key: value
        for key, value in STREAM_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    queries = []
    try:
        with session_settings(
            spark, {**defaults, _SHUFFLE_PARTITIONS_CONF: get_state_partitions(spark)}
        ):
            for name, writer in writers.items():
                writer.option("checkpointLocation", f"{folder}/progress/{name}")
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate to the state store. An aggregation combines
    them map-side, so a hot key shuffles one row per task. A row is new if all its occurrences have
    the same batch timestamp, which Spark checkpoints and reuses when it replays the batch.
    """
    timestamped_df = df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(df.columns).agg(is_new).where("_is_new").drop("_is_new")
    )


def get_state_partitions(spark: SparkSession) -> str:
    """Return the number of state store partitions, which cannot change after a query's first run.

    Defaults to one per core unless configured. On a cluster, some executors may not have started
    yet, so the default is at least ``MIN_CLUSTER_STATE_PARTITIONS``.
    """
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    )
    min_partitions = 1 if is_local(spark) else MIN_CLUSTER_STATE_PARTITIONS
    return configured or str(max(min_partitions, spark.sparkContext.defaultParallelism))
