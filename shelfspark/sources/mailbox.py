"""Read log messages exported from the mailbox."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.schemas import SCHEMAS


def read_exported_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export, one message per line, with the ``monitor_messages`` schema.

    A malformed line fails the job, because skipping it could hide the failure it reports.
    """
    return spark.read.schema(SCHEMAS["monitor_messages"]).json(path, mode="FAILFAST")
