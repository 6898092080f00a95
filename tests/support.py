"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.schemas import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(18,2)": "decimal(18,2)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}
# Disable the Spark optimizations that would otherwise mitigate key skew.
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_sample_dir(name: str) -> str:
    """Return the path to a shared sample extract, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    """Parse an ISO string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once an action has run."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(counts.values()) / counts.total()


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for the jobs run inside the block, populated when the block exits.

    ``rows`` and ``bytes`` are shuffle write totals; ``scanned`` is the number of input rows read.
    """
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_after(stage_id: int) -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext() and (stage := stages.next()).stageId() > stage_id:
            yield stage

    last_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    metrics = SimpleNamespace(rows=0, bytes=0, scanned=0)
    yield metrics
    for stage in iter_stages_after(last_stage_id):
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
        metrics.scanned += stage.inputRecords()


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the table's declared schema.

    Missing columns are null, and timestamps may be given as ISO strings.
    """
    schema = to_arrow_schema(SCHEMAS[table])

    def coerce_value(name: str, value):
        dtype = schema.field(name).type
        if pa.types.is_timestamp(dtype) and isinstance(value, str):
            return at(value)
        return (
            Decimal(str(value))
            if pa.types.is_decimal(dtype) and value is not None
            else value
        )

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def corrupt_file_in_place(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps so only a read detects the change."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_extract(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete extract, leaving unspecified tables empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""

    def sort_key(row: tuple) -> list:
        return [(v is None, f"{v:.9g}" if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert left == right or all(map(_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    spark_types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def written_text(folder: Path | str) -> str:
    """Concatenate the text of all part files under ``folder`` in path order."""
    files = sorted(Path(folder).rglob("part-*"))
    return "".join(path.read_bytes().decode("utf-8") for path in files)


def _close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
