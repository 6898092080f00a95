"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.arrays import changes, lengths_to_offsets
from shelfspark.llm.documents import coalesce_empty
from shelfspark.sinks.workspace import qualify_path, create_temp_dir, write_file

CHUNK_BYTES = 2 * 2**20

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = f"{create_temp_dir(spark, 'modules')}/{package_dir.name}.zip"
        write_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)


def chunk_slices(sizes: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by less than their last row."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _release_memory()
            for chunk_slice in chunk_slices(pc.binary_length(texts), limit):
                yield func(texts[chunk_slice])
        _release_memory()

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(coalesce_empty(text))


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Pass each partition to ``func`` in chunks with about ``limit`` bytes of ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(pc.binary_length(batch["text"]), limit)
        )
        _release_memory()

    ship_library(df.sparkSession)
    return df.withColumn("text", coalesce_empty("text")).mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pass each group to ``func`` as one Arrow table. The caller must bound the group size."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise retain across tasks."""
    pa.default_memory_pool().release_unused()
