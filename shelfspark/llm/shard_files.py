"""Write and read shards of named arrays from tasks, on any storage that Spark supports.

A shard is one record batch in Arrow IPC format. It is committed only once it is listed in a Parquet
manifest written by Spark. On a mounted file system each shard is a separate file, which readers
memory-map. Tasks cannot access other storage directly, so there the bytes are stored inline in the
manifest's ``content`` column. Every task attempt uses a unique file name, so failed or retried
attempts never expose a partial shard.
"""

import uuid
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_COLUMNS = "file string, content binary"

# Rows are large, so the writer must be able to close a row group after any row.
_LISTING_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_arrays(
    shard_dir: str,
    suffix: str,
    arrays: Mapping[str, np.ndarray],
    compression: str | None = None,
) -> dict[str, pa.Array]:
    """Write 1-D arrays as a shard of a fully qualified directory; return its ``SHARD_COLUMNS``."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, names=list(arrays))
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_file(stream, batch.schema, options=options) as writer:
        writer.write_batch(batch)

    file_name = f"{uuid.uuid4().hex}{suffix}"
    content = stream.getvalue().to_pybytes()
    if local_dir := _local_path(shard_dir):
        local_dir.mkdir(parents=True, exist_ok=True)
        (local_dir / file_name).write_bytes(content)
    inline_content = pa.array([None if local_dir else content], pa.binary())
    return {"file": pa.array([file_name]), "content": inline_content}


def write_listing(shards: DataFrame, path: str) -> DataFrame:
    """Commit shards by writing their manifest (rows with ``SHARD_COLUMNS``), and read it back."""
    shards.write.options(**_LISTING_OPTIONS).parquet(path)
    return shards.sparkSession.read.parquet(path)


def read_arrays(
    shard_dir: str, manifest: pa.Table | pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Read the shard in the first manifest row. Uncompressed arrays are read zero-copy."""
    content = manifest["content"][0]
    if content.is_valid:
        source = pa.BufferReader(content.as_py())
    else:
        source = pa.memory_map(
            str(_local_path(shard_dir) / manifest["file"][0].as_py())
        )
    with source:
        reader = pa.ipc.open_file(
            source, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        batch = reader.get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def is_mounted(shard_dir: str) -> bool:
    """Return whether a fully qualified directory is mounted, so its shards are separate files."""
    return shard_dir.startswith("file:")


def _local_path(shard_dir: str) -> Path | None:
    return (
        Path("/", shard_dir.removeprefix("file:").lstrip("/"))
        if is_mounted(shard_dir)
        else None
    )
