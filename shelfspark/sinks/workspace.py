"""Temporary folders and file system helpers for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_current_step_tables: ContextVar[list[str]] = ContextVar("tables_of_step")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = new_temp_path(spark, prefix)
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a temporary Parquet table and reading it back.

    This truncates the lineage, and the result survives executor loss.
    """
    spark = df.sparkSession
    folder = create_temp_dir(spark, "intermediate")
    _current_step_tables.get([]).append(folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it materialized."""
    intermediate_folders, context = [], copy_context()
    context.run(_current_step_tables.set, intermediate_folders)
    result = materialize(context.run(step))
    for folder in intermediate_folders:
        file_system, path = _get_fs_and_path(result.sparkSession, folder)
        file_system.delete(path, True)
    return result


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small new file to any Hadoop-compatible file system."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_dir_atomically(
    spark: SparkSession, folder: str, write_contents: Callable[[str], None]
) -> bool:
    """Atomically create a folder with its contents; return False if it already exists.

    ``write_contents`` must write at least one file to a hidden staging folder, which is then
    renamed. Exactly one concurrent writer succeeds, provided the file system supports atomic
    renames, which streaming checkpoints also require.
    """
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_folder = f"{folder.rpartition('/')[0]}/{staging_name}"
    file_system, target_path = _get_fs_and_path(spark, folder)
    # If the target already exists, Hadoop's rename moves the staging folder inside it.
    staging_path, nested_path = (
        _get_fs_and_path(spark, location)[1]
        for location in (staging_folder, f"{folder}/{staging_name}")
    )
    try:
        write_contents(staging_folder)
        renamed = file_system.rename(staging_path, target_path)
        if not renamed and not file_system.exists(target_path):
            raise OSError(f"cannot create {folder}")
        return renamed and not file_system.exists(nested_path)
    finally:
        file_system.delete(staging_path, True)
        file_system.delete(nested_path, True)


def try_claim_dir(spark: SparkSession, folder: str) -> bool:
    """Atomically create a folder with only a hidden marker file; return False if it already exists."""
    return create_dir_atomically(
        spark,
        folder,
        lambda staging_folder: write_file(spark, f"{staging_folder}/_CLAIMED", b""),
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists. Works on any Hadoop-compatible file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def file_size(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getFileStatus(path).getLen()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
