"""Versioned output folders in which only committed versions are visible to readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from shelfspark.sinks.workspace import (
    try_claim_dir,
    create_dir_atomically,
    exists,
    list_dir,
)

VERSION = "version"
FULL = "full"
MERGED = "merged"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view: the ``folders`` to read and the highest version ``number`` in use."""

    folders: list[str]
    number: int


@dataclass(frozen=True)
class VersionedFolder:
    """A folder in which every write creates a new subfolder, ``version=<number>-<tag>``.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see
    partial writes and a job can read the output that it is about to replace. A ``full`` version
    supersedes all earlier versions, and a ``merged`` version supersedes those written since
    the last full or merged version.

    Writers claim subfolders atomically, so no two share one. Concurrent writers that perform a
    read-modify-write must all use ``publish_after``.
    """

    spark: SparkSession
    path: str

    def publish(self, writer: DataFrameWriter, tag: str = FULL) -> str:
        """Write to the next available version and return its folder."""
        while True:
            folder = self._after(_max_version_number(self._folders()), tag)
            if try_claim_dir(self.spark, folder):
                writer.options(**_SUCCESS_MARKER_OPTIONS).mode("append").save(folder)
                return folder

    def publish_after(
        self, base_snapshot: Snapshot, writer: DataFrameWriter
    ) -> str | None:
        """Publish a full version directly after ``base_snapshot``; return None on a write conflict.

        The version is written to a staging folder and claims its number only once complete. No
        lock is held, so a failed or stalled writer never blocks others.
        """
        folder = self._after(base_snapshot.number, FULL)
        is_committed = create_dir_atomically(
            self.spark, folder, writer.options(**_SUCCESS_MARKER_OPTIONS).save
        )
        return folder if is_committed else None

    def publish_batch(self, writer: DataFrameWriter, batch_id: int) -> str:
        """Publish a streaming micro-batch, unless it was already committed before a restart."""
        tag = f"batch{batch_id}"
        attempts = (folder for folder in self._folders() if folder.endswith(f"-{tag}"))
        committed_folder = next(filter(self._is_complete, attempts), None)
        if committed_folder is None:
            return self.publish(writer, tag)
        # Streaming state is saved only when the batch is computed, so a replayed batch must still run.
        writer.format("noop").partitionBy([]).mode("append").save()
        return committed_folder

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current live versions."""
        folders, live_folders = self._folders(), []
        for folder in reversed(folders):
            is_compacted = (
                live_folders
                and parse_version_tag(live_folders[-1]) == MERGED
                and is_addition(folder)
            )
            if not is_compacted and self._is_complete(folder):
                live_folders.append(folder)
                if parse_version_tag(folder) == FULL:
                    break
        return Snapshot(live_folders[::-1], _max_version_number(folders))

    def snapshot_at(self, version: int) -> Snapshot:
        """Return the snapshot as of the given full version."""
        folder = self._after(version - 1, FULL)
        if not self._is_complete(folder):
            raise ValueError(f"{self.path} has no full version {version}")
        return Snapshot([folder], version)

    def numbers(self) -> set[int]:
        """Return the version numbers in use."""
        return set(map(_parse_version_number, self._folders()))

    def current(self) -> list[str]:
        """Return the committed version folders that have not been superseded, oldest first."""
        return self.snapshot().folders

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer use, which a retention policy may delete."""
        live_folders = self.current()
        older_folders = (
            folder
            for folder in self._folders()
            if live_folders and folder < live_folders[-1]
        )
        return [folder for folder in older_folders if folder not in live_folders]

    def _after(self, version: int, tag: str) -> str:
        return f"{self.path}/{VERSION}={version + 1:08d}-{tag}"

    def _folders(self) -> list[str]:
        names = list_dir(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if name.startswith(f"{VERSION}=")
        ]

    def _is_complete(self, folder: str) -> bool:
        return exists(self.spark, f"{folder}/_SUCCESS")


def parse_version_tag(folder: str) -> str:
    """Extract the tag from a version folder's name."""
    return folder.rpartition("-")[2]


def is_addition(folder: str) -> bool:
    """Return whether a version is incremental, i.e. neither full nor merged."""
    return parse_version_tag(folder) not in (FULL, MERGED)


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])


def _max_version_number(folders: list[str]) -> int:
    return max(map(_parse_version_number, folders), default=0)
