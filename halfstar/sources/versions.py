"""Versioned tables stored as numbered, immutable directories.

A version becomes visible only once its commit marker is written after the data, so an interrupted
job leaves the previous version readable. Only one writer per location is supported at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import filesystem
from halfstar.sources.tables import literal_table

COMMIT_MARKER = "_COMMITTED"

# Number of superseded snapshots to retain for readers that are still using them.
SNAPSHOTS_KEPT = 10


class VersionedFolder:
    """A directory whose contents are replaced by committing a new version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._own_folders = filesystem.ManagedFolders()

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        markers = filesystem.glob_paths(
            self.spark, f"{self.path}/v[0-9]*/{COMMIT_MARKER}"
        )
        return [f"{self.path}/{marker.split('/')[-2]}" for marker in markers]

    @contextmanager
    def new_version(self, kind: str = "full") -> Iterator[str]:
        """Yield an empty directory and commit it as a new version if the block succeeds."""
        existing_paths = filesystem.glob_paths(self.spark, f"{self.path}/v[0-9]*")
        next_version = 1 + max(
            (_version_number(folder) for folder in existing_paths), default=0
        )
        folder = self._own_folders.create(
            self.spark, f"{self.path}/v{next_version:010d}-{kind}"
        )
        yield folder
        filesystem.create_empty(self.spark, f"{folder}/{COMMIT_MARKER}")

    def retire(self, versions: list[str]) -> None:
        """Delete the superseded ``versions``, skipping any not created by this instance."""
        for folder in versions:
            self._own_folders.remove(self.spark, folder)


class SnapshotTable:
    """A table that is written as a full snapshot on every update."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = schema

    def label(self) -> str | None:
        """Return the latest snapshot's label, or None if nothing has been published yet."""
        return next(map(_kind_of, reversed(self._folder.versions())), None)

    def publish(self, rows: DataFrame, label: str = "full") -> None:
        """Atomically commit ``rows`` and ``label`` as the latest snapshot."""
        with self._folder.new_version(label) as version:
            rows.write.mode("append").parquet(version)
        self._folder.retire(self._folder.versions()[: -1 - SNAPSHOTS_KEPT])

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if nothing has been published yet."""
        spark = self._folder.spark
        versions = self._folder.versions()
        if not versions:
            return literal_table(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(versions[-1])


def _kind_of(version: str) -> str:
    return version.rsplit("/", 1)[-1].split("-", 1)[1]


def _version_number(folder: str) -> int:
    name = folder.rsplit("/", 1)[-1]
    return int(name.removeprefix("v").split("-")[0])
