"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    filesystem, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def create_empty(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories; fail if the file already exists."""
    filesystem, path = _resolve(spark, location)
    filesystem.create(path, False).close()


def folder_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


class ManagedFolders:
    """Tracks the directories it creates and only allows those to be deleted."""

    def __init__(self) -> None:
        self._created: set[str] = set()

    def create(self, spark: SparkSession, location: str) -> str:
        """Create and track a directory; raise ``FileExistsError`` if it already exists."""
        filesystem, path = _resolve(spark, location)
        if filesystem.exists(path):
            raise FileExistsError(location)
        filesystem.mkdirs(path)
        self._created.add(location)
        return location

    def remove(self, spark: SparkSession, location: str) -> None:
        """Recursively delete a directory created by this instance; ignore any other location."""
        if location in self._created:
            filesystem, path = _resolve(spark, location)
            filesystem.delete(path, True)
            self._created.discard(location)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
