"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify relative paths, since the catalog and file readers resolve them differently.
        absolute_path = (
            path if root.isAbsolute() else self._files.makeQualified(root).toString()
        )
        self._root = absolute_path.rstrip("/")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not use Hadoop's default file system."""
        return self._files.makeQualified(self._locate("")).toUri().toASCIIString()

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern, without fetching paths from the JVM."""
        return len(self._files.globStatus(self._locate(pattern)) or ()) > 0

    def read_text(self, name: str) -> str:
        """Read text written by ``create_text``."""
        stream = self._files.open(self._locate(self.matches(f"{name}/*.txt")[0]))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically write a short text under a new name. Only one concurrent writer succeeds.

        The file gets its own directory because a rename can overwrite a file but never a non-empty
        directory. Requires atomic directory renames, as on HDFS or a POSIX file system.
        """
        token = uuid.uuid4().hex
        stream = self._files.create(
            self._locate(f"{name}.{token}.draft/{token}.txt"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(f"{name}.{token}.draft", name)
        if not self.exists(f"{name}/{token}.txt"):
            raise FileExistsError(f"Another writer published {self.path(name)} first.")

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        target = self._locate(name)
        self._files.mkdirs(target.getParent())
        if self.exists(name) or not self._files.rename(
            self._locate(staging_name), target
        ):
            error_type = FileExistsError if self.exists(name) else OSError
            raise error_type(f"Could not publish {self.path(name)}.")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[Folder]:
    """Create a unique temporary directory under ``parent`` and delete only that one on exit."""
    parent_dir = Folder(spark, parent)
    name = f"scratch-{uuid.uuid4().hex}"
    parent_dir._files.mkdirs(parent_dir._locate(name))
    try:
        yield Folder(spark, parent_dir.path(name))
    finally:
        parent_dir._files.delete(parent_dir._locate(name), True)
