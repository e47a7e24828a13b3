"""Folder operations on any file system that Spark can write to."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# GCS composes at most 32 objects per request, including the target.
FILES_PER_JOIN = 31


class Location:
    """A path resolved using the session's Hadoop configuration, consistent with Spark's own writers."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._make_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(str(path))
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def next_number(self, prefix: str) -> int:
        """Return the highest numeric suffix among entries that start with `prefix`, plus one."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return 1 + max(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), default=0
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file at this path, failing if it already exists."""
        self._system.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def can_join_files(self) -> bool:
        """Return whether the file system supports the native concat used by `join_files`, as HDFS does."""
        return self._system.hasPathCapability(self._path, "fs.capability.paths.concat")

    def join_files(self, names: Sequence[str]) -> None:
        """Concatenate the named files in this folder onto the first one, server-side, without transferring data."""
        target, *sources = (self._make_path(self._path, name) for name in names)
        for start in range(0, len(sources), FILES_PER_JOIN):
            batch = sources[start : start + FILES_PER_JOIN]
            java_array = self._gateway.new_array(self._make_path, len(batch))
            java_array[:] = batch
            self._system.concat(target, java_array)


class OwnedFolder(Location):
    """A uniquely named folder created by this run, and therefore the only kind of folder it may delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.uri()

    def __exit__(self, *error) -> None:
        self._system.delete(self._path, True)
