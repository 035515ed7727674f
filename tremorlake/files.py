"""Utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Safe as a delimiter because paths cannot contain a null character.
_PATH_DELIMITER = "\0"


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for every reader."""
        return self._file_system().makeQualified(self._path()).toString()

    def exists(self) -> bool:
        return self._file_system().exists(self._path())

    def is_file(self) -> bool:
        return self._file_system().isFile(self._path())

    def children(self) -> list["Location"]:
        """List directory entries sorted by name, fetched in bulk to avoid a JVM call per entry."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system().listStatus(self._path())
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_DELIMITER
        )
        names = (
            path.rpartition("/")[2]
            for path in joined_paths.split(_PATH_DELIMITER)
            if path
        )
        return [self / name for name in sorted(names)]

    def numbers(self, prefix: str = "") -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
        names = (
            child.name for child in self.children() if child.name.startswith(prefix)
        )
        suffixes = (name.removeprefix(prefix) for name in names)
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def next_number(self, prefix: str = "") -> int:
        return max(self.numbers(prefix), default=0) + 1

    def read_text(self) -> str:
        stream = self._file_system().open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        file_system = self._file_system()
        temp_path = self._path().suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._path()):
            raise OSError(f"Could not create {self.uri}")

    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    def _file_system(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(Location):
    """A directory with a generated unique name. The only location type that supports deletion."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system().delete(self._path(), True)
