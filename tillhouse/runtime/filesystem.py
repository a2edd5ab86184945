"""Directory listing and small marker files on any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Snappy, the Parquet default, barely compresses the IDs and hashes that make up most shop data.
HIGH_COMPRESSION_CODEC = "zstd"

_claimed: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path, with its file system's scheme and authority."""
        return self._system.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._entry(name))

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the directory."""
        return sorted(self._name_of(status, pattern) for status in self._glob(pattern))

    def find_last(self, pattern: str) -> str | None:
        """Return the last path :meth:`find` would list, without fetching the other names."""
        statuses = self._glob(pattern)
        return self._name_of(statuses[-1], pattern) if len(statuses) else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file via a rename so it is never seen half-written. Fail if it exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def make(self, name: str = ".") -> None:
        """Create the directory, or the named subdirectory, with any missing parents."""
        self._system.mkdirs(self._entry(name))

    def claim(self, prefix: str) -> str:
        """Reserve a unique name for an entry this application will write and may later delete."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _claimed.add(f"{self.qualified_path}/{name}")
        return name

    def remove_if_claimed(self, name: str) -> bool:
        """Delete a path only if it is, or is inside, an entry claimed by this application."""
        is_claimed = f"{self.qualified_path}/{name.split('/')[0]}" in _claimed
        return is_claimed and self._system.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        glob_path = self._path_class(f"{escape_glob(self.path)}/{pattern}")
        return self._system.globStatus(glob_path) or []

    @staticmethod
    def _name_of(status: JavaObject, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit if not discarded sooner."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
