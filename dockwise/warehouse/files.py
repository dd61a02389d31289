"""Minimal file operations for the warehouse, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Self]:
        """Yield a uniquely named temporary directory and delete only that directory on exit."""
        folder = cls(spark, f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            folder._system.delete(folder._to_path(folder.path), True)

    def _resolve(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a file, including its scheme."""
        return self._system.makeQualified(self._resolve(name)).toUri().toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path matching the glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. If it exists, leave it unchanged and return False."""
        target_path = self._resolve(name)
        temp_path = self._to_path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )
