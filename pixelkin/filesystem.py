"""I/O for small control files (commit records, reports, code archives) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, for the few Spark APIs that take a URI rather than a path."""
        return self._path.toUri().toString()

    @property
    def path(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or the recursive size of the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read(self, limit: int | None = None) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically write a new file. An existing file is never overwritten."""
        temp_file = HadoopPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        try:
            if self._fs.getScheme() == "file":
                # Rename overwrites on a local or mounted file system, so two concurrent writers could both
                # succeed. Creating a hard link fails if the target exists.
                os.link(temp_file.path, self.path)
            else:
                temp_file.move_to(self)
        finally:
            self._fs.delete(temp_file._path, False)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target} was written by someone else")

    def create_folder(self, temporary: bool = False) -> None:
        """Create a new directory. If ``temporary``, it is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._fs.mkdirs(self._path)
        if temporary:
            self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a new directory and delete it recursively when the context exits."""
        self.create_folder()
        try:
            yield str(self)
        finally:
            self._fs.delete(self._path, True)


def write_report(spark: SparkSession, folder: str, name: str, metrics: dict) -> None:
    """Write a run's metrics to ``<folder>/<name>-<time>.json``, keeping reports from previous runs."""
    HadoopPath(spark, f"{folder}/{name}-{time.time_ns()}.json").create(
        json.dumps(metrics).encode()
    )
