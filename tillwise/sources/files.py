"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getFileCount()

    def children(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._fs.listStatus(self._hadoop_path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path):
            raise OSError(f"could not publish {self.path}")


class TemporaryFolder(Location):
    """A uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/tillwise-{label}-{uuid.uuid4().hex}"
        )
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
