"""Directory and marker file operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import uuid
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PathName = str | PathLike


class Location:
    """A path accessed through the session's Hadoop FileSystem API. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: PathName):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def filesystem(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, normalized so that equivalent paths compare equal."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def hidden_sibling(self, label: str) -> Location:
        """Return a unique, dot-prefixed sibling path that Spark readers and shell globs ignore."""
        parent = self.filesystem.makeQualified(self.hadoop_path).getParent().toString()
        return Location(self.spark, f"{parent}/.{self.name}.{label}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.hadoop_path)
        ]

    def count_children(self, pattern: str) -> int:
        """Count the directory entries matching a glob pattern, without fetching their names from the JVM."""
        if not self.exists():
            return 0
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self.filesystem.listStatus(self.hadoop_path, glob_filter))

    def numbered_children(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        suffixes = [
            name.removeprefix(prefix)
            for name in self.children()
            if name.startswith(prefix)
        ]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def rename_to(self, target: Location) -> None:
        self.filesystem.mkdirs(
            self.filesystem.makeQualified(target.hadoop_path).getParent()
        )
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_file = self.hidden_sibling("draft")
        stream = self.filesystem.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)
