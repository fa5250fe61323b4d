"""Lightweight helpers for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, as required by non-Spark libraries."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def count(self) -> int:
        """Return the number of direct children, or 0 if the directory does not exist."""
        fs, path = self._hadoop()
        return len(fs.listStatus(path)) if fs.exists(path) else 0

    def rename(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        fs, path = self._hadoop()
        _, destination = target._hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON payload to a new file, ``<name>.json``."""
        fs, path = (self / f"{name}.json")._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        fs, path = (self / f"{name}.json")._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
