"""I/O for small control files (ledgers, manifests, reports) on any Hadoop-compatible file system."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted, non-hidden names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and deserialize a file written by ``write_json``."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a value as one line of JSON, overwriting any existing file."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(json.dumps(value, default=str).encode() + b"\n")
        finally:
            stream.close()

    def commit_json(self, name: str, value: Any) -> None:
        """Atomically write a value to a new JSON file; raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f".draft-{uuid4().hex}")
        self.write_json(temp_name, value)
        if self.has(name) or not self._fs.rename(self._at(temp_name), self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was committed by another writer")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(path))
