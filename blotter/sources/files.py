"""Small-file I/O on any file system that Spark supports. This module never deletes files."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._storage.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether this directory contains an entry called ``name``."""
        return self._storage.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file in this directory as UTF-8 text."""
        with closing(self._storage.open(self._child(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        return not self.has(name) and self._storage.rename(temp_path, self._child(name))
