"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically; raise FileExistsError if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.uri())

    def rename(self, new_name: str) -> None:
        """Rename a fully written directory within its parent directory."""
        if not self._files.rename(
            self._path, self._new_path(self._path.getParent(), new_name)
        ):
            raise OSError(f"could not rename {self.uri()} to {new_name}")

    def remove(self) -> None:
        """Delete recursively. Intended only for scratch directories that the caller created."""
        self._files.delete(self._path, True)
