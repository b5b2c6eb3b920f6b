"""Hadoop file system operations that Spark's readers and writers do not expose."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int


class FileSystem:
    """Wrapper for the file system containing ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and libraries."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_same(self, path: str, other: str) -> bool:
        """Return whether the qualified paths are equal. ``other`` may be on any file system."""
        paths = self._path(path), self._path(other)
        first, second = (
            p.getFileSystem(self._settings).makeQualified(p) for p in paths
        )
        return first.equals(second)

    def entries(self, folder: str) -> list[FileEntry]:
        """List a directory, including the empty and hidden files that Spark's readers skip."""
        statuses = self._files.listStatus(self._path(folder))
        return [
            FileEntry(s.getPath().getName(), s.isDirectory(), s.getLen())
            for s in statuses
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        parent, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent}/.{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)


class ManagedFolder(FileSystem):
    """A new, uniquely named directory under ``parent``. This library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        self._files.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        """Remove the directory when the Spark application ends."""
        self._files.mkdirs(self._path(self.path))
        self._files.deleteOnExit(self._path(self.path))
