"""File system operations for the stored tables, on any Hadoop-compatible storage."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the Hadoop file system containing ``location``. It never deletes data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if there is no such directory."""
        if not self._system.isDirectory(self._path(directory)):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def size_bytes(self, path: str) -> int:
        """Return the total size of all files at or under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def beginning(self, path: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a file, decompressing it if its extension indicates a codec."""
        stream = self._system.open(self._path(path))
        try:
            if codec := self._codecs.getCodec(self._path(path)):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    @cached_property
    def _codecs(self) -> Any:
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
