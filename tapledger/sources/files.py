"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import TypeVar

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_T = TypeVar("_T")


def run_in_parallel(operation: Callable[[_T], None], items: Iterable[_T]) -> None:
    """Apply a file operation to each item in a thread pool, since the work is I/O-bound."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(operation, items))


def build_glob_alternation(paths: Iterable[str]) -> str:
    """Build a glob alternation that matches ``paths`` without directory listings. Each needs at least two segments."""
    return "{" + ",".join(paths) + "}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a temporary directory early. Paths not created by :meth:`make_temporary_folder` are ignored."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small new file, creating parent directories as needed."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")
