"""Utilities for Python code on executors: library distribution, shared storage access and Arrow conversion."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

import tapledger
from tapledger.errors import AlreadyFinished
from tapledger.sources.files import FileSystem
from tapledger.sources.scratch import lasting_folder

_ROWS_PER_BATCH = 512

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so that tasks can import it even where it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(tapledger.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{lasting_folder(spark)}/tapledger-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its URI. Raise ``AlreadyFinished`` if it is not empty."""
    filesystem = FileSystem(spark, folder)
    if filesystem.glob(f"{folder}/*"):
        raise AlreadyFinished(f"{folder} is not empty")
    filesystem.make_folder(folder)
    return filesystem.qualified(folder)


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _storage(uri)
    return filesystem.open_input_file(path)


class AtomicFileWriter:
    """Writes to a hidden temporary file and renames it to its final name on publish.

    A failed task leaves no partial file under a final name, and task attempts do not interfere with each other.
    """

    def __init__(self, folder_uri: str):
        self._storage, self._folder = _storage(folder_uri)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._storage.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self.size = 0

    def __enter__(self) -> AtomicFileWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._storage.delete_file(self._path)

    def write(self, content: bytes) -> None:
        self.size += self._stream.write(content)

    def publish(self, name: str) -> None:
        self._stream.close()
        self._storage.move(self._path, f"{self._folder}/{name}")


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to small Arrow batches, ignoring keys that are not in the schema."""
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
