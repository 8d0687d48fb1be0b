"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tapledger.sources.files import FileSystem

_folders_in_scope: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapledger-"))
    return sc.getCheckpointDir()


def lasting_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/tapledger-{uuid.uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def scratch_folder(spark: SparkSession) -> str:
    """Like :func:`lasting_folder`, but the directory is deleted when the enclosing :func:`scratch_scope`, if any, exits."""
    path = lasting_folder(spark)
    _folders_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories this thread creates inside the block and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _folders_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scratch_dirs:
            FileSystem(spark, path).remove_temporary_folder(path)
