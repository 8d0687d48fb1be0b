"""Versioned datasets that are published by partition, usually one month of one feed at a time.

    <dataset>/feed=dti/month=202209/version=000001-3fa9c2d1/part-*.parquet
                                                           /_FINISHED

Every write goes to a new version directory, and publishing adds a commit marker to it. Readers use
the latest committed version. A failed job therefore never exposes partial output, and overwriting
a partition never modifies files that are being read.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapledger.errors import AlreadyFinished, MissingInput
from tapledger.functions.text import quoted
from tapledger.sources.files import FileSystem, build_glob_alternation, run_in_parallel
from tapledger.sources.formats import PARQUET, FileFormat

Partition = tuple[str, ...]

_COMMIT_MARKER = "_FINISHED"
_UNCOMMITTED_MARKER = "_LAYOUT"


def _parse_partition_values(dir_names: Iterable[str]) -> Partition:
    return tuple(unquote(dir_name.partition("=")[2]) for dir_name in dir_names)


def _parse_version_number(version_dir: str) -> int:
    return int(version_dir.rpartition("=")[2].partition("-")[0])


def list_published_versions(fs: FileSystem, pattern: str) -> list[str]:
    """List the committed version directories matching a glob pattern, oldest first within each partition."""
    return [
        marker.rpartition("/")[0] for marker in fs.glob(f"{pattern}/{_COMMIT_MARKER}")
    ]


@dataclass(frozen=True)
class _VersionMetadata:
    """A version's schema and partitioning, stored in the commit marker so that empty partitions are readable."""

    schema: StructType
    partition_by: Sequence[str]

    def to_json(self, stamp: str | None) -> str:
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "partition_by": list(self.partition_by),
                "stamp": stamp,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> _VersionMetadata:
        payload = json.loads(text)
        return cls(StructType.fromJson(payload["schema"]), payload["partition_by"])


class Dataset:
    """A versioned dataset partitioned by ``keys``. Without keys it has a single partition, ``()``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.file_format = file_format
        self._files = FileSystem(spark, path)

    def finished(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, str]:
        """Map each published partition to its latest version directory, optionally limited to ``partitions``."""
        if partitions is None or not self.keys:
            pattern = "/".join([*(f"{key}=*" for key in self.keys), "version=*"])
        else:
            pattern = build_glob_alternation(
                f"{self._slice_folder(partition)}/version=*" for partition in partitions
            )
        version_dirs = list_published_versions(self._files, f"{self.path}/{pattern}")
        return {
            _parse_partition_values(path.split("/")[-1 - len(self.keys) : -1]): path
            for path in version_dirs
        }

    def has(self, partition: Partition) -> bool:
        return bool(self.finished([partition]))

    def stamps(self, partitions: Iterable[Partition]) -> dict[Partition, str | None]:
        """Return the lineage stamp of each given partition, skipping unpublished ones."""
        markers = {
            partition: self._files.read_text(f"{path}/{_COMMIT_MARKER}")
            for partition, path in self.finished(partitions).items()
        }
        return {
            partition: json.loads(marker).get("stamp")
            for partition, marker in markers.items()
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening any others."""
        requested = sorted(self.finished() if partitions is None else partitions)
        published = self.finished(requested)
        missing = [partition for partition in requested if partition not in published]
        if missing or not requested:
            raise MissingInput(
                f"{self.path} has nothing published"
                + (f" for {missing}" if missing else "")
            )
        paths = [published[partition] for partition in requested]
        return self._load(
            paths,
            self.path,
            _VersionMetadata.from_json(
                self._files.read_text(f"{paths[-1]}/{_COMMIT_MARKER}")
            ),
        )

    def read_as_written(self, partition: Partition) -> DataFrame:
        """Read one partition without its stored schema. Delimited files yield string columns named by their header."""
        published = self.finished([partition])
        if partition not in published:
            raise MissingInput(f"{self.path} has nothing published for {partition}")
        return (
            self.file_format.reader(self.spark)
            .option("recursiveFileLookup", True)
            .load(published[partition])
        )

    def draft(
        self,
        rows: DataFrame,
        partition_values: Sequence[str | Column] = (),
        *,
        expected: Iterable[Partition] = (),
        partition_by: Sequence[str] = (),
        order_by: Sequence[Column | str] = (),
        columns: Sequence[Column | str] = (),
        expected_parts: Sequence[str] = (),
        stamps: Mapping[Partition, str] | None = None,
    ) -> StagedWrite:
        """Stage rows for publishing, writing all target partitions in a single pass.

        ``partition_values`` has one entry per key: a static value, or a column for dynamic partitioning.
        A static partition is written in place; dynamic ones go to a staging directory and move on publish.
        ``expected`` partitions are published even if empty. With ``order_by``, a partition's rows are sorted
        across its files in file name order. ``columns`` selects the output after partitioning and sorting.
        ``expected_parts`` lists values of the single ``partition_by`` column that get a file even if empty.
        ``stamps`` are stored with the partitions to record the inputs each was built from.
        """
        dynamic_cols = {
            f"slice_{key}": value
            for key, value in zip(self.keys, partition_values, strict=True)
            if isinstance(value, Column)
        }
        output_df = rows.withColumns(dynamic_cols)
        if order_by:
            output_df = output_df.orderBy(*dynamic_cols, *partition_by, *order_by)
        if columns:
            output_df = output_df.select(*columns, *dynamic_cols)
        metadata = _VersionMetadata(output_df.drop(*dynamic_cols).schema, partition_by)
        writer = self.file_format.writer(output_df).partitionBy(
            *dynamic_cols, *partition_by
        )
        if dynamic_cols:
            output_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
            writer.save(output_dir)
            staged_dirs = {
                partition: f"{output_dir}/empty-{index}"
                for index, partition in enumerate(expected)
            }
            for staged_dir in self._files.glob(
                "/".join([output_dir, *(f"{name}=*" for name in dynamic_cols)])
            ):
                dynamic_values = iter(
                    _parse_partition_values(
                        staged_dir.rsplit("/", len(dynamic_cols))[1:]
                    )
                )
                staged_dirs[
                    tuple(
                        next(dynamic_values) if isinstance(value, Column) else value
                        for value in partition_values
                    )
                ] = staged_dir
        else:
            output_dir = self._new_version(
                tuple(partition_values), self.finished([tuple(partition_values)])
            )
            writer.save(output_dir)
            staged_dirs = {tuple(partition_values): output_dir}

        def write_empty_if_missing(path: str) -> None:
            if not self._files.exists(path):
                self.file_format.writer(
                    output_df.drop(*dynamic_cols, *partition_by).limit(0)
                ).save(path)

        subpartition_dirs = [
            f"{path}/{partition_by[0]}={value}"
            for path in staged_dirs.values()
            for value in expected_parts
        ]
        run_in_parallel(write_empty_if_missing, subpartition_dirs)
        return StagedWrite(self, output_dir, metadata, staged_dirs, stamps or {})

    def publish(self, staged: StagedWrite, replace: bool = False) -> None:
        """Commit a staged write. Fail if any of its partitions is already published, unless ``replace`` is set."""
        published = self.finished(staged.slices)
        conflicts = sorted(published.keys() & staged.slices.keys())
        if conflicts and not replace:
            raise AlreadyFinished(f"{self.path} already holds {conflicts}")

        def commit_partition(partition: Partition) -> None:
            version_dir = staged_dir = staged.slices[partition]
            self._files.write_text(
                f"{staged_dir}/{_UNCOMMITTED_MARKER}",
                staged.layout.to_json(staged.stamps.get(partition)),
            )
            if staged_dir != staged.folder:
                version_dir = self._new_version(partition, published)
                self._files.make_folder(version_dir.rpartition("/")[0])
                self._files.rename(staged_dir, version_dir)
            # Rename the marker last, once it and all data files are complete and in place.
            self._files.rename(
                f"{version_dir}/{_UNCOMMITTED_MARKER}",
                f"{version_dir}/{_COMMIT_MARKER}",
            )

        run_in_parallel(commit_partition, staged.slices)

    def write(
        self, rows: DataFrame, partition: Partition = (), replace: bool = False
    ) -> None:
        """Stage and publish a single partition."""
        if not replace and self.has(partition):
            raise AlreadyFinished(f"{self.path} already holds {partition}")
        self.publish(self.draft(rows, partition), replace)

    def _slice_folder(self, partition: Partition) -> str:
        return "/".join(
            f"{key}={quote(value, safe='')}" for key, value in zip(self.keys, partition)
        )

    def _new_version(
        self, partition: Partition, published: dict[Partition, str]
    ) -> str:
        version = (
            _parse_version_number(published[partition]) + 1
            if partition in published
            else 1
        )
        return posixpath.join(
            self.path,
            self._slice_folder(partition),
            f"version={version:06d}-{uuid.uuid4().hex[:8]}",
        )

    def _load(
        self, paths: list[str], base_path: str, metadata: _VersionMetadata
    ) -> DataFrame:
        reader = self.file_format.reader(self.spark).schema(metadata.schema)
        if not metadata.partition_by:
            return reader.option("recursiveFileLookup", True).load(paths)
        return (
            reader.option("basePath", base_path)
            .load(paths)
            .select(*map(quoted, metadata.schema.names))
        )


@dataclass(frozen=True)
class StagedWrite:
    """Output that is written but not yet visible to readers, so it can be validated before publishing."""

    dataset: Dataset
    folder: str
    layout: _VersionMetadata
    slices: dict[Partition, str]
    stamps: Mapping[Partition, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the staged rows. Publishing may move the files, so read from the dataset afterwards."""
        return self.dataset._load([self.folder], self.folder, self.layout)
