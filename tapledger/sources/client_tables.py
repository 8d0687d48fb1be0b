"""Client-side target tables, loaded one period at a time."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tapledger.sources.datasets import Dataset


class ClientTable(Protocol):
    """A table logically partitioned by a period column. Each period is loaded atomically."""

    def has(self, period: str) -> bool:
        """Return whether the period has been loaded."""

    def load(self, df: DataFrame, period: str) -> None:
        """Overwrite the given period with ``df``, leaving other periods unchanged."""

    def read(self, period: str | None = None) -> DataFrame:
        """Read one period, or the whole table if ``period`` is None."""


class ClientStore(Protocol):
    """Storage backend for a client's tables."""

    def table(self, name: str, period_column: str) -> ClientTable:
        """Return the table with the given name."""


class ParquetClientTable:
    """A :class:`ClientTable` backed by Parquet files."""

    def __init__(self, dataset: Dataset):
        self._dataset = dataset

    def has(self, period: str) -> bool:
        return self._dataset.has((period,))

    def load(self, df: DataFrame, period: str) -> None:
        self._dataset.write(df, (period,), replace=True)

    def read(self, period: str | None = None) -> DataFrame:
        return self._dataset.read(None if period is None else [(period,)])


class ParquetClientStore:
    """A :class:`ClientStore` backed by a directory of Parquet datasets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str, period_column: str) -> ParquetClientTable:
        return ParquetClientTable(
            Dataset(self._spark, f"{self._folder}/{name}", (period_column,))
        )
