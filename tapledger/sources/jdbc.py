"""Read master tables from, and load results into, a relational database over JDBC."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.sources.tables import normalize_master_table


def _validate_sql_token(word: str) -> str:
    """Reject identifiers and periods with characters that need quoting, since they are interpolated into SQL."""
    if not re.fullmatch(r"[A-Za-z0-9_.]+", word):
        raise ValueError(f"not a plain name: {word!r}")
    return word


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, with credentials in ``properties``. Also serves as a client store."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Database:
        """Load connection settings from a JSON file, keeping credentials off the command line."""
        return cls(spark, **json.loads(Path(path).read_text(encoding="utf-8")))

    def _options(self, table: str) -> dict[str, str | int]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": _validate_sql_token(table),
            "numPartitions": self.connections,
        }

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table. Pass a numeric ``partition_column`` to read a large table over parallel connections."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), fetchsize=self.batch_size
        )
        if partition_column is None:
            return reader.load()
        bounds_query = f"(SELECT MIN({_validate_sql_token(partition_column)}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
        low, high = self.spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        return reader.options(
            partitionColumn=partition_column, lowerBound=low or 0, upperBound=high or 0
        ).load()

    def read_master(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read and normalize a manually maintained master table so it can replace an input table."""
        return normalize_master_table(self.read(table, partition_column))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows in batches, creating the table if needed. Task retries may insert duplicates."""
        df.write.format("jdbc").options(
            **self._options(table), batchsize=self.batch_size
        ).mode("append").save()

    def execute(self, statements: Sequence[str]) -> None:
        """Execute SQL statements in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def table(self, name: str, period_column: str) -> DatabaseTable:
        return DatabaseTable(
            self, _validate_sql_token(name), _validate_sql_token(period_column)
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A client table in a database. The table must already exist, and loaded rows must be distinct."""

    database: Database
    name: str
    period_column: str

    def has(self, period: str) -> bool:
        return not self.read(period).isEmpty()

    def load(self, df: DataFrame, period: str) -> None:
        """Write to a staging table, then replace the period in one transaction, dropping duplicates from task retries."""
        # Read the table first to fail fast on missing columns and make Spark load the JDBC classes.
        columns = ", ".join(
            map(_validate_sql_token, self.read().select(*df.columns).columns)
        )
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        replace_statements = [
            f"DELETE FROM {self.name} WHERE {self.period_column} = '{_validate_sql_token(period)}'",
            f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
        ]
        self.database.execute(
            [
                f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {self.name} WHERE 1 = 0"
            ]
        )
        try:
            self.database.append(df, staging_table)
            self.database.execute(replace_statements)
        finally:
            self.database.execute([f"DROP TABLE {staging_table}"])

    def read(self, period: str | None = None) -> DataFrame:
        df = self.database.read(self.name)
        return df if period is None else df.filter(col(self.period_column) == period)
