"""Shared test helpers."""

from __future__ import annotations

import csv
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Tables


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from a schema and rows as accepted by :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted_tuples(rows: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], types: str, inputs: list
) -> list:
    """Evaluate a column function on each input. Inputs are tuples when ``types`` lists multiple types."""
    data_types = types.split(", ")
    schema = ", ".join(
        f"input{index} {data_type}" for index, data_type in enumerate(data_types)
    )
    df = create_df(
        spark, schema, [value if len(data_types) > 1 else (value,) for value in inputs]
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def write_tables(spark: SparkSession, data_dir: Path, **rows: list) -> Tables:
    """Write all input tables to ``data_dir`` as Parquet. Tables omitted from ``rows`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return Tables(spark, data_dir)


def read_delimited_rows(data_dir: Path, delimiter: str = ",") -> list[list[str]]:
    """Return one header followed by the rows of all CSV part files under ``data_dir``, read in path order."""
    lines = []
    for path in sorted(data_dir.rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, delimiter=delimiter)
        lines = [header, *lines[1:], *rows]
    return lines


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_for_comparison(table: pa.Table, column_names: list[str]) -> pd.DataFrame:
    float_columns = [
        name for name in column_names if pa.types.is_floating(table[name].type)
    ]
    columns = {}
    for name in column_names:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        columns[name] = column if name in float_columns else column.cast(pa.string())
    sort_keys = [
        (name, "ascending")
        for name in sorted(column_names, key=float_columns.__contains__)
    ]
    return (
        pa.table(columns)
        .sort_by(sort_keys)
        .to_pandas(types_mapper={pa.string(): pd.ArrowDtype(pa.string())}.get)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    left, right = (
        _normalize_for_comparison(table, actual.column_names)
        for table in (actual, expected)
    )
    if not left.equals(right):
        for name in actual.column_names:
            if not left[name].equals(right[name]):
                pd.testing.assert_series_equal(
                    left[name], right[name], rtol=1e-11, atol=1e-11
                )


def list_published_versions(warehouse: str) -> set[str]:
    """Return the version directories that have a ``_FINISHED`` marker, relative to ``warehouse``."""
    return {
        str(marker.parent.relative_to(warehouse))
        for marker in Path(warehouse).rglob("_FINISHED")
    }


def fail_on_purpose(*_arguments, **_options):
    """Raise an error to simulate a failing job step."""
    raise RuntimeError("stopped for the test")
