"""Tests for client database loads. DuckDB replaces the JDBC connection and executes the real SQL."""

import duckdb
import pytest

from tapledger.sources.jdbc import Database
from tests.support import create_df, collect_sorted_tuples

ROW_SCHEMA = "period string, value int"


@pytest.fixture
def connection():
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE shares (period VARCHAR, value INTEGER CHECK (value > 0))"
        )
        yield conn


@pytest.fixture
def table(spark, connection):
    class FakeDatabase(Database):
        def read(self, table, split_by=None):
            return spark.createDataFrame(connection.table(table).to_arrow_table())

        def append(self, df, table):
            # Insert each row twice to simulate every task being retried after writing.
            connection.from_arrow(df.union(df).toArrow()).insert_into(table)

        def execute(self, statements):
            connection.execute("BEGIN")
            try:
                for statement in statements:
                    connection.execute(statement)
            except duckdb.Error:
                connection.execute("ROLLBACK")
                raise
            connection.execute("COMMIT")

    return FakeDatabase(spark, "jdbc:none").table("shares", "period")


def test_load_overwrites_period_without_duplicates(spark, table):
    for period, value in [("F22", 1), ("F23", 2), ("F23", 3)]:
        table.load(create_df(spark, ROW_SCHEMA, [(period, value)]), period)
    assert collect_sorted_tuples(table.read()) == [("F22", 1), ("F23", 3)]
    assert (table.has("F22"), table.has("F24")) == (True, False)


def test_failed_load_rolls_back_and_drops_staging_table(spark, table, connection):
    table.load(create_df(spark, ROW_SCHEMA, [("F23", 1)]), "F23")
    with pytest.raises(duckdb.ConstraintException):
        table.load(create_df(spark, ROW_SCHEMA, [("F23", -1)]), "F23")
    assert collect_sorted_tuples(table.read()) == [("F23", 1)]
    assert connection.sql("SELECT table_name FROM duckdb_tables()").fetchall() == [
        ("shares",)
    ]


def test_load_rejects_sql_injection_in_period(spark, table):
    with pytest.raises(ValueError, match="plain name"):
        table.load(create_df(spark, ROW_SCHEMA, []), "x' OR '1'='1")


def test_credentials_are_loaded_from_file_and_omitted_from_repr(spark, tmp_path):
    # The URL and password are dummy values.
    (tmp_path / "client.json").write_text(
        '{"url": "jdbc:none://host", "properties": {"password": "made-up"}}'
    )
    database = Database.from_file(spark, str(tmp_path / "client.json"))
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database) and "host" not in repr(database)
