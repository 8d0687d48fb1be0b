"""Input tables: feeds, master tables, manually maintained lists and the initial state for the first run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tapledger.errors import MissingInput
from tapledger.functions.months import EARLIEST_MONTH, LATEST_MONTH
from tapledger.sources.files import FileSystem
from tapledger.sources.schemas import SCHEMAS

# Audit columns of manually maintained master tables.
AUDIT_COLUMNS = ("desc_txt", "reg_dt", "updt_dt")


def normalize_master_table(master_df: DataFrame) -> DataFrame:
    """Trim and lowercase a master table's column names and drop its audit columns."""
    return master_df.toDF(*(name.strip().lower() for name in master_df.columns)).drop(
        *AUDIT_COLUMNS
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a lookup table or status report, from literals embedded in the query plan."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(ArrayType(StructType.fromDDL(schema))))
    )


def get_distinct_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct months. Their low cardinality makes them safe to collect."""
    return sorted(row.wr_dt for row in df.select("wr_dt").distinct().collect())


class Tables:
    """Catalog of the tables in :data:`SCHEMAS`, each stored as ``<input_dir>/<name>.parquet``.

    Read a table with ``tables["menus"]``. Keyword arguments override stored tables with other
    DataFrames, such as master tables read from a database.
    """

    def __init__(self, spark: SparkSession, input_dir: str, **replacements: DataFrame):
        unknown_tables = replacements.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._frames = replacements
        self._months: dict[tuple[str, str, str, str], list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in self._frames or FileSystem(self.spark, self.folder).exists(
            self.path(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def feed_lines(self, name: str, feed: str) -> DataFrame:
        """Filter a line table to one feed. A table without a ``feed`` column is assumed to contain only that feed."""
        lines_df = self[name]
        return (
            lines_df.filter(col("feed") == feed)
            if "feed" in lines_df.columns
            else lines_df
        )

    def months(
        self,
        name: str,
        feed: str,
        start_month: str = EARLIEST_MONTH,
        end_month: str = LATEST_MONTH,
    ) -> list[str]:
        """Return the months in the inclusive range for which a line table has rows of a feed. Only that range is read."""
        if start_month > end_month or name not in self:
            return []
        for (*table_key, cached_start, cached_end), months in list(
            self._months.items()
        ):
            if (
                table_key == [name, feed]
                and cached_start <= start_month
                and end_month <= cached_end
            ):
                return [month for month in months if start_month <= month <= end_month]
        months = get_distinct_months(
            self.feed_lines(name, feed).filter(
                col("wr_dt").between(start_month, end_month)
            )
        )
        self._months[name, feed, start_month, end_month] = months
        return months

    def _read(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingInput(f"there is no table {self.path(name)}")
        if name == "item_master":
            # Analysts add attribute columns to use in their filters, so infer this table's schema.
            return normalize_master_table(self.spark.read.parquet(self.path(name)))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
