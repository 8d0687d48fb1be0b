"""Dataset file formats: Parquet for tables, delimited text for human-readable and client-facing output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class ParquetFormat:
    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("parquet")


@dataclass(frozen=True)
class Delimited:
    """UTF-8 text with Excel-style quoting. Preserves surrounding whitespace, quotes, backslashes and line breaks.

    Nulls are written as empty fields. Empty strings are written as ``""`` to distinguish them from nulls,
    unless ``quote_empty`` is false, in which case they are also written as empty fields and read back as null.
    """

    delimiter: str = ","
    header: bool = True
    quote_empty: bool = True

    def _dialect(self) -> dict[str, str | bool]:
        return {
            "sep": self.delimiter,
            "header": self.header,
            "encoding": "UTF-8",
            "escape": '"',
        }

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **self._dialect(),
            emptyValue='""' if self.quote_empty else "",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader that fails if the header does not match the declared schema."""
        # Spark reads "" as null unless nullValue is overridden; use a Unicode noncharacter, which real text never contains.
        return spark.read.format("csv").options(
            **self._dialect(),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue="\ufdd0",
        )


FileFormat = ParquetFormat | Delimited

PARQUET = ParquetFormat()
CSV = Delimited()
TSV = Delimited("\t", quote_empty=False)
