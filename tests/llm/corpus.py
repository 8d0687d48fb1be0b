"""Synthetic test documents. All text is generated from random syllables."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"n_words kept clean_text n_tokens shard slot score epoch replacements words row_key key node size".split(),
    *"tokens run content payload serial _fields _key _found _fact_key _exception _plan".split(),
    *("odd.name", "odd `name"),
)

_SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo ze bri dal fen".split()


def words(count: int, seed: object, syllables: list[str] = _SYLLABLES) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate ``count`` random words, grouped into sentences of ten."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


LONG_TEXT = generate_text(60_000, "long")

# Covers nulls in each column, empty and very long texts, a duplicate ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, generate_text(30, "no id")),
    (None, None),
    (9004, generate_text(25, "one")),
    (9004, generate_text(25, "other")),
    (9005, generate_text(40, "twice")),
    (9005, generate_text(40, "twice")),
    (9006, LONG_TEXT),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, padding missing fields with null."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(row, *overwritten_cols: str) -> None:
    """Assert that each column from :func:`with_conflicting_columns` appears once and exactly ``overwritten_cols`` changed."""
    assert len(row.__fields__) == len(set(row.__fields__))
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "extra"} == set(
        overwritten_cols
    )
