"""Generic data quality checks and DataFrame comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tapledger.errors import ValidationError
from tapledger.functions.numbers import format_count_percent
from tapledger.functions.text import quoted
from tapledger.operators.scaling import union_by_name


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt")).filter(col("cnt") > 1)


def require_no_violations(df: DataFrame, violations: DataFrame, message: str) -> None:
    """Raise ``ValidationError`` for ``df`` if ``violations`` is not empty."""
    if not violations.isEmpty():
        raise ValidationError(message, df)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValidationError`` if ``df`` has duplicate keys."""
    require_no_violations(
        df,
        find_duplicate_keys(df, keys),
        f"a value of {', '.join(keys)} occurs more than once",
    )


def union_old_and_new(
    old_df: DataFrame, new_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the given columns of both DataFrames, flagging each row's source with ``is_new``."""
    return union_by_name(
        old_df.select(*columns, lit(False).alias("is_new")),
        new_df.select(*columns, lit(True).alias("is_new")),
    )


def require_one_row_per_key(
    df: DataFrame, expected_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ValidationError`` unless ``df`` has exactly one row per key of ``expected_df`` and no extra keys."""
    is_invalid = (count_if("is_new") != 1) | bool_and("is_new")
    violations = (
        union_old_and_new(expected_df, df, *keys)
        .groupBy(*keys)
        .agg(is_invalid.alias("is_wrong"))
        .filter("is_wrong")
    )
    require_no_violations(
        df, violations, f"a value of {', '.join(keys)} was lost, added or doubled"
    )


def require_same_count(df: DataFrame, expected_df: DataFrame) -> None:
    """Raise ``ValidationError`` if the row counts differ."""
    actual_count = df.count()
    expected_count = expected_df.count()
    if actual_count != expected_count:
        raise ValidationError(
            f"{actual_count} rows where {expected_count} were expected", df
        )


class TableFingerprint(NamedTuple):
    """A row count and checksum for comparing tables regardless of row order."""

    rows: int
    checksum: int


def compute_fingerprint(df: DataFrame) -> TableFingerprint:
    """Compute the row count and checksum in a single pass."""
    row_hash = xxhash64(
        *(expr for name in df.columns for expr in (isnull(quoted(name)), quoted(name)))
    )
    count, checksum = df.select(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return TableFingerprint(count, int(checksum or 0))


def build_count_report(
    df: DataFrame, conditions: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """For each ``kind``, count the rows matching its first condition, also as a percentage of those matching its second."""
    report_rows = [
        struct(
            lit(kind).alias("kind"),
            count_if(numerator).alias("cnt"),
            format_count_percent(count_if(numerator), count_if(denominator)).alias(
                "pct"
            ),
        )
        for kind, (numerator, denominator) in conditions.items()
    ]
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def common_columns(old_df: DataFrame, new_df: DataFrame) -> list[str]:
    """Return the sorted names of the columns present in both DataFrames."""
    return sorted(set(old_df.columns) & set(new_df.columns))


def flag_row_presence(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames on their common columns, with ``in_old`` and ``in_new`` flags."""
    return (
        union_old_and_new(
            old_df,
            new_df,
            struct(*map(quoted, common_columns(old_df, new_df))).alias("row"),
        )
        .groupBy("row")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .select("row.*", "in_old", "in_new")
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ on the common columns.

    Each key is labelled 'only_old', 'only_new' or 'changed' (with the changed columns).
    Comparison is null-safe, including for keys. Multiple rows per key are compared as a set.
    """

    def has_multiple_values(name: str) -> Column:
        value = quoted(name)
        return (F.min(value) != F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    outcome = when(~bool_or("in_new"), "only_old").when(~bool_or("in_old"), "only_new")
    changed_columns = concat_ws(
        ",",
        *(
            when(has_multiple_values(name), name)
            for name in common_columns(old_df, new_df)
            if name not in keys
        ),
    )
    return (
        flag_row_presence(old_df, new_df)
        .groupBy(*map(quoted, keys))
        .agg(
            outcome.when(~bool_and(col("in_old") & col("in_new")), "changed").alias(
                "outcome"
            ),
            when(outcome.isNull(), changed_columns).otherwise("").alias("changed_cols"),
        )
        .filter(col("outcome").isNotNull())
    )


def summarize_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a single row with both row counts and the columns present on only one side."""
    return union_old_and_new(old_df, new_df).agg(
        count_if(~col("is_new")).alias("old_cnt"),
        count_if("is_new").alias("new_cnt"),
        lit(",".join(sorted(set(old_df.columns) - set(new_df.columns)))).alias(
            "only_old_cols"
        ),
        lit(",".join(sorted(set(new_df.columns) - set(old_df.columns)))).alias(
            "only_new_cols"
        ),
    )


def hash_row(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 row hash, so that rows from different datasets can be stored and compared together."""
    return unhex(sha2(to_json(struct(*map(quoted, sorted(df.columns)))), 256))


def count_changes_by_group(
    old_df: DataFrame, new_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """For each group, count the distinct rows in ``new_df`` and those present on only one side."""
    return (
        flag_row_presence(old_df, new_df)
        .groupBy(*group_columns)
        .agg(
            count_if("in_new").alias("row_cnt"),
            count_if(~col("in_new")).alias("only_old_cnt"),
            count_if(~col("in_old")).alias("only_new_cnt"),
        )
    )
