"""General-purpose column expressions for strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove literal substrings in order."""
    return replace_each(text, dict.fromkeys(substrings, ""))


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(remove_substrings(text, character))


def trim_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(_TRIM_CHARS))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_yn_flag(condition: Column) -> Column:
    """Return 'Y' where the condition is true, otherwise 'N'."""
    return when(condition, "Y").otherwise("N")


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is a number with an optional sign and decimal point, and no grouping, unit or exponent."""
    return text.rlike(_PLAIN_DECIMAL)


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal string into a double, or null for any other text."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def character_runs(text: Column, width: int) -> Column:
    """Return the distinct character n-grams of the whole text, each ``width`` code points long."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1))
