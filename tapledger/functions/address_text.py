"""Column expressions for addresses and building numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    regexp_replace,
    split,
    substring,
)

from tapledger.functions.text import trim_text, remove_substrings

_PARCEL_LENGTH = 19


def parcel(building_number: Column | str) -> Column:
    """Extract the land parcel id, which is the prefix of the building number."""
    return substring(building_number, 1, _PARCEL_LENGTH)


def search_text(address: Column | str) -> Column:
    """Strip parenthesized remarks and the floor from an address, since they degrade search results."""
    return trim_text(
        regexp_replace(regexp_replace(address, r"\([^)]*\)", ""), "[0-9]층", "")
    )


def words(text: Column | str, separators: str = " ,") -> Column:
    """Split the text on any of the separator characters and drop empty tokens."""
    return array_remove(split(text, f"[{separators}]"), "")


def format_house_number(main_col: str, sub_col: str) -> Column:
    """Format a lot or road number from its two parts, e.g. '12-3'. A sub-number of 0 is omitted."""
    return remove_substrings(
        concat_ws("-", col(main_col).cast("string"), col(sub_col).cast("string")), "-0"
    )
