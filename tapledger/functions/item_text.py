"""Parsing and validation rules for the free-text fields of an invoice line.

Liquor wholesalers are expected to write an item as ``barcode;channel;type;name`` (the liquor-tax
notation). In practice they use colons, omit or repeat codes, and add noise to the name.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    least,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    substring_index,
    try_element_at,
    upper,
    when,
)

from tapledger.codes import ON_PREMISE_CHANNEL
from tapledger.functions.text import (
    is_plain_decimal,
    occurrences,
    replace_each,
    remove_substrings,
)

# Partial match for the notation: two separators around a short code, or a barcode followed by a semicolon.
_NOTATION = r"[:;][0-9]{0,2}[:;]|[0-9]{10};"

# Prefixes of the full notation, with and without a barcode.
_STRICT_PREFIXES = r"\s*[0-9]{10,}\s*;\s*[0-9]{0,2}\s*;\s*[0-9]{2}[^0-9]|;\s*[0-9]{2}\s*;(?:[0-9]{2})?[^0-9]"

# Patterns for four-field texts: a channel other than on-premise, a missing channel, and the word "household".
_OTHER_CHANNEL = r"\A(?:[^;]*+;[^;]*)?0[124];[0-9]{0,2};"
_NO_CHANNEL = r"\A[^;]*+;[^;03()]{0,2};[^;]{0,2};"
_HOUSEHOLD = "가정"

# Matches an explicit on-premise channel, given by code or by keyword.
_STATED_ON_PREMISE = (
    r";0?3;[0-9]{0,2};|;;[0-9]{0,2};.*유흥|;0?3;[0-9]{1,2}[가-힣a-zA-Z]"
)

# Barcodes and sequences of short codes, including their separators.
_CODE_FIELDS = r"[0-9]{10,}[:;,]|(?:(?:0?[1-9]|1[0-3])?[:;,])++"

# Noise in a product name: symbols, the RFID marker, channel keywords and their initials, surrounding whitespace.
_NOISE_PATTERN = r"[★☆▲!#$*/@_+~`^&=?\\-]|\(?RFID\)?|\(?(?:유흥|가정|일반|할인|면세)용?\)?|\([유가일할|]\)|\A\s+|\s+\z"

# Maps unit symbols and Chinese characters to their normalized spelling.
_CHAR_REPLACEMENTS = {
    "˚": "도",
    "㎖": "ML",
    "ℓ": "L",
    "入": "입",
    "本": "본",
    "大": "대",
    "中": "중",
    "小": "소",
    "紙": "지",
    "生": "생",
}
_WIDE_SPACE = "\u3000"

# No container holds 30 ml or less, so a unitless number up to 30 is interpreted as litres.
_MAX_BARE_LITRES = 30


def is_valid_line() -> Column:
    """Check that a raw line has an item text, size, price, nonzero amount and nonzero plain decimal quantity."""
    quantity = col("item_qt")
    not_null = [
        col(name).isNotNull()
        for name in ("item_nm", "item_sz", "item_qt", "item_up", "sup_amt")
    ]
    return (
        reduce(and_, not_null)
        & (col("sup_amt") != 0)
        & is_plain_decimal(quantity)
        & quantity.rlike("[1-9]")
    )


def has_notation(text: Column) -> Column:
    """Check whether the text at least partially matches the notation."""
    return text.rlike(_NOTATION)


def is_notation_line() -> Column:
    """Check whether a raw line is valid and uses the notation. Lines from some non-liquor traders also match."""
    return is_valid_line() & has_notation(col("item_nm"))


def _is_blank_or_barcode(field: Column) -> Column:
    # Trim digits first so that, for a clean barcode, the regex only runs on an empty string.
    non_digit_count = F.length(regexp_replace(btrim(field, lit(digits)), "[0-9]+", ""))
    length = F.length(field)
    # Require at least ten digits and 3 * digits > 10 * non-digits, rearranged as a bound on the non-digit count.
    return (length == 0) | (
        non_digit_count * 13 <= least((length - 10) * 13, length * 3 - 1)
    )


def is_loose_notation(text: Column) -> Column:
    """Check whether the text has a plausible field count and its first field is empty or a barcode."""
    return (
        when(
            occurrences(text, ";").between(1, 6),
            _is_blank_or_barcode(substring_index(text, ";", 1)),
        )
        .when(
            occurrences(text, ":").between(2, 3),
            _is_blank_or_barcode(substring_index(text, ":", 1)),
        )
        .otherwise(False)
    )


def is_strict_notation(text: Column) -> Column:
    """Check whether the text starts with an exact notation prefix, delimited by semicolons or by colons."""
    return remove_substrings(text, " ").rlike(
        rf"\A(?:{_STRICT_PREFIXES}|{_STRICT_PREFIXES.replace(';', ':')})"
    )


def _normalize_separators(text: Column) -> Column:
    return replace_each(text, {":": ";", " ": ""})


def channel_class(text: Column) -> Column:
    """Classify an item text by sales channel. Classes that start with Y are on-premise.

    ``Y1`` has the expected four fields, ``Y2`` has fewer and ``Y3`` has more. ``N`` has another channel
    or none, and ``N1`` has no channel code but its name is marked for household use.
    """
    normalized = _normalize_separators(text)
    separator_count = occurrences(text, ";") + occurrences(text, ":")
    is_household = substring_index(normalized, ";", -1).contains(
        _HOUSEHOLD
    ) & normalized.rlike(_NO_CHANNEL)
    four_field_class = (
        when(normalized.rlike(_OTHER_CHANNEL), "N")
        .when(is_household, "N1")
        .otherwise("Y1")
    )
    return (
        when(separator_count == 3, four_field_class)
        .when(
            normalized.contains(f";{ON_PREMISE_CHANNEL};"),
            when(separator_count < 3, "Y2").otherwise("Y3"),
        )
        .otherwise("N")
    )


def states_on_premise(text: Column) -> Column:
    """Check whether the text explicitly specifies the on-premise channel. Stricter than :func:`channel_class`."""
    return _normalize_separators(text).rlike(_STATED_ON_PREMISE)


def product_text(text: Column) -> Column:
    """Extract the product name from an item text, or null if there is none."""
    trimmed = rtrim(text, lit(";"))
    delimited = regexp_replace(
        remove_substrings(text, "-", " ", _WIDE_SPACE), _CODE_FIELDS, "//"
    )
    first_segment = substring_index(
        regexp_replace(delimited, r"\A(?:[0-9]*//)++", ""), "//", 1
    )
    return when(
        occurrences(trimmed, ";").between(2, 3), substring_index(trimmed, ";", -1)
    ).when(first_segment.rlike("[^0-9]"), first_segment)


def without_first_field(text: Column) -> Column:
    """Format an item text for reports: drop the barcode field and separate the rest with semicolons."""
    normalized = rtrim(replace_each(text, {":": ";", ",": ";"}), lit(";"))
    return regexp_extract(normalized, "(?s);(.*)", 1)


def barcode(text: Column) -> Column:
    """Extract the 13-digit barcodes, or null if none. An 'R' prefix stops spreadsheets parsing them as numbers."""
    barcodes = regexp_extract_all(
        remove_substrings(text, " ", "\t", "-"), lit("([0-9]{13})[:;,]"), 1
    )
    return nullif(concat(lit("R"), array_join(barcodes, " ")), lit("R"))


def liquor_type(text: Column) -> Column:
    """Extract the liquor type (01 to 13) from the last short code in the text, or null if it is not a valid type."""
    normalized = when(text.contains(";"), text).otherwise(
        replace_each(text, {":": ";"})
    )
    short_codes = regexp_replace(
        remove_substrings(normalized, " ", "\t"), "[0-9]{3,}[:;,]", ""
    )
    last_code = try_element_at(
        regexp_extract_all(short_codes, lit("([0-9]{1,2});"), 1), lit(-1)
    )
    return regexp_substr(lpad(last_code, 2, "0"), lit("0[1-9]|1[0-3]"))


def clean_name(product: Column) -> Column:
    """Normalize a product name for use as the tag dictionary key. Return null if it contains only noise."""
    parenthesized = replace_each(
        product, {**dict.fromkeys("[{<", "("), **dict.fromkeys("]}>", ")")}
    )
    normalized = replace_each(
        regexp_replace(parenthesized, _NOISE_PATTERN, ""), _CHAR_REPLACEMENTS
    )
    uppercased = upper(
        nullif(remove_substrings(normalized, _WIDE_SPACE, "RFID"), lit(""))
    )
    unquoted = regexp_replace(uppercased, r"""\A['"():.%]+|['"()]""", "")
    return regexp_replace(remove_substrings(unquoted, "RFID"), r"\s+", "")


def size_in_ml(size: Column) -> Column:
    """Parse a size string into millilitres, ignoring pack counts: '500ml*20' is 500 and '1,6ℓ' is 1600."""
    text = replace_each(upper(size), {" ": "", "리": "L", "ℓ": "L", ",": "."})
    unit_size = regexp_replace(regexp_replace(text, r"\*[0-9]+", ""), "-[0-9]+", "")
    number = regexp_substr(unit_size, lit(r"[0-9]*\.?[0-9]+")).cast("double")
    return number * when(
        text.rlike("[0-9]L") | (number <= _MAX_BARE_LITRES), 1000
    ).otherwise(1)


def signed_quantity(quantity: Column, amount: Column) -> Column:
    """Parse a quantity string, negating it for returns (lines with a negative amount)."""
    number = regexp_replace(quantity, "[^0-9.]+", "").try_cast("double")
    return when(amount < 0, 0.0 - number).otherwise(number)
