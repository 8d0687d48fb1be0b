"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
    zip_with,
)

from tapledger.operators.scaling import prepare_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CombineFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(F.array(value), lambda x: body(x))[0]


def constant_array(values: list, element_type: str) -> Column:
    """Build an array literal, passed as a single JSON string because it may be large."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def text_or_empty(name: str = "text") -> Column:
    """Read a column as a string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def find_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _combine_with_offset(values: Column, offset: int, combine: CombineFn) -> Column:
    def combine_pairs(array: Column) -> Column:
        shifted = F.slice(array, offset + 1, size(array))
        return transform(shifted, lambda value, index: combine(array[index], value))

    return let(values, combine_pairs)


def sliding_reduce(values: Column, width: int, combine: CombineFn) -> Column:
    """Reduce each sliding window of ``width`` consecutive values, in O(log width) passes.

    Each pass combines pairs of smaller windows, which may overlap in the last pass. ``combine`` must
    tolerate that overlap, as hashing and min do.
    """
    window_size = 1
    while window_size < width:
        offset = min(window_size, width - window_size)
        values = _combine_with_offset(values, offset, combine)
        window_size += offset
    return values


def ngram_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` consecutive words."""
    return sliding_reduce(
        transform(words, lambda word: xxhash64(word)), width, xxhash64
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (``start``, exclusive ``stop``) and return them in sorted order."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(stops, index - 1), lit(True)),
        )
        merged_stops = F.filter(
            stops,
            lambda stop, index: coalesce(get(starts, index + 1) > stop, lit(True)),
        )
        return zip_with(merged_starts, merged_stops, span)

    endpoints = let(
        spans,
        lambda arr: make_struct(
            starts=sort_array(arr["start"]), stops=sort_array(arr["stop"])
        ),
    )
    return let(endpoints, merge)


def span(start: Column, stop: Column) -> Column:
    return make_struct(start=start, stop=stop)


def total(values: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements of an array, as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(spans, lambda s: s["stop"] - s["start"])


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def row_key() -> Column:
    """Build a 128-bit document key by hashing ``doc_id`` and ``text``, since ids may be null or duplicated."""
    hash_input = concat(text_or_empty("doc_id"), lit("\0"), text_or_empty())
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct into columns, replacing any with the same names. It is evaluated once per row."""
    name = unique_column_name(df, "fields")
    temp_df = df.select("*", explode_outer(F.array(struct_col)).alias(name))
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` where its first column equals ``key``, adding its other columns as a struct called ``name``.

    The join key is computed before the join, so text that is only needed for the key is not shuffled.
    """
    left_key = unique_column_name(df, "own_key")
    right_key = unique_column_name(df, "fact_key")
    right_df = prepare_lookup(lookup_df).select(
        col(lookup_df.columns[0]).alias(right_key),
        struct(*lookup_df.columns[1:]).alias(name),
    )
    return (
        df.withColumn(left_key, key)
        .join(right_df, col(left_key) == col(right_key), how)
        .drop(left_key, right_key)
    )
