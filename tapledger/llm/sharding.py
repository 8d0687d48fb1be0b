"""Range-partition documents into shards of similar byte size, using size-weighted key sampling to pick splitters."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tapledger.errors import BadArgument
from tapledger.llm.columns import (
    constant_array,
    let,
    make_struct,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tapledger.operators.scaling import materialize, get_shuffle_partitions
from tapledger.sources.scratch import scratch_scope

_SAMPLES_PER_RANGE = 16
_KEY_TYPE = "struct<major: string, minor: bigint>"

Key = tuple[str, int]


@dataclass(frozen=True)
class KeyRange:
    """Exact row count and byte size of the key range from ``low`` to ``high``, inclusive."""

    low: Key
    high: Key
    rows: int
    size: int


def text_size() -> Column:
    """Return the text size in bytes, plus one for the trailing separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def _bisect(value: Column, boundaries: list, element_type: str) -> Column:
    """Count the sorted boundaries that are less than or equal to ``value``, using binary search."""
    boundary_array = constant_array(boundaries, element_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundary_array, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(value, search)


def _range_index(key: Column, splitters: list[Key]) -> Column:
    return _bisect(
        key, [{"major": major, "minor": minor} for major, minor in splitters], _KEY_TYPE
    )


def _get_splitters(ranges: list[KeyRange]) -> list[Key]:
    return [key_range.low for key_range in ranges[1:]]


def _compute_range_stats(
    key_stats_df: DataFrame, splitters: list[Key]
) -> list[KeyRange]:
    by_range = key_stats_df.groupBy(_range_index(col("key"), splitters).alias("range"))
    totals = by_range.agg(
        F.min("key"), F.max("key"), F.sum("rows"), F.sum("size")
    ).collect()
    return [
        KeyRange(tuple(low), tuple(high), n_rows, size)
        for _, low, high, n_rows, size in sorted(totals)
    ]


def _sample_splitters(
    key_stats_df: DataFrame,
    ranges: list[KeyRange],
    oversized: list[bool],
    target_bytes: float,
) -> set[Key]:
    """Sample splitters that divide the oversized ranges into parts of about ``target_bytes``.

    Keys are sampled with probability proportional to size, so the expected sample size depends
    on the target number of ranges rather than the row count.
    """
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(len(ranges))), 11) / 2.0**53
    sample_df = (
        key_stats_df.filter(uniform_hash * bytes_per_sample < col("size"))
        .select(
            _range_index(col("key"), _get_splitters(ranges)).alias("range"),
            "key",
            "size",
        )
        .filter(get(constant_array(oversized, "boolean"), col("range")))
    )
    splitters = set()
    for _, range_samples in groupby(
        sorted(sample_df.collect()), key=lambda row: row["range"]
    ):
        running_bytes = 0.0
        for _, key, size in range_samples:
            weight = max(size, bytes_per_sample)
            if running_bytes + weight > target_bytes:
                splitters.add(tuple(key))
                running_bytes = 0.0
            running_bytes += weight
    return splitters


def find_ranges(key_stats_df: DataFrame, count: int) -> list[KeyRange]:
    """Split the keys into ranges that each contain at most ``1 / count`` of the total bytes, or a single key.

    ``key_stats_df`` has one row per ``key``, with its row count (``rows``) and total bytes (``size``).
    Candidate splitters are sampled and then checked against exact totals. Oversized ranges are resampled.
    """
    ranges = _compute_range_stats(key_stats_df, [])
    max_bytes = sum(key_range.size for key_range in ranges) / count
    while any(
        oversized := [
            key_range.size > max_bytes and key_range.low < key_range.high
            for key_range in ranges
        ]
    ):
        # Splitting off the last key guarantees progress even if a range's sample is empty.
        last_keys = {
            key_range.high
            for key_range, is_oversized in zip(ranges, oversized)
            if is_oversized
        }
        candidates = _sample_splitters(key_stats_df, ranges, oversized, max_bytes / 2)
        ranges = _compute_range_stats(
            key_stats_df, sorted({*_get_splitters(ranges), *last_keys, *candidates})
        )
    return ranges


def _shard_start_offsets(ranges: list[KeyRange], n_shards: int) -> list[int]:
    """Return each shard's starting row offset. Only single-key ranges, whose rows are interchangeable, are split."""
    byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_offsets = [0]
    for shard in range(1, n_shards if ranges else 1):
        target_offset = byte_offsets[-1] * shard / n_shards
        index = bisect_left(byte_offsets, target_offset) - 1
        boundary_range = ranges[index]
        fraction = (target_offset - byte_offsets[index]) / boundary_range.size
        n_rows = (
            round(fraction * boundary_range.rows)
            if boundary_range.low == boundary_range.high
            else round(fraction) * boundary_range.rows
        )
        shard_offsets.append(row_offsets[index] + n_rows)
    return shard_offsets


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.01
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based row index within the shard.

    Shards are ranges of the string ``key``. The default key is a hash of the text, which randomizes the
    corpus order and keeps duplicate texts adjacent. Ties are broken by a hash of ``doc_id`` and text,
    so a single key, or even duplicates of one row, may span several shards. Each shard's byte size is
    within ``tolerance`` of the mean, or within one document if that is larger. The result is independent
    of the input partitioning. The input is read twice and shuffled once, on key ranges that are much
    smaller than a shard.

    Null and empty texts count as one byte, and a null key sorts as the empty string. Documents are
    never split, so some shards may be empty if there are few documents. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1 or not 0 < tolerance <= 1:
        raise BadArgument(
            "shards must be at least 1, and tolerance above 0 and at most 1"
        )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    major = (
        lpad(F.hex(xxhash64(text_or_empty())), 16, "0")
        if key is None
        else key.cast("string")
    )
    composite_key = make_struct(
        major=coalesce(major, lit("")), minor=xxhash64("doc_id", text_or_empty())
    )
    with scratch_scope(docs.sparkSession):
        by_key = docs.select(
            composite_key.alias("key"), text_size().alias("size")
        ).groupBy("key")
        key_stats_df = materialize(
            by_key.agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        )
        ranges = find_ranges(
            key_stats_df, max(math.ceil(n_shards / tolerance), n_partitions)
        )

    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    partition_by_range = [
        offset * n_partitions // byte_offsets[-1] for offset in byte_offsets[:-1]
    ]
    shard_offsets = _shard_start_offsets(ranges, n_shards)

    key_col, range_col, partition_col, position_col = (
        unique_column_name(docs, stem) for stem in ("key", "range", "task", "position")
    )
    offset_in_range = (
        row_number().over(Window.partitionBy(partition_col, range_col).orderBy(key_col))
        - 1
    )
    return (
        with_struct_fields(docs, struct(composite_key.alias(key_col)))
        .withColumn(range_col, _range_index(col(key_col), _get_splitters(ranges)))
        .withColumn(
            partition_col,
            get(constant_array(partition_by_range, "int"), col(range_col)),
        )
        .repartitionById(n_partitions, partition_col)
        .withColumn(
            position_col,
            get(constant_array(row_offsets, "bigint"), col(range_col))
            + offset_in_range,
        )
        .withColumn("shard", _bisect(col(position_col), shard_offsets[1:], "bigint"))
        .withColumn(
            "slot",
            col(position_col)
            - get(constant_array(shard_offsets, "bigint"), col("shard")),
        )
        .drop(key_col, range_col, partition_col, position_col)
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory as Parquet and read it back.

    Each shard is a ``shard=<n>`` partition directory. Reading its files in name order yields rows in slot order.
    """
    sharded_df = assign_shards(docs, n_shards, key, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)
