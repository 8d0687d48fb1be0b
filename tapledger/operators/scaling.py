"""Utilities for skew-tolerant joins and for materializing DataFrames that are read repeatedly."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    inline,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapledger.sources.scratch import lasting_folder, scratch_folder, scratch_scope

BROADCAST_LIMIT_SETTING = "spark.tapledger.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Per-row and per-field overhead in Spark's hash tables, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 32, 8
_SIZE_CACHE_MAX_ENTRIES = 1024

_size_cache: dict[tuple, int] = {}


def _stored(df: DataFrame, directory: str) -> DataFrame:
    df.write.parquet(f"{directory}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{directory}/rows")


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing scratch scope exits, unless ``lasting`` is set.
    """
    return _stored(df, (lasting_folder if lasting else scratch_folder)(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete its intermediate tables."""
    directory = scratch_folder(spark)
    with scratch_scope(spark):
        return _stored(build_df(), directory)


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _get_scan_bytes(plan: JavaObject) -> float:
    """Return the source table's size in bytes, or infinity if the plan does more than filter and project."""
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        int(str(plan.stats().sizeInBytes())) if plan.children().isEmpty() else math.inf
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = reduce(
            add,
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return lit(_FIELD_BYTES)
    return zeroifnull(payload_bytes) + _FIELD_BYTES


def _measure_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a small scan. Results are cached because master tables are joined repeatedly."""
    plan = _get_optimized_plan(df)
    files = df.inputFiles()
    cache_key = (*files, _get_scan_bytes(plan), plan.semanticHash())
    if not files or (size := _size_cache.get(cache_key)) is None:
        row_size = _estimate_value_bytes(struct("*"), df.schema) + _ROW_BYTES
        [(size,)] = df.coalesce(1).select(zeroifnull(F.sum(row_size))).collect()
        if len(_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is a simple table scan that fits in ``spark.tapledger.broadcastBytes`` of memory.

    Compressed files can expand many times over, so file size is only used to reject a table without reading it.
    Otherwise, the table is scanned and its uncompressed row sizes are summed.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (
        _get_scan_bytes(_get_optimized_plan(df)) <= limit
        and _measure_memory_bytes(df) <= limit
    )


def prepare_lookup(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Prepare a master table, list or aggregate as the right side of a join with a large, possibly skewed table.

    A lookup that passes :func:`fits_broadcast` is broadcast to avoid shuffling the other side.
    If given, ``bounded_by`` is a table known to be at least as large, whose size is checked instead.
    Any other lookup is materialized and measured. If it is too large to broadcast, both sides are
    shuffled and adaptive query execution (AQE) splits the skewed partitions. AQE can only do so when
    each side is a plain shuffle, which reading the lookup back from a table ensures.
    """
    if fits_broadcast(df if bounded_by is None else bounded_by):
        return broadcast(df)
    materialized = (
        df
        if _get_optimized_plan(df).nodeName() == "LogicalRelation"
        else materialize(df)
    )
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, ahead of a step that fans out rows.

    Without an explicit count, AQE would coalesce partitions based on their size before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters do not re-evaluate them."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_columns, inline(array(struct(*columns)))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
