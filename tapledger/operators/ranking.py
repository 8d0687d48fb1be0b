"""Skew-safe deduplication, ranking and row numbering that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tapledger.functions.months import month_index
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    get_shuffle_partitions,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Each task shuffles only its local first row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def max_by_weight(
    value_column: str, weight_column: str, condition: Column | None = None
) -> Column:
    """Aggregate to the value with the highest weight. Ties resolve to null first, then to the smallest value."""
    candidate = struct(
        (-col(weight_column)).alias("weight"), col(value_column).alias("value")
    )
    return F.min(candidate if condition is None else when(condition, candidate))[
        "value"
    ]


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], weight_column: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per key by weight, including ties, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled in full.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(weight_column)))
    return df.withColumn("place", rank).filter(col("place") <= count)


def listed(text: Column, *order_by: str) -> Column:
    """Aggregate non-null strings in order, separated by commas. Groups must already be limited to their top rows."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text.alias("_text"))))["_text"], ", "
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per key in the given order, for groups of any size. Keys must be non-null.

    Each row is shuffled once. The N largest groups, where N is the shuffle partition count, use
    :func:`with_distributed_row_number`. The rest cannot exceed the average partition size, so a window suffices.
    """
    group_sizes = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).orderBy(desc("_rows"), *keys)
    )
    hot_keys = broadcast(
        materialize(group_sizes.limit(get_shuffle_partitions(df.sparkSession)))
    )
    large_groups, small_groups = (
        df.join(hot_keys, list(keys), how).select(*df.columns)
        for how in ("semi", "anti")
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return small_groups.withColumn(output_column, row_number).union(
        with_distributed_row_number(large_groups, keys, order_by, output_column)
    )


def with_distributed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add row numbers like :func:`with_row_number`, for a small number of large groups.

    A global sort splits each large group into consecutive runs across partitions. A row's number
    is its position in its run plus the total length of the preceding runs. The source partition
    ID breaks ties, so rows with equal sort keys can also be split across partitions.
    """
    sorted_rows = materialize(
        df.withColumn("_source", spark_partition_id())
        .orderBy(*keys, *order_by, "_source")
        .select(
            *df.columns,
            spark_partition_id().alias("_run"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("_length").over(preceding_runs)) - col("_start") + 1
    offsets = (
        sorted_rows.groupBy(*keys, "_run")
        .agg(F.count("*").alias("_length"), F.min("_row").alias("_start"))
        .select(*keys, "_run", offset.alias("_offset"))
    )
    row_number = (col("_row") + col("_offset")).cast("int")
    return sorted_rows.join(prepare_lookup(offsets), [*keys, "_run"]).select(
        *df.columns, row_number.alias(output_column)
    )


def with_rank(df: DataFrame, keys: Sequence[str], weight_column: str) -> DataFrame:
    """Add ``place``, the rank per key by descending weight (with gaps after ties), for groups of any size."""
    numbered_rows = with_distributed_row_number(
        df, keys, [desc(weight_column)], "place"
    )
    ranks = numbered_rows.groupBy(*keys, weight_column).agg(
        F.min("place").alias("place")
    )
    return (
        numbered_rows.drop("place")
        .join(prepare_lookup(ranks), [*keys, weight_column])
        .select(*df.columns, "place")
    )


def month_lag_window(keys: Sequence[str], count: int = 1) -> WindowSpec:
    """Return a window over each key's row ``count`` calendar months earlier. Rows must be unique per key and month."""
    return (
        Window.partitionBy(*keys)
        .orderBy(month_index("wr_dt"))
        .rangeBetween(-count, -count)
    )
