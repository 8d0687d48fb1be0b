"""Deduplicated storage for invoice lines ingested in micro-batches."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    call_function,
    col,
    collect_set,
    count,
    first,
    get,
    isnull,
    lag,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tapledger.operators.scaling import get_shuffle_partitions, union_by_name
from tapledger.sources.datasets import Dataset, Partition
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.series import find_last_sequence_number, serial
from tapledger.sources.tables import create_literal_df

_RUNS_PER_COMPACTION = 8
_DAY_BUCKETS = 64
_DEDUP_KEY = ("wr_dt", "iss_id", "fingerprint")
# About 200 MB of uncompressed lines, which a task can sort in memory.
_ROWS_PER_TASK = 400_000


def _get_content_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name not in ("rcv_ts", "fingerprint")]


def _with_fingerprint(lines_df: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` of all columns except the arrival timestamp."""
    content_columns = _get_content_columns(lines_df)
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [*map(isnull, content_columns), *content_columns]
    hashes = [
        xxhash64(lit(field_name), *hash_inputs).alias(field_name)
        for field_name in ("high", "low")
    ]
    return lines_df.withColumn("fingerprint", struct(*hashes))


def _build_index_entries(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the index sort keys and ``extra_columns``. ``day`` is a hash bucket of the issue date, so any date format works."""
    return lines_df.select(
        "wr_dt",
        pmod(F.hash("iss_dt"), lit(_DAY_BUCKETS)).alias("day"),
        "iss_id",
        *extra_columns,
    )


def _collect_month_stats(lines_df: DataFrame) -> list[Row]:
    """Collect each month's day buckets, invoice ID range, row count and approximate count of its most frequent line."""
    most_frequent = get(
        call_function("approx_top_k", col("fingerprint.high"), lit(1)), 0
    )
    by_month = _build_index_entries(lines_df, "fingerprint").groupBy("wr_dt")
    return by_month.agg(
        collect_set("day").alias("days"),
        F.min("iss_id").alias("first_id"),
        F.max("iss_id").alias("last_id"),
        count("*").alias("row_cnt"),
        zeroifnull(most_frequent["count"]).alias("most_copies"),
    ).collect()


def _deduplicate_lines(
    lines_df: DataFrame, month_stats: list[Row], index_df: DataFrame | None
) -> DataFrame:
    """Drop lines already in ``index_df`` and deduplicate the rest, keeping the earliest arrival.

    Lines and index entries share one shuffle, whereas aggregating and then joining would shuffle every line twice.
    Range partitioning co-locates an invoice's lines, so their repeated names and addresses compress well,
    while still splitting invoices that are too large for one task.
    """
    df = lines_df.select(
        *_DEDUP_KEY, struct(*_get_content_columns(lines_df)).alias("line"), "rcv_ts"
    )
    row_count = sum(stats.row_cnt for stats in month_stats)
    if any(stats.most_copies > _ROWS_PER_TASK for stats in month_stats):
        # Range partitioning cannot split a skewed key, but partial aggregation merges its duplicates before the shuffle.
        df = df.groupBy(*_DEDUP_KEY, "line").agg(F.min("rcv_ts").alias("rcv_ts"))
    if index_df is not None:
        df = union_by_name(df, index_df.select(*_DEDUP_KEY))
        row_count = row_count + index_df.count()
    num_tasks = math.ceil(row_count / _ROWS_PER_TASK)
    num_partitions_arg = (
        [num_tasks] if num_tasks > get_shuffle_partitions(lines_df.sparkSession) else []
    )
    # Index entries have a null line, so they sort before incoming lines with the same fingerprint.
    dedup_window = Window.partitionBy(*_DEDUP_KEY).orderBy(
        asc_nulls_first("line"), asc_nulls_last("rcv_ts")
    )
    is_unseen = (
        first("line")
        .over(dedup_window.rowsBetween(Window.unboundedPreceding, 0))
        .isNotNull()
    )
    is_duplicate = lag("line").over(dedup_window).eqNullSafe(col("line"))
    flagged_df = df.repartitionByRange(*num_partitions_arg, *_DEDUP_KEY).withColumn(
        "is_new", is_unseen & ~is_duplicate
    )
    return flagged_df.filter("is_new").select("line.*", "rcv_ts", "fingerprint")


def get_active_runs(last_run: int) -> list[int]:
    """Return the index runs that together cover a month's updates through ``last_run``, newest first.

    Compaction is tiered: every eighth run merges the previous seven, every 64th the previous 63, and so on.
    """
    runs, run_span = [], 1
    while last_run:
        while last_run % (run_span * _RUNS_PER_COMPACTION) == 0:
            run_span *= _RUNS_PER_COMPACTION
        runs.append(last_run)
        last_run -= run_span
    return runs


def _build_range_filter(extent: Row) -> Column:
    matches_day = (col("wr_dt") == extent.wr_dt) & col("day").isin(extent.days)
    return matches_day & col("iss_id").between(extent.first_id, extent.last_id)


class InvoiceIntake:
    """Deduplicated invoice lines, partitioned by feed, month and batch.

    A line can be redelivered at any time, so all fingerprints are retained in a per-month index made of
    a few runs sorted by day bucket and invoice ID. Each batch is checked only against index entries in
    its own day buckets and invoice ID range, and no unrelated partitions are listed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = Dataset(spark, path, ("feed", "month", "batch"))
        self._runs = Dataset(spark, f"{path}/fingerprints", ("month", "run"))
        self._last_runs: dict[str, int] = defaultdict(int)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's new lines. A batch replayed after a restart adds only lines not already stored."""
        lines_df = _with_fingerprint(batch_df)
        month_stats = _collect_month_stats(lines_df)
        runs = [
            (stats.wr_dt, serial(run))
            for stats in month_stats
            for run in get_active_runs(self._last_run(stats.wr_dt))
        ]
        index_df = (
            self._runs.read(runs).filter(
                reduce(or_, map(_build_range_filter, month_stats))
            )
            if runs
            else None
        )
        new_lines_df = _deduplicate_lines(lines_df, month_stats, index_df)
        # Lines count as seen only once their fingerprints are indexed. Until then, a replayed batch overwrites them.
        staged = self._stored.draft(
            new_lines_df, (col("feed"), col("wr_dt"), serial(batch_id))
        )
        self._stored.publish(staged, replace=True)
        if staged.slices:
            self._remember(list(staged.slices))

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read the lines for the given months (all by default)."""
        partitions = [
            partition
            for partition in self._stored.finished()
            if months is None or partition[1] in months
        ]
        if not partitions:
            return create_literal_df(self._stored.spark, [], SCHEMAS["invoice_lines"])
        return self._stored.read(partitions).drop("fingerprint")

    def _last_run(self, month: str) -> int:
        self._last_runs[month] = find_last_sequence_number(
            lambda run: self._runs.has((month, serial(run))), self._last_runs[month]
        )
        return self._last_runs[month]

    def _remember(self, partitions: list[Partition]) -> None:
        """Index the partitions' fingerprints in a new run per month, merging in any runs due for compaction."""
        next_runs = {month: self._last_runs[month] + 1 for _, month, _ in partitions}
        runs_to_compact = [
            (month, serial(run))
            for month, n in next_runs.items()
            for run in {*get_active_runs(n - 1)} - {*get_active_runs(n)}
        ]
        entries_df = _build_index_entries(self._stored.read(partitions), "fingerprint")
        if runs_to_compact:
            entries_df = union_by_name(entries_df, self._runs.read(runs_to_compact))
        run_col = map_from_arrays(
            lit(list(next_runs)), lit([serial(number) for number in next_runs.values()])
        )[col("wr_dt")]
        self._runs.publish(
            self._runs.draft(
                entries_df, (col("wr_dt"), run_col), order_by=["day", "iss_id"]
            )
        )
