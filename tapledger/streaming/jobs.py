"""Structured Streaming jobs. Each reads a file stream source and maintains a table under ``output``.

Invoices can arrive months late and must still be counted, so no watermarks are used. State stays
small because it holds one row per day, supplier, product or spelling, never one per invoice line.

Spark disables adaptive query execution (AQE) for stateful streams, so those streams avoid
line-level joins: skewed partitions would not be split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tapledger.codes import ELECTRONIC, ITEM_KEY, SUPPLIER_MONTH
from tapledger.functions.numbers import total
from tapledger.operators import addresses, extraction, marts, monitoring, rules, trend
from tapledger.operators.masters import filter_company_source, get_service_menus
from tapledger.operators.scaling import materialize, union_by_name
from tapledger.settings import DEFAULT_SETTINGS, Settings
from tapledger.sources.datasets import Dataset
from tapledger.sources.keyed_table import KeyedTable
from tapledger.sources.series import find_last_sequence_number, serial
from tapledger.sources.tables import Tables
from tapledger.streaming.inbox import FileStreamSource
from tapledger.streaming.intake import InvoiceIntake


@dataclass(frozen=True)
class StreamingJob:
    """Handle to a started job. ``read`` returns its output table as of the last completed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def _start_upsert_stream(
    inbox: FileStreamSource, aggregates: DataFrame, keys: Sequence[str], output: str
) -> StreamingJob:
    """Start a stream that upserts the aggregate rows updated by each micro-batch."""
    table = KeyedTable(inbox.spark, output, keys, schema=aggregates.schema)
    return StreamingJob(
        inbox.start(
            aggregates, "update", output, lambda batch_df, _: table.upsert(batch_df)
        ),
        table.read,
    )


def take_in_invoices(inbox: FileStreamSource, output: str) -> StreamingJob:
    """Ingest and deduplicate invoice lines, including late arrivals, partitioned by feed and month."""
    intake = InvoiceIntake(inbox.spark, output)
    return StreamingJob(
        inbox.start(inbox.read("invoice_lines"), "append", output, intake.add),
        intake.read,
    )


def watch_daily_collection(inbox: FileStreamSource, output: str) -> StreamingJob:
    """Maintain ingestion metrics per feed and issue day."""
    daily_metrics = monitoring.summarize_daily_intake(inbox.read("invoice_lines"))
    return _start_upsert_stream(inbox, daily_metrics, ["feed", "issue_day"], output)


def watch_supplier_verdicts(inbox: FileStreamSource, output: str) -> StreamingJob:
    """Maintain each electronic supplier's monthly verdict, with the line count and amount eligible for extraction."""
    lines = inbox.read("invoice_lines").filter(col("feed") == ELECTRONIC)
    matches_notation = col("notation")
    classified = extraction.classify_supplier_conformity(
        lines,
        F.sum(matches_notation.cast("long")).alias("liquor_cnt"),
        total("sup_amt", matches_notation).alias("liquor_amt"),
    )
    is_rejected = col("verdict") == "rejected"
    extracted_cols = [
        when(is_rejected, 0).otherwise(col(name)).alias(name)
        for name in ("liquor_cnt", "liquor_amt")
    ]
    verdicts = classified.select(
        *SUPPLIER_MONTH, "line_cnt", "verdict", *extracted_cols
    )
    return _start_upsert_stream(inbox, verdicts, SUPPLIER_MONTH, output)


def queue_new_spellings(
    inbox: FileStreamSource,
    output: str,
    tables: Tables,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingJob:
    """Maintain a review queue of spellings in incoming base lines that are missing from the item dictionary."""
    review_queue = (
        inbox.read("base_lines")
        .groupBy(*ITEM_KEY)
        .agg(
            count("*").alias("line_cnt"),
            F.sum("sup_amt").alias("amt"),
            F.min("iss_dt").alias("first_dt"),
        )
        .join(tables["item_dictionary"].select(*ITEM_KEY), ITEM_KEY, "anti")
        .withColumn("urgent", F.abs("amt") >= settings.urgent_amount)
    )
    return _start_upsert_stream(inbox, review_queue, ITEM_KEY, output)


def upsert_addresses(inbox: FileStreamSource, output: str) -> StreamingJob:
    """Upsert search results into the address dictionary. Out-of-order results never overwrite newer ones."""
    resolved = addresses.get_resolved_searches(inbox.read("address_searches"))
    table = KeyedTable(
        inbox.spark,
        output,
        ["src_adrs"],
        addresses.SEARCH_ORDER_COLUMNS,
        schema=resolved.schema,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(addresses.get_latest_searches(batch_df))

    return StreamingJob(
        inbox.start(resolved, "append", output, upsert_batch), table.read
    )


def watch_national_shares(
    inbox: FileStreamSource,
    output: str,
    tables: Tables,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingJob:
    """Update each trend menu's national share as tagged lines arrive.

    Each micro-batch adds its lines to the previous batch's snapshot of totals per month and product,
    which makes retries idempotent. Menu shares are computed from those running totals.
    """
    items = tables["item_master"]
    company_master = filter_company_source(tables["companies"], "master")
    menu_items = materialize(
        rules.resolve_menu_items(
            get_service_menus(tables["menus"], "trend"), tables["filter_rules"], items
        )
    )
    mart = marts.trend_mart(
        inbox.read("tagged_lines"),
        items,
        company_master,
        tables["control_lists"],
        settings,
    )
    sales = mart.select(
        "wr_dt", "item", col("volume").alias("qt"), col("sup_amt").alias("amt")
    )
    totals, shares = (
        Dataset(inbox.spark, f"{output}/{name}", ["batch"])
        for name in ("totals", "shares")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_partition = (serial(batch_id),)
        current_partition = (serial(batch_id + 1),)
        combined = (
            union_by_name(batch_df, totals.read([previous_partition]))
            if batch_id
            else batch_df
        )
        running_totals = combined.groupBy("wr_dt", "item").agg(
            F.sum("qt").alias("qt"), F.sum("amt").alias("amt")
        )
        totals.write(running_totals, current_partition, replace=True)
        shares.write(
            trend.compute_national_shares(totals.read([current_partition]), menu_items),
            current_partition,
            replace=True,
        )

    def read_latest_shares() -> DataFrame:
        if latest_sequence := find_last_sequence_number(
            lambda sequence: shares.has((serial(sequence),))
        ):
            return shares.read([(serial(latest_sequence),)])
        return trend.compute_national_shares(
            inbox.spark.createDataFrame([], sales.schema), menu_items
        )

    return StreamingJob(
        inbox.start(sales, "append", output, write_batch), read_latest_shares
    )
