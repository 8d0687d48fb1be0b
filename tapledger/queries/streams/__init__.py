"""Queries that replay an input table through a streaming job and return the job's sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators import monitoring
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables
from tapledger.streaming import jobs
from tapledger.streaming.inbox import create_replay_source


def stream_invoice_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate invoice lines, then aggregate them by feed, month and supplier."""
    source = create_replay_source(Tables(spark, data_dir), "invoice_lines")
    return monitoring.summarize_supplier_intake(
        jobs.take_in_invoices(source, scratch_folder(spark)).result()
    )


def stream_daily_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running collection metrics by feed and issue date."""
    source = create_replay_source(Tables(spark, data_dir), "invoice_lines")
    return jobs.watch_daily_collection(source, scratch_folder(spark)).result()


def stream_supplier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's running liquor classification and extracted amount."""
    source = create_replay_source(Tables(spark, data_dir), "invoice_lines")
    return jobs.watch_supplier_verdicts(source, scratch_folder(spark)).result()


def stream_new_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review queue of unknown item keys, with their running amounts."""
    tables = Tables(spark, data_dir)
    return jobs.queue_new_spellings(
        create_replay_source(tables, "base_lines"), scratch_folder(spark), tables
    ).result()


def stream_address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order search results into the address dictionary and return it."""
    source = create_replay_source(Tables(spark, data_dir), "address_searches")
    return jobs.upsert_addresses(source, scratch_folder(spark)).result()


def stream_national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend menu's running national market share."""
    tables = Tables(spark, data_dir)
    return jobs.watch_national_shares(
        create_replay_source(tables, "tagged_lines"), scratch_folder(spark), tables
    ).result()
