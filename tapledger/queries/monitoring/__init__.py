"""Queries that monitor invoice completeness and supplier-buyer relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.plans import monitoring as jobs
from tapledger.queries.scratch_runs import (
    COLLECTED_MONTH,
    create_backfill_run,
    create_month_run,
)

_FIRST_SUPPLIER = "0000000001"


def collection_trend(
    spark: SparkSession, data_dir: str, month: str = COLLECTED_MONTH
) -> DataFrame:
    """Report collection and extraction totals for the last three months and the same months a year earlier."""
    return jobs.report_collection_trend(create_month_run(spark, data_dir, month))


def new_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new liquor suppliers by month, with name, amount and top items."""
    return jobs.report_new_suppliers(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )


def missing_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing liquor suppliers by month, with the remaining coverage of their buyers' purchases."""
    return jobs.report_missing_suppliers(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )


def missing_supplier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top items for each missing supplier's buyers, before and after the supplier dropped out."""
    return jobs.find_orphans_items(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )


def lost_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers that dropped out of the data along with their supplier."""
    return jobs.find_lost_buyers(create_backfill_run(spark, data_dir, "invoice_lines"))


def lost_buyer_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported sales lost per missing supplier, with its top five buyers and products."""
    return jobs.measure_lost_trade(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )


def missing_supplier_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing supplier with its metrics, its buyers' items, lost buyers and lost sales."""
    return jobs.report_lost_trade(create_backfill_run(spark, data_dir, "invoice_lines"))


def supplier_drilldown(
    spark: SparkSession,
    data_dir: str,
    supplier: str = _FIRST_SUPPLIER,
    month: str = COLLECTED_MONTH,
) -> DataFrame:
    """Classify a supplier's previous-month buyers as retained, switched to another supplier or lost."""
    return jobs.follow_buyers(create_month_run(spark, data_dir, month), supplier)


def supplier_drilldown_items(
    spark: SparkSession,
    data_dir: str,
    supplier: str = _FIRST_SUPPLIER,
    month: str = COLLECTED_MONTH,
) -> DataFrame:
    """Return the top ten item texts in a supplier's previous and current sales and its buyers' current purchases."""
    return jobs.follow_items(create_month_run(spark, data_dir, month), supplier)


def supply_chain_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of supply chain hops from a manufacturer's plant to each company, by month."""
    return jobs.trace_supply_chain(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )
