"""Queries for menus, menu filters and client catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators import rules
from tapledger.plans import catalogues as jobs
from tapledger.queries.scratch_runs import CLOSED_MONTH, create_month_run
from tapledger.sources.tables import Tables


def _read_menu_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables["menus"], tables["filter_rules"], tables["item_master"]


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable predicate or a validation error for each filter."""
    tables = Tables(spark, data_dir)
    return rules.format_filter_predicates(tables["filter_rules"], tables["item_master"])


def menu_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in each menu's denominator and numerator."""
    return rules.resolve_menu_items(*_read_menu_tables(Tables(spark, data_dir))).select(
        "mn_id", "role_cd", "item"
    )


def uncovered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products not covered by any menu, with their unreported sales."""
    tables = Tables(spark, data_dir)
    return rules.uncovered_items(*_read_menu_tables(tables), tables["tagged_lines"])


def dead_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filters and individual filter rules that match no product."""
    return rules.dead_filters(*_read_menu_tables(Tables(spark, data_dir)))


def menu_catalogue(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH, client: str = "all"
) -> DataFrame:
    """Return the menus active in the given month, with their filter descriptions."""
    return jobs.write_menu_catalogue(create_month_run(spark, data_dir, month), client)


def item_catalogue(
    spark: SparkSession, data_dir: str, client: str = "all"
) -> DataFrame:
    """Return each service's products, numbered by the numeric part of their IDs."""
    items_df = jobs.write_item_catalogue(
        create_month_run(spark, data_dir, CLOSED_MONTH), client
    )
    detail_columns = ["item_id", "brnd_nm", "mfg_nm", "vsl_size"]
    return items_df.select(
        "service_cd", "item", "group_cd", "list_no", "id_no", *detail_columns
    )


def market_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual or rule-based market code for each area service product."""
    return jobs.write_market_catalogue(create_month_run(spark, data_dir, CLOSED_MONTH))
