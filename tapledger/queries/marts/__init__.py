"""Queries that build and write each service's data marts for all months in the tagged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.marts import ITEM_ATTRIBUTES
from tapledger.plans import area_service, feed_service
from tapledger.plans import marts as jobs
from tapledger.queries.scratch_runs import create_backfill_run

_LINE_KEY_COLUMNS = ["wr_dt", "iss_id", "item_no", "sup_rgno", "byr_rgno", "item"]
_MEASURE_COLUMNS = ["item_qt", "volume", "sup_amt"]


def mart_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate end buyers' on-premise purchases by month, supplier, buyer and product, with addresses."""
    return jobs.build_area_mart(
        create_backfill_run(spark, data_dir, "tagged_lines")
    ).drop(*ITEM_ATTRIBUTES)


def mart_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to end buyers by supplier, month and product, with the supplier's sales region."""
    return area_service.build_supplier_mart(
        create_backfill_run(spark, data_dir, "tagged_lines")
    ).drop(*ITEM_ATTRIBUTES)


def mart_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beer and whisky lines for non-wholesale buyers, with address and volume."""
    mart_df = jobs.build_trend_mart(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
    return mart_df.select(
        *_LINE_KEY_COLUMNS, "group_cd", "addr1", "addr2", "addr3", *_MEASURE_COLUMNS
    )


def mart_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported beer lines with brand, categories, city and volume."""
    mart_df = jobs.build_matrix_mart(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
    return mart_df.select(
        *_LINE_KEY_COLUMNS,
        "brnd_nm",
        "mkt_ctgy_nm",
        "tier_nm",
        "addr1",
        "addr2",
        *_MEASURE_COLUMNS,
    )


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one distributor's sales lines, numbered in date order within each buyer and month."""
    return feed_service.deliver_transactions(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
