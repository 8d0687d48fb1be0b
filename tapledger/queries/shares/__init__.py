"""Queries that compute and write area and matrix service market shares for all months in the tagged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.area_share import SHARE_COLUMNS
from tapledger.operators.marts import AREA_COLUMNS
from tapledger.plans import area_service, matrix_service
from tapledger.queries.scratch_runs import create_backfill_run


def share_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area menu's market share at eight area levels, masking cells with fewer than three buyers."""
    shares_df = area_service.compute_area_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
    return shares_df.select(
        "wr_dt", "mn_id", "lvl", *AREA_COLUMNS, *SHARE_COLUMNS, "yn"
    )


def export_area_shares(
    spark: SparkSession, data_dir: str, delimiter: str = "\t"
) -> DataFrame:
    """Export area shares to delimited files for the client and return the row count per area."""
    return area_service.export_area_shares(
        create_backfill_run(spark, data_dir, "tagged_lines"), delimiter
    )


def share_supplier_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share by supplier sales region, masking cells with fewer than three suppliers."""
    return area_service.compute_region_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def share_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand shares by container and size for the regional soju and beer reports."""
    return area_service.compute_brand_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each imported brand's market and category share per city, by quantity and by amount."""
    return matrix_service.compute_matrix_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def audit_non_positive_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source lines for matrix cells whose market or category amount is not positive."""
    return matrix_service.audit_matrix(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
