"""Queries that build the retailer service's cohorts and cohort reports for all months."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tapledger.plans import retailer_service as jobs
from tapledger.plans.run import Run
from tapledger.queries.scratch_runs import create_backfill_run
from tapledger.settings import DEFAULT_SETTINGS, Settings


def _build_cohort_run(spark: SparkSession, data_dir: str, **size_overrides: int) -> Run:
    return replace(
        create_backfill_run(spark, data_dir, "tagged_lines"),
        settings=Settings(**size_overrides),
    )


def cohort_top_amount(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_SETTINGS.cohort_size
) -> DataFrame:
    """Select the top retailers of domestic beer and soju by amount."""
    return jobs.select_cohort(
        _build_cohort_run(spark, data_dir, cohort_size=size)
    ).drop("post_cd")


def cohort_post_codes(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_SETTINGS.paper_cohort_size
) -> DataFrame:
    """Select the top retailers in the post codes covered by the paper feed."""
    return jobs.paper_cohort(_build_cohort_run(spark, data_dir, paper_cohort_size=size))


def cohort_rival_and_loyal(
    spark: SparkSession,
    data_dir: str,
    rival_size: int = DEFAULT_SETTINGS.rival_size,
    loyal_size: int = DEFAULT_SETTINGS.loyal_size,
) -> DataFrame:
    """Select the top bottled-beer retailers that buy only competitors' beer (rival) or mostly the client's (loyal)."""
    return jobs.rival_and_loyal_cohort(
        _build_cohort_run(spark, data_dir, rival_size=rival_size, loyal_size=loyal_size)
    )


def cohort_panel_topup(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_SETTINGS.panel_size
) -> DataFrame:
    """Keep a previous panel's active retailers and fill the remaining slots with competitors' top retailers."""
    return jobs.panel_cohort(_build_cohort_run(spark, data_dir, panel_size=size))


def retailer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort retailer's share of its province's purchases by market code."""
    return jobs.compute_retailer_ratios(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def retailer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort retailer's name and address, with its province's totals."""
    return jobs.build_retailer_sheet(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
