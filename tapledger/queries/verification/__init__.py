"""Queries that run data quality checks on marts and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.functions.months import fiscal_year
from tapledger.operators import estimates, verification
from tapledger.operators.masters import filter_company_source
from tapledger.plans import verification as jobs
from tapledger.plans.companies import build_company_master
from tapledger.queries.scratch_runs import (
    REVIEW_MONTH,
    create_backfill_run,
    create_month_run,
)
from tapledger.sources.tables import Tables


def population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and amount by reported population and month, with the client's portion."""
    return verification.aggregate_population_totals(
        jobs.get_population_facts(create_backfill_run(spark, data_dir, "tagged_lines"))
    )


def verify_month_on_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each population's totals and the client's share with the previous month."""
    return jobs.verify_month_on_month(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def verify_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each population's totals and the client's share with the same month a year earlier."""
    return jobs.verify_year_on_year(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def verify_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month retention by supplier count and volume."""
    return jobs.verify_retention(create_backfill_run(spark, data_dir, "tagged_lines"))


def maker_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in volume share for each manufacturer or distributor."""
    return jobs.verify_maker_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def dataset_diff(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Diff a rebuilt company master against the previous version, ignoring ``addr_date``."""
    run = create_month_run(spark, data_dir, month, "base_lines")
    previous_df = filter_company_source(run.tables["companies"], "master").drop(
        "addr_date"
    )
    return jobs.compare_datasets(
        run, "company_master", previous_df, build_company_master(run), ["com_rgno"]
    )


def buyer_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct retailers per brand at province and national level, by month and by fiscal year."""
    sketches_df = jobs.summarise_reach(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )
    return estimates.estimate_distinct_buyers(
        sketches_df, col("wr_dt"), fiscal_year("wr_dt")
    )


def unit_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical unit price range by product and month."""
    return estimates.unit_price_bands(Tables(spark, data_dir)["tagged_lines"])
