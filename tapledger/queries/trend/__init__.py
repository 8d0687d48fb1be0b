"""Queries for the trend service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by

from tapledger.operators import trend
from tapledger.operators.scaling import union_by_name
from tapledger.plans import trend_service as jobs
from tapledger.queries.scratch_runs import CLOSED_MONTH, create_backfill_run


def share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shares by volume, amount, bottles and buyers, with month-over-month changes."""
    return jobs.compute_trend_shares(
        create_backfill_run(spark, data_dir, "tagged_lines")
    ).drop("mn_type_cd")


def trend_combined_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined menus by summing the numerators of their member menus."""
    return jobs.compute_combined_menus(
        create_backfill_run(spark, data_dir, "tagged_lines")
    )


def trend_fiscal_history(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Return the fiscal year-to-date history, with placeholder rows for menus and areas seen only in prior years."""
    run = create_backfill_run(spark, data_dir, "tagged_lines")
    jobs.compute_trend_shares(
        run.for_months([month, *(m for m in run.months if m < month)])
    )
    fiscal_year_df = jobs.assemble_fiscal_year(run.for_months(month))
    metric_columns = ["qt_market", "qt_som", "amt_market", "amt_som", "deal_market"]
    return fiscal_year_df.select(
        "period", *trend.MENU_AREA_KEY, "kind", "mn_type_cd", *metric_columns
    )


def trend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export masked monthly shares in the client's format: fiscal periods, client units and two decimal places."""
    return jobs.export_trend(create_backfill_run(spark, data_dir, "tagged_lines"))


def trend_web_view(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Return one row per menu and area, with the fiscal year's monthly values as JSON."""
    run = create_backfill_run(spark, data_dir, "tagged_lines")
    jobs.export_trend(run.for_months([month, *(m for m in run.months if m < month)]))
    return jobs.build_web_view(run.for_months(month))


def trend_publish(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("202206", "202207", "202208", "202209", "202209"),
) -> DataFrame:
    """Publish the months in order to empty client tables, then reconcile source and target row counts.

    The default months cross a fiscal year boundary and publish the last month twice.
    """
    run = create_backfill_run(spark, data_dir, "tagged_lines")
    jobs.export_trend(run.for_months([*run.months, *months]))
    reports = [jobs.publish_trend(run.for_months(month)) for month in months]
    loads_df = union_by_name(
        *(report.withColumn("turn", lit(index)) for index, report in enumerate(reports))
    )
    source_counts_df = loads_df.groupBy("target", "period").agg(
        max_by("source_cnt", "turn").alias("source_cnt")
    )
    store = jobs.get_default_store(run)
    target_df = union_by_name(
        *(
            store.table(name, period_column)
            .read()
            .select(lit(name).alias("target"), col(period_column).alias("period"))
            for name, period_column in jobs.CLIENT_TABLES.items()
        )
    )
    return source_counts_df.join(
        target_df.groupBy("target", "period").agg(count("*").alias("target_cnt")),
        ["target", "period"],
    )
