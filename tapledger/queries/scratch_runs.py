"""Runs that use a temporary warehouse directory, so queries do not modify the production warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapledger.codes import ELECTRONIC
from tapledger.errors import ValidationError
from tapledger.plans import upstream
from tapledger.plans.run import Run
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables

# Default query months: the latest closed month, the month under review and the latest collected month.
CLOSED_MONTH = "202209"
REVIEW_MONTH = "202210"
COLLECTED_MONTH = "202301"


def create_month_run(
    spark: SparkSession,
    data_dir: str,
    month: str,
    *unfiltered_tables: str,
    feed: str = ELECTRONIC,
) -> Run:
    """Create a single-month run that treats all rows in ``unfiltered_tables`` as that month's input."""
    tables = Tables(spark, data_dir)
    input_overrides = {name: tables[name] for name in unfiltered_tables}
    return Run(
        tables,
        scratch_folder(spark),
        month,
        feed,
        allow_empty=True,
        given=input_overrides,
    )


def create_backfill_run(
    spark: SparkSession, data_dir: str, table_name: str, feed: str = ELECTRONIC
) -> Run:
    """Create a run covering all months in the given line table."""
    run = create_month_run(spark, data_dir, COLLECTED_MONTH, feed=feed)
    return run.for_months(upstream.list_available_months(run, table_name) or run.months)


def get_job_output(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job and return its output. If validation fails, return the unpublished rows."""
    try:
        return job()
    except ValidationError as exc:
        return exc.rows
