"""Queries that run an end-to-end pipeline for one month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.codes import PAPER
from tapledger.operators import checks
from tapledger.operators.area_share import SHARE_COLUMNS
from tapledger.operators.scaling import union_by_name
from tapledger.plans import closing as jobs
from tapledger.plans import delivery, tagging
from tapledger.queries.scratch_runs import (
    CLOSED_MONTH,
    COLLECTED_MONTH,
    create_month_run,
)


def _require_all_done(results: DataFrame) -> DataFrame:
    checks.require_no_violations(
        results, results.filter(col("status") != "done"), "a service failed"
    )
    return results.drop("status")


def service_run_all(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Store all marts and then all client results for a month, and return the row count of each."""
    run = create_month_run(spark, data_dir, month)
    results = union_by_name(
        *(jobs.run_services(run, stage) for stage in ("mart", "agg"))
    )
    return _require_all_done(results)


def client_deliveries(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Run all stages from tagged lines to client files for a month, then read back and list the files."""
    run = create_month_run(spark, data_dir, month)
    _require_all_done(jobs.run_services(run, jobs.ALL_STAGES))
    return jobs.delivered_files(run)


def service_delivery(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH, client: str = "all"
) -> DataFrame:
    """Deliver a month to the clients, and return the row count of every delivered file, sheet and table."""
    run = create_month_run(spark, data_dir, month)
    _require_all_done(delivery.deliver_month(run, client))
    return delivery.delivery_receipt(run, client)


def month_close(
    spark: SparkSession, data_dir: str, month: str = COLLECTED_MONTH
) -> DataFrame:
    """Close a month from raw invoices to national and provincial shares."""
    return jobs.close_month(create_month_run(spark, data_dir, month)).select(
        "mn_id", "lvl", "addr1", *SHARE_COLUMNS, "yn"
    )


def paper_feed_close(
    spark: SparkSession, data_dir: str, month: str = COLLECTED_MONTH
) -> DataFrame:
    """Run the paper feed's monthly close, from raw invoices to client files, and return the cohort ratios.

    The ``item_dictionary`` input table seeds the electronic feed's dictionary, which the paper feed reuses.
    """
    run = create_month_run(spark, data_dir, month, feed=PAPER)
    tagging.get_dictionary_source_run(run).publish(
        "item_dictionary", lambda: run.tables["item_dictionary"]
    )
    return jobs.close_paper_month(run)
