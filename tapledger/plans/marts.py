"""Jobs that publish the service marts, and readers that fall back to the tagged lines for unpublished months."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.operators import marts
from tapledger.plans import upstream
from tapledger.plans.run import Job, Months, Run


def _derive_end_buyers(run: Run, months: Months = None) -> DataFrame:
    tagged_df = upstream.tagged_lines(run, months)
    return marts.end_buyer_lines(
        tagged_df, run.tables["item_master"], upstream.control_lists(run)
    )


def _derive_trend(run: Run, months: Months = None) -> DataFrame:
    tagged_df = upstream.tagged_lines(run, months)
    company_df = upstream.company_master(run)
    return marts.trend_mart(
        tagged_df,
        run.tables["item_master"],
        company_df,
        upstream.control_lists(run),
        run.settings,
    )


def _derive_matrix(run: Run, months: Months = None) -> DataFrame:
    tagged_df = upstream.tagged_lines(run, months)
    company_df = upstream.company_master(run)
    return marts.matrix_mart(
        tagged_df, run.tables["item_master"], company_df, upstream.control_lists(run)
    )


def end_buyer_lines(run: Run, months: Months = None) -> DataFrame:
    """Return the area service's lines, including those whose buyer has no address."""
    return run.read_or("end_buyer_lines", partial(_derive_end_buyers, run), months)


def area_purchases(run: Run, months: Months = None) -> DataFrame:
    """Return the area mart for aggregation. Unpublished months have line-level rows without the supplier's address."""

    def derive(missing_months: list[str]) -> DataFrame:
        return marts.get_area_purchases(
            _derive_end_buyers(run, missing_months),
            upstream.company_master(run),
            run.settings,
        )

    return run.read_or("mart_area", derive, months)


def trend_lines(run: Run, months: Months = None) -> DataFrame:
    """Return the trend mart."""
    return run.read_or("mart_trend", partial(_derive_trend, run), months)


def matrix_lines(run: Run, months: Months = None) -> DataFrame:
    """Return the matrix mart."""
    return run.read_or("mart_matrix", partial(_derive_matrix, run), months)


def _publish_by_group(run: Run, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    # Partition paths cannot distinguish null from an empty string, so partition by a copy of group_cd.
    def build_with_partition_column() -> DataFrame:
        return build().withColumn("product_group", col("group_cd"))

    return run.publish(
        name, build_with_partition_column, partition_by=["product_group"]
    ).drop("product_group")


@Job
def build_area_mart(run: Run) -> DataFrame:
    """Publish the end-buyer lines and the area mart, partitioned by product group."""
    lines_df = _publish_by_group(
        run,
        "end_buyer_lines",
        lambda: _derive_end_buyers(run).select(*marts.END_BUYER_COLUMNS),
    )
    build = partial(
        marts.area_mart,
        lines_df,
        run.tables["item_master"],
        upstream.company_master(run),
        run.settings,
    )
    return _publish_by_group(run, "mart_area", build)


@Job
def build_trend_mart(run: Run) -> DataFrame:
    """Publish the trend mart, partitioned by product group."""
    return _publish_by_group(run, "mart_trend", partial(_derive_trend, run))


@Job
def build_matrix_mart(run: Run) -> DataFrame:
    """Publish the matrix mart."""
    return run.publish("mart_matrix", partial(_derive_matrix, run))
