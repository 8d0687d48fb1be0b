"""Retailer service jobs: select a retailer cohort and compute each retailer's share of its province's purchases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.codes import PAPER
from tapledger.operators import cohorts
from tapledger.plans import marts, upstream
from tapledger.plans.run import Job, Months, Run
from tapledger.sources.formats import TSV

# Column-to-header mappings for the client's two files, in output order.
RATIO_HEADINGS = {
    "wr_dt": "YM",
    "byr_rgno": "VAT_NO",
    "mkt_cd": "MARKET_CODE",
    "qt_ratio": "QT_RETAILER_RATIO",
    "amt_ratio": "AMT_RETAILER_RATIO",
    "qt_own_ratio": "QT_HJ_RATIO",
    "amt_own_ratio": "AMT_HJ_RATIO",
}
COMPANY_HEADINGS = {
    "wr_dt": "YM",
    "byr_rgno": "VAT_NO",
    "retailer_name": "RETAILER_NAME",
    "address": "ADDRESS",
    "addr1": "LEVEL1",
    "addr2": "LEVEL2",
    "addr3d": "LEVEL3",
    "post_cd": "POST_CD",
    "bldng_cnt": "ADDRESS_CNT",
    "territory": "TERRITORY",
    "qt_territory": "QT_TERRITORY",
    "amt_territory": "AMT_TERRITORY",
}


def _get_market_coded_mart(run: Run, months: Months = None) -> DataFrame:
    return cohorts.with_market_codes(
        marts.area_purchases(run, months), run.tables["item_master"]
    )


def _get_domestic_buyers(run: Run) -> DataFrame:
    # The published purchases are only a cache. When replacing a cohort, rank directly from the mart.
    purchases_df = (
        _get_market_coded_mart(run)
        if run.replace
        else run.read_or("market_purchases", partial(_get_market_coded_mart, run))
    )
    return cohorts.aggregate_domestic_buyers(
        purchases_df, upstream.company_master(run), upstream.control_lists(run)
    )


def _get_bottle_buyers(run: Run) -> DataFrame:
    return cohorts.aggregate_bottle_buyers(
        _get_market_coded_mart(run), upstream.company_master(run), run.settings
    )


def amount_cohort(run: Run) -> DataFrame:
    """Return the top retailers of domestic beer and soju."""
    return cohorts.get_top_buyers(_get_domestic_buyers(run), run.settings.cohort_size)


def paper_cohort(run: Run) -> DataFrame:
    """Return the top retailers of domestic beer and soju in the post codes covered by the paper feed."""
    covered_buyers_df = cohorts.filter_paper_post_codes(
        _get_domestic_buyers(run), upstream.control_lists(run)
    )
    return cohorts.get_top_buyers(covered_buyers_df, run.settings.paper_cohort_size)


def rival_and_loyal_cohort(run: Run) -> DataFrame:
    """Return the top bottled-beer retailers that buy none of the client's beer (rival) or mostly its beer (loyal)."""
    cohort_sizes = run.settings.rival_size, run.settings.loyal_size
    return cohorts.rival_and_loyal(
        _get_bottle_buyers(run), upstream.control_lists(run), *cohort_sizes
    )


def panel_cohort(run: Run) -> DataFrame:
    """Return a previous panel's active retailers, supplemented with competitors' top retailers."""
    return cohorts.top_up_panel(
        _get_bottle_buyers(run), upstream.control_lists(run), run.settings.panel_size
    )


_COHORT_BUILDERS = {
    "amount": amount_cohort,
    "rival_and_loyal": rival_and_loyal_cohort,
    "panel": panel_cohort,
}


@Job
def select_cohort(run: Run) -> DataFrame:
    """Publish each month's retailer cohort using the configured rule. The paper feed uses its own rule."""
    build_cohort = (
        paper_cohort
        if run.feed == PAPER
        else _COHORT_BUILDERS[run.settings.cohort_rule]
    )
    return run.publish("cohort", partial(build_cohort, run))


def _publish_analysis_mart(run: Run) -> DataFrame:
    purchases_df = run.publish(
        "market_purchases",
        lambda: cohorts.market_purchases(_get_market_coded_mart(run), run.settings),
    )
    cohort_df = select_cohort.ensure(run.keeping())
    return run.publish(
        "mart_cohort", lambda: cohorts.build_analysis_mart(purchases_df, cohort_df)
    )


@Job
def compute_retailer_ratios(run: Run) -> DataFrame:
    """Publish and export the cohort retailers' ratios per market code."""
    analysis_df = _publish_analysis_mart(run)
    ratios_df = run.publish(
        "retailer_ratios", lambda: cohorts.retailer_ratios(analysis_df)
    )
    run.deliver(
        "retailer_export/ratios",
        ratios_df,
        ["byr_rgno", "mkt_cd"],
        headings=RATIO_HEADINGS,
        file_format=TSV,
    )
    return ratios_df


@Job
def build_retailer_sheet(run: Run) -> DataFrame:
    """Publish and export the cohort retailers' names and addresses."""
    analysis_df = _publish_analysis_mart(run.keeping())
    sheet_df = run.publish(
        "retailer_sheet",
        lambda: cohorts.retailer_sheet(analysis_df, upstream.company_master(run)),
    )
    export_df = sheet_df.withColumn("territory", col("addr1"))
    run.deliver(
        "retailer_export/companies",
        export_df,
        ["byr_rgno"],
        headings=COMPANY_HEADINGS,
        file_format=TSV,
    )
    return sheet_df
