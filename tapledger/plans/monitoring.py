"""Jobs that write the collection report, which shows whether invoice data is complete enough for the monthly close."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tapledger.functions.months import add_months, expand_months
from tapledger.operators import dropouts, extraction, graphs, monitoring
from tapledger.plans import upstream
from tapledger.plans.run import Job, Run

# Offsets from the run month: the two preceding months, and all three months a year earlier.
_TREND_OFFSETS = (-1, -2, -12, -13, -14)


def _get_comparison_liquor_lines(run: Run) -> DataFrame:
    return upstream.liquor_lines(run, expand_months(run.months, -1))


def _get_comparison_suppliers(run: Run) -> DataFrame:
    return upstream.get_liquor_suppliers(run, expand_months(run.months, -1))


def _get_previous_base(
    run: Run, filter_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the previous month's base lines. If unpublished, parse only the lines selected by ``filter_lines``."""

    def derive(months: list[str]) -> DataFrame:
        return extraction.base_lines(
            filter_lines(upstream.on_premise_lines(run, months))
        )

    return run.read_or(
        "base_lines", derive, [add_months(month, -1) for month in run.months]
    )


def _get_orphaned_buyers(run: Run) -> DataFrame:
    return run.derive_once(
        "orphaned_buyers",
        lambda _: dropouts.orphaned_buyers(
            _get_comparison_liquor_lines(run), _get_comparison_suppliers(run)
        ),
    )


def _get_vanished_buyers(run: Run) -> DataFrame:
    return run.derive_once(
        "vanished_buyers",
        lambda _: dropouts.vanished_buyers(
            _get_orphaned_buyers(run), _get_comparison_liquor_lines(run)
        ),
    )


def find_orphans_items(run: Run) -> DataFrame:
    """Return the top items bought by each missing supplier's buyers, before and after the supplier dropped out."""
    return dropouts.missing_supplier_items(
        _get_orphaned_buyers(run), _get_comparison_liquor_lines(run)
    )


def find_lost_buyers(run: Run) -> DataFrame:
    """Return the buyers that dropped out of the feed along with their supplier."""
    return dropouts.lost_buyers(_get_vanished_buyers(run))


def measure_lost_trade(run: Run) -> DataFrame:
    """Aggregate lost buyers' previous purchases of reported products by missing supplier."""
    lost_buyers_df = _get_vanished_buyers(run)
    tags_df = upstream.dictionary(run, run.months[-1])
    base_df = _get_previous_base(run, partial(dropouts.last_lines_of, lost_buyers_df))
    return dropouts.lost_buyer_population(
        lost_buyers_df, base_df, tags_df, run.tables["item_master"]
    )


@Job
def report_collection_trend(run: Run) -> DataFrame:
    """Report recent collection and extraction volumes with a year-over-year comparison."""
    months = expand_months([run.month], *_TREND_OFFSETS)

    def build() -> DataFrame:
        raw_df = upstream.read_raw_lines(run, months)
        liquor_df = upstream.liquor_lines(run, months)
        return monitoring.collection_trend(
            raw_df, liquor_df, upstream.get_liquor_suppliers(run, months)
        )

    trend_df = run.publish("collection_trend", build)
    run.deliver("collection_report/trend", trend_df, ["wr_dt"])
    return trend_df


@Job
def report_new_suppliers(run: Run) -> DataFrame:
    """Report the liquor suppliers that were absent in the previous month, sorted by amount descending."""

    def build() -> DataFrame:
        return monitoring.build_new_supplier_report(
            _get_comparison_liquor_lines(run),
            _get_comparison_suppliers(run),
            upstream.vendors(run),
        )

    report_df = run.publish("new_suppliers", build)
    run.deliver("collection_report/new_suppliers", report_df, [desc("amt"), "sup_rgno"])
    return report_df


@Job
def report_missing_suppliers(run: Run) -> DataFrame:
    """Report the liquor suppliers that dropped out, sorted by previous amount descending."""

    def build() -> DataFrame:
        return dropouts.build_missing_supplier_report(
            _get_orphaned_buyers(run),
            _get_comparison_liquor_lines(run),
            upstream.read_raw_lines(run),
        )

    report_df = run.publish("missing_suppliers", build)
    run.deliver(
        "collection_report/missing_suppliers", report_df, [desc("prev_amt"), "sup_rgno"]
    )
    return report_df


@Job
def report_lost_trade(run: Run) -> DataFrame:
    """Report missing suppliers and the buyers and trade lost with them. Return one row per supplier."""
    buyers_df = run.publish("lost_buyers", partial(find_lost_buyers, run))
    report_df, items_df, population_df = run.together(
        lambda: report_missing_suppliers.ensure(run),
        lambda: run.publish("missing_supplier_items", partial(find_orphans_items, run)),
        lambda: run.publish("lost_buyer_population", partial(measure_lost_trade, run)),
    )
    overview_df = run.publish(
        "missing_supplier_overview",
        lambda: dropouts.missing_supplier_overview(
            report_df, items_df, buyers_df, population_df
        ),
    )
    run.together(
        lambda: run.deliver(
            "collection_report/lost_buyers",
            buyers_df,
            ["sup_rgno", "place", "byr_rgno"],
        ),
        lambda: run.deliver(
            "collection_report/lost_trade", overview_df, [desc("prev_amt"), "sup_rgno"]
        ),
    )
    return overview_df


@Job
def trace_supply_chain(run: Run) -> DataFrame:
    """Publish each company's hop count from a manufacturer's plant, used to validate the first-trade buyer list."""
    control_lists = upstream.control_lists(run)
    return run.publish(
        "supply_chain_tiers",
        lambda: graphs.supply_chain_tiers(upstream.liquor_lines(run), control_lists),
    )


def _drill_down(
    run: Run, supplier: str, build_view: Callable[..., DataFrame]
) -> DataFrame:
    base_df = _get_previous_base(run, lambda df: df.filter(col("sup_rgno") == supplier))
    return build_view(
        dropouts.get_supplier_buyers(base_df, supplier),
        _get_comparison_liquor_lines(run),
        upstream.read_raw_lines(run),
        supplier,
        run.month,
    )


def follow_buyers(run: Run, supplier: str) -> DataFrame:
    """Show where a supplier's previous-month buyers purchase in the run month. Nothing is published."""
    return _drill_down(run, supplier, dropouts.supplier_drilldown)


def follow_items(run: Run, supplier: str) -> DataFrame:
    """Show a supplier's previous and current items, and its buyers' current purchases. Nothing is published."""
    return _drill_down(run, supplier, dropouts.drilldown_items)
