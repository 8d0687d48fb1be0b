"""Resolve the upstream inputs of a job.

Outputs already published to the warehouse take precedence. Otherwise the input tables supply the
lines and initial state, and anything that needs no manual review is derived from them on the fly.
This lets each job run standalone, while a chain of jobs avoids recomputation.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapledger.codes import PAPER, SUPPLIER_MONTH
from tapledger.functions.months import (
    EARLIEST_MONTH,
    LATEST_MONTH,
    add_months,
    utc_month,
)
from tapledger.operators import addresses, extraction, rules, trader_lists
from tapledger.operators.cells import ShareDefinitions
from tapledger.operators.dictionary import DICTIONARY_COLUMNS
from tapledger.operators.masters import filter_company_source, get_service_menus
from tapledger.operators.scaling import union_by_name
from tapledger.plans.run import Months, Run
from tapledger.sources.datasets import Dataset
from tapledger.sources.files import FileSystem
from tapledger.sources.keyed_table import KeyedTable
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def _lines(run: Run, name: str, months: Months) -> DataFrame:
    def read_input(missing_months: list[str]) -> DataFrame:
        if not run.allow_empty and set(run.months).intersection(missing_months):
            run.require_months(
                name, list_available_months(run, name, run.months[0], run.months[-1])
            )
        if name in run.tables:
            return run.tables.feed_lines(name, run.feed).filter(
                col("wr_dt").isin(missing_months)
            )
        return create_literal_df(run.spark, [], SCHEMAS[name])

    run.require_current(name)
    return run.read_or(name, read_input, months)


def list_available_months(
    run: Run, name: str, first: str = EARLIEST_MONTH, last: str = LATEST_MONTH
) -> list[str]:
    """List a line table's months from ``first`` to ``last`` that exist in the warehouse or the input tables."""
    stored_months = (
        month for month in run.finished_months(name) if first <= month <= last
    )
    return sorted({*run.tables.months(name, run.feed, first, last), *stored_months})


def read_raw_lines(run: Run, months: Months = None) -> DataFrame:
    """Read the feed's raw invoice lines."""
    return _lines(run, "invoice_lines", months)


def base_lines(run: Run, months: Months = None) -> DataFrame:
    """Read the cleaned lines that are ready for tagging."""
    return _lines(run, "base_lines", months)


def tagged_lines(run: Run, months: Months = None) -> DataFrame:
    """Read the lines with their product tags."""
    return _lines(run, "tagged_lines", months)


def exclusion_lists(run: Run) -> Dataset:
    """Return the working copy of the exclusion lists, shared by both feeds."""
    return Dataset(run.spark, f"{run.warehouse}/current_exclusion_lists")


def control_lists(run: Run) -> DataFrame:
    """Return the manually maintained control lists, using the latest version of the exclusion lists."""
    lists = run.tables["control_lists"]
    exclusions = exclusion_lists(run)
    if not exclusions.finished():
        return lists
    other_lists = lists.filter(~col("list_cd").isin(*trader_lists.EXCLUSION_LISTS))
    return union_by_name(other_lists, exclusions.read().withColumn("code2", lit("")))


def _get_conforming_suppliers(run: Run, months: Months) -> DataFrame:
    def derive(missing_months: list[str]) -> DataFrame:
        return extraction.conforming_suppliers(read_raw_lines(run, missing_months))

    return run.derive_once("conforming_suppliers", derive, months)


def extract_liquor(run: Run, months: Months = None) -> DataFrame:
    """Extract liquor lines from the raw lines. The paper feed is too sparse to classify suppliers by line format."""
    if run.feed == PAPER:
        return extraction.filter_liquor_lines_by_exclusion(
            read_raw_lines(run, months), control_lists(run)
        )
    return extraction.filter_liquor_lines_by_supplier(
        read_raw_lines(run, months), _get_conforming_suppliers(run, months)
    )


def liquor_lines(run: Run, months: Months = None) -> DataFrame:
    """Return the feed's liquor lines."""
    return run.read_or("liquor_lines", partial(extract_liquor, run), months)


def get_liquor_suppliers(run: Run, months: Months = None) -> DataFrame:
    """Return one row per month and supplier with liquor lines."""
    derive = extract_liquor if run.feed == PAPER else _get_conforming_suppliers
    return (
        run.read_or("liquor_lines", partial(derive, run), months)
        .select(*SUPPLIER_MONTH)
        .distinct()
    )


def vendors(run: Run) -> DataFrame:
    """Return the wholesalers as of the run's last month: the latest snapshot before the run plus all later suppliers."""
    snapshot_month = run.latest_month("vendors", add_months(run.months[0], -1))
    baseline = (
        run.read("vendors", [snapshot_month])
        if snapshot_month
        else trader_lists.get_initial_vendors(control_lists(run))
    )
    first = add_months(snapshot_month, 1) if snapshot_month else EARLIEST_MONTH
    last = add_months(run.months[-1], -1)
    extracted_months = (
        month for month in run.finished_months("liquor_lines") if first <= month <= last
    )
    new_months = {
        *run.months,
        *extracted_months,
        *list_available_months(run, "invoice_lines", first, last),
    }
    return trader_lists.extend_vendors(baseline, get_liquor_suppliers(run, new_months))


def on_premise_lines(run: Run, months: Months = None) -> DataFrame:
    """Return the lines for liquor that retailers bought to serve on their premises."""

    def derive(missing_months: list[str]) -> DataFrame:
        wholesalers = vendors(run)
        return extraction.on_premise_lines(
            extraction.retail_lines(liquor_lines(run, missing_months), wholesalers)
        )

    return run.read_or("on_premise_lines", derive, months)


def dictionary(run: Run, as_of: str) -> DataFrame:
    """Return the item dictionary as of a month. A correction supersedes the version it was applied to."""
    merged, corrected = (
        run.latest_month(name, as_of) or ""
        for name in ("item_dictionary", "corrected_dictionary")
    )
    if not merged and not corrected:
        return run.tables["item_dictionary"]
    name = "corrected_dictionary" if corrected >= merged else "item_dictionary"
    if corrected == merged and not run.current_months(name, [corrected]):
        log.warning(
            "the dictionary of %s was merged again after its correction, which no longer applies",
            corrected,
        )
        name = "item_dictionary"
    return run.read(name, [max(merged, corrected)]).select(*DICTIONARY_COLUMNS)


def get_previous_dictionary(run: Run) -> DataFrame:
    """Return the item dictionary as of the previous month, the baseline for this month's review."""
    return dictionary(run, add_months(run.month, -1))


def get_address_dictionary_table(run: Run) -> KeyedTable:
    """Return the warehouse table that maps addresses to buildings, shared by both feeds."""
    return KeyedTable(
        run.spark,
        f"{run.warehouse}/address_dictionary",
        ["src_adrs"],
        addresses.SEARCH_ORDER_COLUMNS,
    )


def get_search_watermark_folder(run: Run) -> str:
    """Return the folder where a ``<feed>/<month>`` file marks that feed's searches as upserted through the month."""
    return f"{run.warehouse}/address_dictionary/_applied"


def get_search_watermark(run: Run, feed: str = "*") -> str:
    """Return the latest month of searches upserted into the stored dictionary by ``feed`` (default: any feed)."""
    markers = FileSystem(run.spark, run.warehouse).glob(
        f"{get_search_watermark_folder(run)}/{feed}/[0-9]*"
    )
    return max((marker.rpartition("/")[2] for marker in markers), default="")


def address_dictionary(run: Run) -> DataFrame:
    """Return each searched address's building, from the stored dictionary plus searches logged after the watermark."""
    table = get_address_dictionary_table(run)
    searches = run.tables["address_searches"]
    if not table.exists():
        return addresses.address_dictionary(searches)
    new_searches = addresses.get_resolved_searches(
        searches.filter(utc_month("searched_ts") > get_search_watermark(run))
    )
    return addresses.get_latest_searches(union_by_name(table.read(), new_searches))


def company_master(run: Run, as_of: str | None = None) -> DataFrame:
    """Return the company master as of a month, defaulting to the run's last month."""
    month = run.latest_month("company_master", as_of or run.months[-1])
    return (
        run.read("company_master", [month])
        if month
        else filter_company_source(run.tables["companies"], "master")
    )


def menus(run: Run, service: str) -> DataFrame:
    """Return a service's current menu definitions."""
    return get_service_menus(run.tables["menus"], service)


def get_menu_items(run: Run, menus_df: DataFrame) -> DataFrame:
    """Return the products in the denominators and numerators of the given :func:`menus`."""
    return rules.resolve_menu_items(
        menus_df, run.tables["filter_rules"], run.tables["item_master"]
    ).drop("service_cd")


def build_share_book(run: Run, menus_df: DataFrame) -> ShareDefinitions:
    """Build the definitions used to compute shares for the given :func:`menus`."""
    return ShareDefinitions.of(get_menu_items(run, menus_df))
