"""Jobs that resolve addresses to buildings and build the monthly company master."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from tapledger.functions.months import add_months, utc_month
from tapledger.operators import addresses, companies
from tapledger.operators.masters import filter_company_source
from tapledger.operators.scaling import union_by_name
from tapledger.plans import upstream
from tapledger.plans.run import Job, Run
from tapledger.sources.address_search import AddressSearchClient
from tapledger.sources.files import FileSystem
from tapledger.sources.formats import CSV


@Job
def queue_addresses(run: Run) -> DataFrame:
    """Write the distinct addresses on the month's liquor lines as a CSV file for the address search."""
    run.deliver(
        "address_queue",
        addresses.build_search_queue(upstream.liquor_lines(run, [run.month])),
    )
    return run.read("address_queue", file_format=CSV)


def _with_own_searches(
    run: Run, search_log: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Union a search log with the results that :func:`search_addresses` published for the given months."""
    published_months = set(months).intersection(run.finished_months("address_answers"))
    if not published_months:
        return search_log
    results = run.read("address_answers", published_months).filter(
        col("status") == "searched"
    )
    return union_by_name(search_log, results.select("src_adrs", "searched_ts", "hits"))


@Job
def search_addresses(run: Run) -> DataFrame:
    """Look up the month's new addresses in the session's external search service and publish the results."""

    def fetch_search_results() -> DataFrame:
        queue = addresses.build_search_queue(upstream.liquor_lines(run, [run.month]))
        prior_months = (
            month
            for month in run.finished_months("address_answers")
            if month < run.month
        )
        search_log = _with_own_searches(
            run, run.tables["address_searches"], prior_months
        )
        results = addresses.look_up_addresses(
            queue, search_log, AddressSearchClient.from_session(run.spark)
        )
        return results.withColumn(
            "searched_ts", when(col("status") == "searched", current_timestamp())
        )

    return run.publish("address_answers", fetch_search_results)


def update_address_dictionary(run: Run, with_later: bool = False) -> DataFrame:
    """Upsert the searches for the run's months into the address dictionary and return the full table.

    Earlier unapplied months are backfilled, and ``with_later`` also includes the rest of the log. The
    latest search per address is kept regardless of load order, so reapplying a month is idempotent.
    """
    table = upstream.get_address_dictionary_table(run)
    month = utc_month("searched_ts")
    end_month = run.months[-1]
    log_watermark = upstream.get_search_watermark(run)
    feed_watermark = upstream.get_search_watermark(run, run.feed)
    should_apply = month.isin(run.months) | (
        (month > log_watermark) & ((month <= end_month) | with_later)
    )
    pending_months = (
        ym
        for ym in run.finished_months("address_answers")
        if feed_watermark < ym <= end_month
    )
    searches = _with_own_searches(
        run,
        run.tables["address_searches"].filter(should_apply),
        [*run.months, *pending_months],
    )
    table.upsert(addresses.address_dictionary(searches))
    if end_month > feed_watermark:
        FileSystem(run.spark, run.warehouse).write_text(
            f"{upstream.get_search_watermark_folder(run)}/{run.feed}/{end_month}"
        )
    return table.read()


@Job
def match_open_addresses(run: Run) -> DataFrame:
    """Publish candidate building register matches for the addresses in the base lines that no search resolved."""

    def build_matches() -> DataFrame:
        raw_addresses = addresses.build_search_queue(
            upstream.base_lines(run, [run.month])
        )
        unresolved = raw_addresses.join(
            upstream.address_dictionary(run), "src_adrs", "anti"
        )
        return addresses.match_with_register(
            unresolved, addresses.get_latest_buildings(run.tables["buildings"])
        )

    return run.publish("register_matches", build_matches)


@Job
def build_company_master(run: Run) -> DataFrame:
    """Select a name and address for each company in the month's base lines, storing intermediate results for audit."""
    tables, month = run.tables, run.month

    def aggregate_amounts() -> DataFrame:
        tags = upstream.dictionary(run, month)
        return companies.aggregate_population_amounts(
            upstream.base_lines(run), tags, tables["item_master"]
        )

    def refine_addresses() -> DataFrame:
        representatives = companies.select_company_representatives(
            amounts, upstream.address_dictionary(run)
        )
        return companies.refined_addresses(
            representatives, addresses.get_latest_buildings(tables["buildings"])
        )

    def build_master() -> DataFrame:
        fixed, legacy = (
            filter_company_source(tables["companies"], source)
            for source in ("fixed", "legacy")
        )
        previous_master = upstream.company_master(run, add_months(month, -1))
        return companies.company_master(
            amounts, refined, fixed, previous_master, legacy, month
        )

    amounts = run.publish("company_amounts", aggregate_amounts)
    refined = run.publish("refined_addresses", refine_addresses)
    master = run.publish("company_master", build_master)
    run.together(
        lambda: run.publish(
            "company_city_variant",
            lambda: companies.move_district_to_neighbourhood(master),
        ),
        lambda: run.deliver("company_amounts", amounts),
        lambda: run.deliver("refined_addresses", refined),
        lambda: run.deliver(
            "address_source_counts", companies.address_source_counts(master)
        ),
    )
    return master


@Job
def summarise_company_master(run: Run) -> DataFrame:
    """Write the company master's address coverage sheet for the monthly summary."""
    run.deliver(
        "monthly_summary/companies",
        companies.summarize_address_coverage(upstream.company_master(run), run.month),
    )
    return run.read("monthly_summary/companies", file_format=CSV)
