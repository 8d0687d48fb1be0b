"""Jobs that write the verification reports used to sign off a month's results."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tapledger.errors import MissingInput
from tapledger.functions.months import expand_months
from tapledger.operators import checks, estimates, rules, verification
from tapledger.operators.scaling import materialize_with_cleanup
from tapledger.plans import marts, upstream
from tapledger.plans.area_service import derive_area_shares
from tapledger.plans.run import Job, Run
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables

_MENU_MASTERS = ("item_master", "menus", "filter_rules")


def get_population_facts(run: Run, *offsets: int) -> DataFrame:
    """Return rows from all marts for the run's months and the months at the given offsets from them."""
    months = expand_months(run.months, *offsets)
    area, trend, matrix = (
        read(run, months)
        for read in (marts.area_purchases, marts.trend_lines, marts.matrix_lines)
    )
    return verification.build_population_facts(area, trend, matrix, run.settings)


def _verify_totals(run: Run, name: str, lag_months: int) -> DataFrame:
    def build() -> DataFrame:
        totals = verification.aggregate_population_totals(
            get_population_facts(run, -lag_months)
        )
        return verification.compare_to_prior_period(totals, lag_months)

    changes = run.publish(name, build)
    run.deliver(f"totals_report/{name}", changes, ["pop"], split_by=["measure"])
    return changes


@Job
def verify_month_on_month(run: Run) -> DataFrame:
    """Compare each population's totals with the previous month, writing one sheet each for volume and amount."""
    return _verify_totals(run, "month_on_month", 1)


@Job
def verify_year_on_year(run: Run) -> DataFrame:
    """Compare each population's totals with the same month last year, writing one sheet each for volume and amount."""
    return _verify_totals(run, "year_on_year", 12)


@Job
def verify_retention(run: Run) -> DataFrame:
    """Write month-on-month supplier and buyer retention to the mart report."""
    ratios = run.publish(
        "retention", lambda: verification.retention(get_population_facts(run, -1))
    )
    run.deliver("mart_report/retention", ratios, ["pop"])
    return ratios


@Job
def verify_maker_shares(run: Run) -> DataFrame:
    """Write each maker's share drift to the mart report."""
    drift = run.publish(
        "maker_share_drift",
        lambda: verification.maker_share_drift(get_population_facts(run, -1)),
    )
    run.deliver("mart_report/maker_shares", drift, ["pop", desc("drift"), "maker"])
    return drift


def verify_menus(run: Run) -> DataFrame:
    """Write the menu report: invalid filters, filters and rules with no matches, and products not in any menu."""
    run = run.replacing()
    menus, filters, items = (
        run.tables[name] for name in ("menus", "filter_rules", "item_master")
    )
    invalid = (
        rules.format_filter_predicates(filters, items)
        .filter(col("problem").isNotNull())
        .drop("predicate")
    )
    uncovered = run.publish(
        "uncovered_items",
        lambda: rules.uncovered_items(
            menus, filters, items, upstream.tagged_lines(run)
        ),
    )
    run.together(
        lambda: run.deliver("menu_report/broken_filters", invalid, ["fltr_id"]),
        lambda: run.deliver(
            "menu_report/dead_filters",
            rules.dead_filters(menus, filters, items),
            ["fltr_id"],
        ),
        lambda: run.deliver(
            "menu_report/uncovered_items", uncovered, [desc("amt"), "item"]
        ),
    )
    return uncovered


def compare_datasets(
    run: Run, name: str, old_df: DataFrame, new_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Store the keys on which two versions of a dataset differ, with a summary of row counts and columns."""
    run = run.for_months(run.month)
    differences, _ = run.together(
        lambda: run.publish(
            f"differences/{name}", lambda: checks.diff_by_key(old_df, new_df, keys)
        ),
        lambda: run.deliver(
            f"differences/{name}", checks.summarize_diff(old_df, new_df)
        ),
    )
    return differences


def compare_files(
    run: Run, name: str, old_path: str, new_path: str, keys: list[str]
) -> DataFrame:
    """Store the keys on which two Parquet datasets differ, with a summary of row counts and columns."""
    return compare_datasets(
        run,
        name,
        run.spark.read.parquet(old_path),
        run.spark.read.parquet(new_path),
        keys,
    )


def compare_area_menus(old_run: Run, new_run: Run) -> DataFrame:
    """Return the area menus whose shares differ between two runs, e.g. before and after an item master change."""

    def get_shares(run: Run) -> DataFrame:
        return run.read_or("share_area", partial(derive_area_shares, run))

    old_items, new_items = (
        upstream.get_menu_items(run, upstream.menus(run, "area"))
        for run in (old_run, new_run)
    )
    return verification.changed_menus(
        *old_run.together(partial(get_shares, old_run), partial(get_shares, new_run)),
        old_items,
        new_items,
    )


def report_changed_menus(run: Run, old_input: str) -> DataFrame:
    """Write the area menus whose shares differ between the old and current master tables to the menu report.

    ``old_input`` is a folder with an earlier snapshot of the item master, menus or filter rules. Both
    sides are recomputed from the same tagged lines, so any difference comes from the master tables.
    """
    old_tables = Tables(run.spark, old_input)
    old_masters = {
        name: old_tables[name] for name in _MENU_MASTERS if name in old_tables
    }
    if not old_masters:
        raise MissingInput(
            f"{old_input} has none of the tables {', '.join(_MENU_MASTERS)}"
        )
    current = {name: run.tables[name] for name in _MENU_MASTERS} | {
        "companies": upstream.company_master(run).withColumn("src", lit("master")),
        "control_lists": upstream.control_lists(run),
    }

    def create_run(masters: dict[str, DataFrame]) -> Run:
        tables = Tables(run.spark, run.tables.folder, **masters)
        inputs = {"tagged_lines": upstream.tagged_lines(run)}
        return replace(
            run, tables=tables, warehouse=scratch_folder(run.spark), given=inputs
        )

    changed = materialize_with_cleanup(
        run.spark,
        lambda: compare_area_menus(
            create_run(current | old_masters), create_run(current)
        ),
    )
    run.replacing().deliver("menu_report/changed_menus", changed, ["mn_id"])
    return changed


@Job
def summarise_reach(run: Run) -> DataFrame:
    """Store monthly sketches of each brand's buyers, so any month range can be queried without rescanning lines."""
    masters = run.tables["item_master"], upstream.company_master(run)
    return run.publish(
        "reach_sketches",
        lambda: estimates.reach_sketches(upstream.tagged_lines(run), *masters),
    )


def estimate_reach(run: Run) -> DataFrame:
    """Estimate the distinct retailer count per brand across the run's months, using the monthly sketches."""
    return estimates.estimate_distinct_buyers(
        summarise_reach.ensure(run), lit(f"{run.months[0]}-{run.months[-1]}")
    )


@Job
def report_price_bands(run: Run) -> DataFrame:
    """Write each product's typical unit price range to the mart report."""
    bands = run.publish(
        "unit_price_bands",
        lambda: estimates.unit_price_bands(upstream.tagged_lines(run)),
    )
    run.deliver("mart_report/price_bands", bands, ["item"])
    return bands
