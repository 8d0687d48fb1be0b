"""Jobs that ingest a month's raw invoices and transform them into base lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.functions.months import add_months
from tapledger.operators import extraction, trader_lists
from tapledger.operators.masters import get_list_codes
from tapledger.plans import upstream
from tapledger.plans.run import Job, Run
from tapledger.sources.datasets import Dataset
from tapledger.sources.tables import get_distinct_months
from tapledger.streaming.intake import InvoiceIntake


def land_invoices(lines: DataFrame, warehouse: str, replace: bool = False) -> DataFrame:
    """Write raw lines partitioned by feed and invoice month, regardless of arrival time, and read them back.

    If any target partition already exists, nothing is published unless ``replace`` is set.
    Partitions absent from the input are left unchanged.
    """
    dataset = Dataset(
        lines.sparkSession, f"{warehouse}/invoice_lines", ("feed", "month")
    )
    staged = dataset.draft(lines, (col("feed"), col("wr_dt")))
    dataset.publish(staged, replace)
    return dataset.read(staged.slices) if staged.slices else staged.read()


@Job
def land_months(run: Run, intake: str | None = None) -> DataFrame:
    """Ingest raw lines for the run's feed and months from the input table or a streaming intake folder."""
    lines = (
        InvoiceIntake(run.spark, intake).read(run.months)
        if intake
        else run.tables["invoice_lines"]
    )
    run_lines = lines.filter((col("feed") == run.feed) & col("wr_dt").isin(run.months))
    run.require_months("invoice_lines", get_distinct_months(run_lines))
    return run.publish("invoice_lines", lambda: run_lines)


@Job
def extract_liquor(run: Run) -> DataFrame:
    """Publish the feed's liquor lines with all their columns."""
    return run.publish("liquor_lines", lambda: upstream.extract_liquor(run))


@Job
def update_vendors(run: Run) -> DataFrame:
    """Publish a snapshot of the wholesaler list for each month of the run and return the latest."""
    run.publish(
        "vendors",
        lambda: trader_lists.get_monthly_vendor_snapshots(
            upstream.vendors(run), run.months
        ),
    )
    return run.read("vendors", run.months[-1:]).drop("wr_dt")


@Job
def update_retailers(run: Run) -> DataFrame:
    """Publish each month's retailer list and new buyers, and return the changes to the list."""

    def compute_changes() -> DataFrame:
        snapshot_month = run.latest_month("retailers", add_months(run.months[0], -1))
        seed_retailers = get_list_codes(
            upstream.control_lists(run), "retail", column="rgno"
        )
        baseline = (
            run.read("retailers", [snapshot_month])
            if snapshot_month
            else seed_retailers
        )
        vendors = run.read_or(
            "vendors", lambda _: upstream.vendors(run), run.months[-1:]
        )
        return trader_lists.retailer_changes(
            baseline, vendors, upstream.on_premise_lines(run), run.months
        )

    changes = run.publish("retailer_changes", compute_changes)
    run.together(
        lambda: run.publish(
            "retailers", lambda: trader_lists.get_current_entries(changes)
        ),
        lambda: run.publish(
            "new_buyers",
            lambda: changes.filter(col("outcome") == "added").drop("outcome"),
        ),
        lambda: run.deliver(
            "retailer_counts", trader_lists.count_list_changes(changes)
        ),
    )
    return changes


@Job
def build_base(run: Run) -> DataFrame:
    """Filter liquor lines to retailers' on-premise purchases, parse them, and update the vendor and retailer lists."""
    liquor = extract_liquor.ensure(run.keeping())
    vendors = update_vendors.ensure(run)
    retail = run.publish(
        "retail_lines", lambda: extraction.retail_lines(liquor, vendors)
    )
    on_premise = run.publish(
        "on_premise_lines", lambda: extraction.on_premise_lines(retail)
    )
    base, _ = run.together(
        lambda: run.publish("base_lines", lambda: extraction.base_lines(on_premise)),
        lambda: update_retailers.ensure(run),
    )
    return base


@Job
def review_exclusions(run: Run) -> DataFrame:
    """Write the item and new-supplier sheets used to manually review which suppliers sell liquor."""
    lines = upstream.read_raw_lines(run)
    lists = upstream.control_lists(run)

    def sample_new_suppliers() -> DataFrame:
        previous_suppliers = upstream.get_liquor_suppliers(
            run, [add_months(month, -1) for month in run.months]
        )
        return trader_lists.new_supplier_samples(lines, previous_suppliers, lists)

    review_items = run.publish(
        "exclusion_review_items",
        lambda: trader_lists.exclusion_review_items(lines, lists),
    )
    run.deliver("exclusion_review/items", review_items, ["item_nm"])
    run.deliver(
        "exclusion_review/new_suppliers",
        run.publish("new_supplier_samples", sample_new_suppliers),
        ["sup_rgno"],
    )
    return review_items


@Job
def update_exclusions(run: Run) -> DataFrame:
    """Apply the exclusion decisions: publish a snapshot of the updated lists, then overwrite the current ones."""
    lines = upstream.read_raw_lines(run, [run.month])
    lists = upstream.control_lists(run)
    changes = run.publish(
        "exclusion_changes",
        lambda: trader_lists.compute_exclusion_list_changes(lines, lists),
    )
    snapshot = run.publish(
        "exclusion_lists", lambda: trader_lists.get_current_entries(changes)
    )
    upstream.exclusion_lists(run).write(snapshot, replace=True)
    return changes
