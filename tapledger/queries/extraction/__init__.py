"""Queries for the pipeline stages between raw invoice lines and the base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.codes import ELECTRONIC, PAPER
from tapledger.operators import extraction, monitoring, trader_lists
from tapledger.plans import extraction as jobs
from tapledger.plans import upstream
from tapledger.queries.scratch_runs import (
    COLLECTED_MONTH,
    create_backfill_run,
    create_month_run,
)
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables, get_distinct_months

_LINE_COLUMNS = ["iss_id", "item_no", "wr_dt", "sup_rgno", "byr_rgno", "item_nm"]


def invoice_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw lines partitioned by feed and month, and count the stored and late-arriving rows."""
    landed_df = jobs.land_invoices(
        Tables(spark, data_dir)["invoice_lines"], scratch_folder(spark)
    )
    return monitoring.summarize_landing(landed_df)


def line_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's validity flag and the results of the three liquor-tax notation checks."""
    flagged_df = extraction.with_validation_flags(
        Tables(spark, data_dir)["invoice_lines"]
    )
    return flagged_df.select(
        "iss_id", "item_no", "feed", "wr_dt", "valid", "notation", "loose", "strict"
    )


def supplier_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and classify each electronic-feed supplier's monthly conformity to the liquor-tax notation."""
    return extraction.classify_supplier_conformity(
        Tables(spark, data_dir).feed_lines("invoice_lines", ELECTRONIC)
    )


def extract_liquor_lines(
    spark: SparkSession, data_dir: str, feed: str = ELECTRONIC
) -> DataFrame:
    """Extract and write liquor lines for all months, from the electronic feed by default."""
    liquor_df = jobs.extract_liquor(
        create_backfill_run(spark, data_dir, "invoice_lines", feed)
    )
    return liquor_df.select(*_LINE_COLUMNS, "item_sz", "item_qt", "sup_amt")


def extract_paper_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and write liquor lines for all months from the paper feed."""
    return extract_liquor_lines(spark, data_dir, PAPER)


def vendor_list_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly wholesaler snapshots and return the latest: all liquor suppliers and their first-seen months."""
    return jobs.update_vendors(create_backfill_run(spark, data_dir, "invoice_lines"))


def on_premise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liquor lines for retailers' on-premise purchases."""
    lines_df = upstream.on_premise_lines(
        create_backfill_run(spark, data_dir, "invoice_lines")
    )
    return lines_df.select(*_LINE_COLUMNS, "sup_amt", "channel_class")


def retailer_list_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the retailer list for each month with liquor sales, and return retained, new and churned retailers."""
    run = create_backfill_run(spark, data_dir, "invoice_lines")
    months = get_distinct_months(upstream.get_liquor_suppliers(run))
    return jobs.update_retailers(run.for_months(months or run.months)).filter(
        col("wr_dt").isin(months)
    )


def build_base_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the base table for all months from the electronic feed."""
    base_df = jobs.build_base(create_backfill_run(spark, data_dir, "invoice_lines"))
    return base_df.drop("sup_nm", "sup_addr", "byr_nm", "byr_addr", "item_nm")


def _load_item_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.item_texts(Tables(spark, data_dir)["invoice_lines"])


def classify_sales_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item text's sales channel as on-premise or household."""
    return _load_item_texts(spark, data_dir).select(
        "item_nm", "channel_class", "line_cnt"
    )


def parse_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product text, barcodes and liquor type from each item text."""
    return _load_item_texts(spark, data_dir).select(
        "item_nm", "item_text", "barcode", "type_cd"
    )


def clean_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned name for each item text."""
    return _load_item_texts(spark, data_dir).select("item_nm", "clean_nm")


def parse_sizes_and_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's size in millilitres, signed quantity and unit price."""
    parsed_df = extraction.parse_measures(Tables(spark, data_dir)["invoice_lines"])
    return parsed_df.select(
        "iss_id", "item_no", "item_sz", "item_qt", "size_ml", "qty", "unit_price"
    )


def exclusion_review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excluded suppliers' item texts that use liquor notation and have not been cleared in review."""
    tables = Tables(spark, data_dir)
    return trader_lists.exclusion_review_items(
        tables["invoice_lines"], tables["control_lists"]
    )


def sample_new_supplier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three item texts for each new liquor supplier candidate."""
    run = create_backfill_run(spark, data_dir, "invoice_lines")
    lines_df = upstream.read_raw_lines(run)
    suppliers_df = upstream.get_liquor_suppliers(run)
    return trader_lists.new_supplier_samples(
        lines_df, suppliers_df, run.tables["control_lists"]
    )


def run_exclusion_list_update(
    spark: SparkSession, data_dir: str, month: str = COLLECTED_MONTH
) -> DataFrame:
    """Update the exclusion lists from the lines of all feeds and months, and return every entry's outcome."""
    return jobs.update_exclusions(
        create_month_run(spark, data_dir, month, "invoice_lines")
    )
