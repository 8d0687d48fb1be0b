"""Monthly data completeness monitoring: ingestion volumes and new suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    last_day,
    struct,
    when,
)

from tapledger.codes import SUPPLIER_MONTH
from tapledger.functions.item_text import is_notation_line, without_first_field
from tapledger.functions.months import first_day, parse_day, to_utc_date
from tapledger.functions.numbers import total
from tapledger.functions.text import null_to_empty, to_yn_flag
from tapledger.operators.ranking import listed, top_n_with_ties
from tapledger.operators.scaling import prepare_lookup, materialize
from tapledger.operators.trader_lists import (
    find_absent_supplier_rows,
    shift_to_next_month,
)

# Invoices are due this many days after the end of their month.
FILING_DAYS = 10


def _intake_metrics() -> list[Column]:
    return [
        count("*").alias("line_cnt"),
        count_distinct("iss_id").alias("invoice_cnt"),
        total("sup_amt").alias("amt"),
    ]


def summarize_landing(lines: DataFrame) -> DataFrame:
    """Compute line count, invoice count, amount and late-arrival count per feed and month."""
    is_late = to_utc_date("rcv_ts") > date_add(
        last_day(first_day("wr_dt")), FILING_DAYS
    )
    return lines.groupBy("feed", "wr_dt").agg(
        *_intake_metrics(), count_if(is_late).alias("late_cnt")
    )


def summarize_supplier_intake(lines: DataFrame) -> DataFrame:
    """Compute line count, invoice count and amount per feed, month and supplier."""
    return lines.groupBy("feed", *SUPPLIER_MONTH).agg(*_intake_metrics())


def summarize_daily_intake(lines: DataFrame) -> DataFrame:
    """Compute line count, notation line count and amount, and late-arrival count per feed and issue date."""
    parsed = lines.withColumns(
        {"issued": parse_day(col("iss_dt")), "in_notation": is_notation_line()}
    )
    issue_day = when(col("issued").isNull(), "unknown").otherwise(col("iss_dt"))
    return parsed.groupBy("feed", issue_day.alias("issue_day")).agg(
        count("*").alias("line_cnt"),
        count_if("in_notation").alias("notation_cnt"),
        total("sup_amt", col("in_notation")).alias("amt"),
        count_if(datediff(to_utc_date("rcv_ts"), "issued") >= FILING_DAYS).alias(
            "late_cnt"
        ),
    )


def collection_trend(
    lines: DataFrame, liquor_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare each month's raw line count with the liquor sales extracted from those lines."""
    raw_counts = lines.groupBy("wr_dt").agg(count("*").alias("raw_cnt"))
    supplier_counts = suppliers.groupBy("wr_dt").agg(count("*").alias("sup_cnt"))
    liquor_totals = liquor_lines.groupBy("wr_dt").agg(
        count("*").alias("liquor_cnt"),
        count_distinct("byr_rgno").alias("byr_cnt"),
        F.sum("sup_amt").alias("amt"),
    )
    liquor_count = col("liquor_cnt")
    return (
        liquor_totals.join(raw_counts, "wr_dt")
        .join(supplier_counts, "wr_dt")
        .withColumn("liquor_ratio", liquor_count / col("raw_cnt"))
        .withColumn("lines_per_sup", liquor_count / col("sup_cnt"))
        .select(
            "wr_dt",
            "raw_cnt",
            "liquor_cnt",
            "liquor_ratio",
            "sup_cnt",
            "byr_cnt",
            "amt",
            "lines_per_sup",
        )
    )


def build_new_supplier_report(
    liquor_lines: DataFrame, suppliers: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Report suppliers absent in the previous calendar month, with their name, amount and top three items."""
    supplier_label = struct(
        null_to_empty("sup_nm").alias("sup_nm"),
        null_to_empty("sup_addr").alias("sup_addr"),
    )
    new_suppliers = find_absent_supplier_rows(suppliers, shift_to_next_month(suppliers))
    item_totals = materialize(
        liquor_lines.join(prepare_lookup(new_suppliers), SUPPLIER_MONTH, "semi")
        .groupBy(*SUPPLIER_MONTH, "item_nm")
        .agg(F.sum("sup_amt").alias("amt"), F.max(supplier_label).alias("label"))
    )
    top_items = (
        top_n_with_ties(item_totals, SUPPLIER_MONTH, "amt", 3)
        .groupBy(*SUPPLIER_MONTH)
        .agg(
            listed(without_first_field(col("item_nm")), "place", "item_nm").alias(
                "top_items"
            )
        )
    )
    first_time_flag = to_yn_flag(col("since_ym") == col("wr_dt"))
    return (
        item_totals.groupBy(*SUPPLIER_MONTH)
        .agg(F.sum("amt").alias("amt"), F.max("label").alias("label"))
        .join(top_items, SUPPLIER_MONTH)
        .join(vendors.withColumnRenamed("rgno", "sup_rgno"), "sup_rgno", "left")
        .select(
            *SUPPLIER_MONTH,
            "label.*",
            "amt",
            first_time_flag.alias("first_time"),
            "top_items",
        )
    )
