"""Lists maintained from month to month: wholesalers, retailers and non-liquor suppliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from tapledger.codes import SUPPLIER_MONTH
from tapledger.functions.item_text import is_notation_line
from tapledger.functions.months import shift_month
from tapledger.functions.text import null_to_empty
from tapledger.operators.extraction import filter_liquor_lines_by_exclusion
from tapledger.operators.masters import get_list_codes
from tapledger.operators.ranking import listed
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name

EXCLUSION_LISTS = ("non_liquor", "cleared_item")

# Placeholders that users enter in the supplier exclusion list when there are no suppliers to add.
_PLACEHOLDER_IDS = ("", "0")
_SAMPLE_TEXTS = 3


def _classify_change(was_listed: Column, is_listed: Column) -> Column:
    return (
        when(was_listed & is_listed, "kept")
        .when(is_listed, "added")
        .when(was_listed, "removed")
    )


def get_current_entries(changes: DataFrame) -> DataFrame:
    """Return a list's current entries by dropping the rows whose ``outcome`` is 'removed'."""
    return changes.filter(col("outcome") != "removed").drop("outcome")


def get_initial_vendors(lists: DataFrame) -> DataFrame:
    """Return the wholesalers known before the first month, with a null ``since_ym``."""
    return get_list_codes(lists, "vendor", column="rgno").withColumn(
        "since_ym", lit(None).cast("string")
    )


def extend_vendors(vendors: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Merge liquor suppliers into the wholesaler list with their first-seen month. Entries are never removed."""
    entries = union_by_name(
        vendors.select("rgno", "since_ym"),
        suppliers.select("sup_rgno", "wr_dt").toDF("rgno", "since_ym"),
    )
    return entries.groupBy("rgno").agg(
        nullif(F.min(null_to_empty("since_ym")), lit("")).alias("since_ym")
    )


def get_monthly_vendor_snapshots(
    vendors: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return a snapshot of the wholesaler list as of each month."""
    vendor_months = vendors.withColumn("wr_dt", explode(lit(list(months))))
    return vendor_months.filter(
        col("since_ym").isNull() | (col("since_ym") <= col("wr_dt"))
    )


def retailer_changes(
    retailers: DataFrame,
    vendors: DataFrame,
    on_premise: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Compute monthly retailer list changes: add buyers and permanently remove those that become wholesalers.

    A company's first purchase and the month it became a wholesaler determine its whole history, so all
    months come from one aggregation instead of one pass per month.
    """
    events = union_by_name(
        retailers.select("rgno", lit(0).alias("joined")),
        on_premise.select(
            col("byr_rgno").alias("rgno"), col("wr_dt").cast("int").alias("joined")
        ),
        vendors.select(
            "rgno",
            greatest(col("since_ym").cast("int"), lit(int(months[0]))).alias("left"),
        ),
    )
    intervals = events.groupBy("rgno").agg(
        F.min("joined").alias("joined"), F.min("left").alias("left")
    )

    def is_listed(month: Column) -> Column:
        return (col("joined") <= month) & (col("left").isNull() | (month < col("left")))

    month_pairs = [
        struct(lit(int(prev_month)).alias("before"), lit(month).alias("wr_dt"))
        for prev_month, month in zip(["0", *months], months)
    ]
    outcome = _classify_change(
        is_listed(col("before")), is_listed(col("wr_dt").cast("int"))
    )
    changes = intervals.select("*", inline(array(*month_pairs))).select(
        "wr_dt", "rgno", outcome.alias("outcome")
    )
    return changes.filter(col("outcome").isNotNull())


def count_list_changes(changes: DataFrame) -> DataFrame:
    """Count the list entries kept, added and removed in each month."""
    counts = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("kept", "added", "removed")
    )
    return changes.groupBy("wr_dt").agg(*counts)


def _count_pending_sales(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Count the lines in liquor notation per month, excluded supplier and uncleared item text."""
    return (
        lines.join(
            prepare_lookup(get_list_codes(lists, "non_liquor", column="sup_rgno")),
            "sup_rgno",
            "semi",
        )
        .groupBy(*SUPPLIER_MONTH, "item_nm")
        .agg(count_if(is_notation_line()).alias("line_cnt"))
        .filter(col("line_cnt") > 0)
        .join(
            prepare_lookup(get_list_codes(lists, "cleared_item", column="item_nm")),
            "item_nm",
            "anti",
        )
    )


def exclusion_review_items(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Return excluded suppliers' uncleared item texts that match the liquor notation and so may be liquor."""
    by_text = _count_pending_sales(lines, lists).groupBy("wr_dt", "item_nm")
    return by_text.agg(F.sum("line_cnt").alias("line_cnt"), count("*").alias("sup_cnt"))


def compute_exclusion_list_changes(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Apply the review decisions in 'liquor_item' and 'non_liquor_add' to the two exclusion lists.

    A supplier is no longer excluded if one of its pending item texts is confirmed as liquor; other pending
    texts are cleared. Newly excluded suppliers are added, and all items they sold are cleared.
    """

    def build_actions(
        df: DataFrame, list_name: str, code_column: str, action: str
    ) -> DataFrame:
        return df.select(
            lit(list_name).alias("list_cd"),
            col(code_column).alias("code"),
            lit(action).alias("action"),
        )

    pending = materialize(_count_pending_sales(lines, lists))
    liquor_texts = prepare_lookup(
        get_list_codes(lists, "liquor_item", column="item_nm")
    )
    to_exclude = lists.filter(col("list_cd") == "non_liquor_add")
    placeholder_lists = prepare_lookup(
        to_exclude.filter(col("code").isin(*_PLACEHOLDER_IDS)).select("list_cd")
    )
    excluded_lines = lines.join(
        prepare_lookup(to_exclude.select(col("code").alias("sup_rgno"))),
        "sup_rgno",
        "semi",
    )
    actions = union_by_name(
        lists.filter(col("list_cd").isin(*EXCLUSION_LISTS)).select(
            "list_cd", "code", lit("keep").alias("action")
        ),
        build_actions(
            pending.join(liquor_texts, "item_nm", "semi"),
            "non_liquor",
            "sup_rgno",
            "release",
        ),
        build_actions(
            to_exclude.join(placeholder_lists, "list_cd", "anti"),
            "non_liquor",
            "code",
            "add",
        ),
        build_actions(
            pending.join(liquor_texts, "item_nm", "anti"),
            "cleared_item",
            "item_nm",
            "add",
        ),
        build_actions(
            excluded_lines.filter(col("item_nm").isNotNull()),
            "cleared_item",
            "item_nm",
            "add",
        ),
    )
    was_listed, is_released, is_added = (
        bool_or(col("action") == action) for action in ("keep", "release", "add")
    )
    return actions.groupBy("list_cd", "code").agg(
        _classify_change(was_listed, is_added | (was_listed & ~is_released)).alias(
            "outcome"
        )
    )


def shift_to_next_month(df: DataFrame) -> DataFrame:
    """Shift ``wr_dt`` forward by one month for month-over-month comparisons."""
    return df.withColumn("wr_dt", shift_month("wr_dt", 1))


def find_absent_supplier_rows(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return rows whose supplier is missing from that month's ``suppliers``, skipping months with no suppliers."""
    comparable = df.join(
        prepare_lookup(suppliers.select("wr_dt").distinct()), "wr_dt", "semi"
    )
    return comparable.join(prepare_lookup(suppliers), SUPPLIER_MONTH, "anti")


def new_supplier_samples(
    lines: DataFrame, suppliers: DataFrame, lists: DataFrame
) -> DataFrame:
    """Return sample item texts for each potential new liquor supplier, so a reviewer can identify its business."""
    new_supplier_lines = find_absent_supplier_rows(
        filter_liquor_lines_by_exclusion(lines, lists), shift_to_next_month(suppliers)
    )
    position = row_number().over(Window.partitionBy(*SUPPLIER_MONTH).orderBy("item_nm"))
    return (
        new_supplier_lines.select(*SUPPLIER_MONTH, "item_nm")
        .distinct()
        .withColumn("position", position)
        .filter(col("position") <= _SAMPLE_TEXTS)
        .groupBy(*SUPPLIER_MONTH)
        .agg(listed(col("item_nm"), "position").alias("item_texts"))
    )
