"""Maintain the dictionary that maps item keys (cleaned name and size) to products, and tag invoice lines with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lpad,
    nullif,
    struct,
    when,
)

from tapledger.codes import ITEM_KEY, ON_PREMISE_CHANNEL, REVIEWED, UNREVIEWED
from tapledger.functions.numbers import count_percent
from tapledger.functions.text import is_plain_decimal, null_to_empty, plain_decimal
from tapledger.operators.checks import (
    union_old_and_new,
    build_count_report,
    find_duplicate_keys,
)
from tapledger.operators.ranking import max_by_weight
from tapledger.operators.scaling import (
    fits_broadcast,
    prepare_lookup,
    materialize,
    union_by_name,
)

DICTIONARY_COLUMNS = [
    *ITEM_KEY,
    "item",
    "saw",
    "wr_dt",
    "barcode",
    "type_cd",
    "item_up",
    "amt",
]

# These columns fully determine a line's tag: lines with the same values get the same tag.
_TAGGING_KEY = ["sup_rgno", "byr_rgno", *ITEM_KEY]


def reviewed(dictionary: DataFrame) -> DataFrame:
    """Return the rows whose tag has been manually confirmed."""
    return dictionary.filter(col("saw") != UNREVIEWED)


def unreviewed(dictionary: DataFrame) -> DataFrame:
    """Return the rows pending manual review."""
    return dictionary.filter(col("saw") == UNREVIEWED)


def tag_candidates(base: DataFrame, dictionary: DataFrame, month: str) -> DataFrame:
    """Return one row per item key in the month, with the attributes used for tagging and its review status.

    Barcode and type are chosen by distinct supplier count, so that one large supplier's error
    cannot dominate. A type equal to the channel code is a misparsed channel and is ignored.
    """
    totals = base.groupBy(*ITEM_KEY).agg(
        F.sum("sup_amt").alias("amt"), avg("item_up").alias("item_up")
    )
    supplier_codes = base.withColumn(
        "type_cd", nullif("type_cd", lit(ON_PREMISE_CHANNEL))
    ).unpivot([*ITEM_KEY, "sup_rgno"], ["barcode", "type_cd"], "field", "code")
    most_common_codes = (
        supplier_codes.filter(col("code").isNotNull())
        .groupBy(*ITEM_KEY, "field", "code")
        .agg(count_distinct("sup_rgno").alias("votes"))
        .groupBy(*ITEM_KEY)
        .agg(
            *(
                max_by_weight("code", "votes", col("field") == name).alias(name)
                for name in ("barcode", "type_cd")
            )
        )
    )
    is_new = col("saw").isNull()
    return (
        totals.join(most_common_codes, ITEM_KEY, "left")
        .join(dictionary.select(*ITEM_KEY, "saw", "wr_dt"), ITEM_KEY, "left")
        .select(
            *ITEM_KEY,
            "amt",
            "item_up",
            null_to_empty("barcode").alias("barcode"),
            null_to_empty("type_cd").alias("type_cd"),
            is_new.alias("is_new"),
            coalesce("saw", lit(UNREVIEWED)).alias("saw"),
            when(is_new, month).otherwise(null_to_empty("wr_dt")).alias("wr_dt"),
        )
    )


def candidate_counts(candidates: DataFrame) -> DataFrame:
    """Count the month's total, reviewed and unreviewed item keys."""
    is_unreviewed = col("saw") == UNREVIEWED
    all_rows = lit(True)
    conditions = {
        "total": all_rows,
        "reviewed": ~is_unreviewed,
        "unreviewed": is_unreviewed,
    }
    return build_count_report(
        candidates,
        {label: (condition, all_rows) for label, condition in conditions.items()},
    )


def find_new_keys(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the month's item keys that are missing from the dictionary."""
    return base.select(*ITEM_KEY).distinct().join(dictionary, ITEM_KEY, "anti")


def _has_valid_key() -> Column:
    return coalesce(
        col("clean_nm").isNotNull() & is_plain_decimal(col("item_sz")), lit(False)
    )


def filter_valid_key_rows(sheet: DataFrame) -> DataFrame:
    """Keep tag sheet rows with a valid item key and cast the size to double. An empty name is valid."""
    return sheet.filter(_has_valid_key()).withColumn(
        "item_sz", col("item_sz").try_cast("double")
    )


def extract_sheet_tags(sheet: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Return the minimum tag per item key on a sheet, considering only tags in ``items`` if it is given."""
    valid_rows = filter_valid_key_rows(sheet)
    if items is None:
        tagged = valid_rows.filter(col("item") != "")
    else:
        tagged = valid_rows.join(prepare_lookup(items.select("item")), "item", "semi")
    return tagged.groupBy(*ITEM_KEY).agg(F.min("item").alias("item"))


def sheet_findings(sheet: DataFrame, base: DataFrame, items: DataFrame) -> DataFrame:
    """Validate a reviewed tag sheet and return one row per finding, or no rows if it is valid.

    The sheet must have exactly one row per item key in the month, with a tag that exists in the item master.
    """

    def to_findings(
        df: DataFrame, check_name: str, count_col: str, *columns: str
    ) -> DataFrame:
        return df.select(
            lit(check_name).alias("check_nm"), *columns, col(count_col).alias("cnt")
        )

    sheet_keys = sheet.select(
        when(_has_valid_key(), col("clean_nm")).alias("clean_nm"),
        when(_has_valid_key(), col("item_sz").try_cast("double")).alias("item_sz"),
        (null_to_empty("item") != "").alias("has_tag"),
    )
    key_counts = materialize(
        union_by_name(sheet_keys, base.select(*ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(
            count("has_tag").alias("rows"),
            count_if("has_tag").alias("tags"),
            count_if(col("has_tag").isNull()).alias("lines"),
        )
    )
    is_valid_key = col("clean_nm").isNotNull()
    is_traded = col("lines") > 0
    row_count_diff = key_counts.agg(
        (F.sum("rows") - count_if(is_traded)).alias("rows")
    ).filter(col("rows") != 0)
    tag_counts = sheet.groupBy(null_to_empty("item").alias("item")).agg(
        count("*").alias("rows")
    )
    return union_by_name(
        to_findings(row_count_diff, "row_count", "rows"),
        to_findings(key_counts.filter(~is_valid_key), "bad_key", "rows"),
        to_findings(
            key_counts.filter(is_valid_key & (col("rows") > 1)),
            "repeated_key",
            "rows",
            *ITEM_KEY,
        ),
        to_findings(
            tag_counts.join(items, "item", "anti"), "unknown_item", "rows", "item"
        ),
        to_findings(
            key_counts.filter(is_traded & (col("tags") == 0)),
            "untagged_key",
            "lines",
            *ITEM_KEY,
        ),
    ).select("check_nm", *ITEM_KEY, "item", "cnt")


def normalise_sheet(sheet: DataFrame) -> DataFrame:
    """Convert a reviewed sheet to the dictionary schema. Spreadsheets turn numbers into text and drop leading zeros."""
    liquor_type = col("type_cd")
    typed = filter_valid_key_rows(sheet).withColumns(
        {
            "item_up": plain_decimal(col("item_up")),
            "amt": plain_decimal(col("amt")),
            "saw": coalesce("saw", lit(REVIEWED)),
            "type_cd": when(
                length(liquor_type) == 1, lpad(liquor_type, 2, "0")
            ).otherwise(liquor_type),
        }
    )
    return typed.select(*DICTIONARY_COLUMNS).fillna("").distinct()


def merge_dictionary(dictionary: DataFrame, sheet: DataFrame) -> DataFrame:
    """Upsert the sheet into the dictionary by item key, flagging keys with differing sheet rows as ``conflict``."""
    updates = normalise_sheet(sheet)
    unchanged = dictionary.select(*DICTIONARY_COLUMNS).join(
        filter_valid_key_rows(sheet).select(*ITEM_KEY).distinct(), ITEM_KEY, "anti"
    )
    conflicts = find_duplicate_keys(updates, ITEM_KEY).select(
        *ITEM_KEY, lit(True).alias("conflict")
    )
    merged = union_by_name(
        updates.join(prepare_lookup(conflicts), ITEM_KEY, "left").withColumn(
            "origin", lit("review")
        ),
        unchanged.withColumn("origin", lit("kept")),
    )
    return merged.fillna({"conflict": False}).select(
        *DICTIONARY_COLUMNS, "origin", "conflict"
    )


def summarize_review_progress(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows per review status in two dictionary versions, with percentages of the ``after`` total."""
    counts = materialize(
        union_old_and_new(before, after, "saw")
        .groupBy("saw")
        .agg(
            count_if(~col("is_new")).alias("before_cnt"),
            count_if("is_new").alias("after_cnt"),
        )
    )
    return counts.withColumn("whole", counts.agg(F.sum("after_cnt")).scalar()).select(
        "saw",
        (col("saw") != UNREVIEWED).alias("reviewed"),
        "before_cnt",
        "after_cnt",
        (col("after_cnt") - col("before_cnt")).alias("gap"),
        count_percent(col("before_cnt"), col("whole")).alias("before_pct"),
        count_percent(col("after_cnt"), col("whole")).alias("after_pct"),
    )


def tag_lines(
    base: DataFrame, dictionary: DataFrame, items: DataFrame, master: DataFrame
) -> DataFrame:
    """Tag each line with its product (``item``) and record the deciding rule in ``status``.

    The dictionary lookup runs first. Item keys that map to different products by province are then
    resolved using the buyer's province ('area') or left 'ambiguous'. Finally, known supplier-specific
    errors are corrected ('override').
    """
    tags = dictionary.select(*ITEM_KEY, "item")
    retag_rules = prepare_lookup(
        items.filter(col("retag").isNotNull()).select("item", "retag")
    )
    overrides = prepare_lookup(
        items.filter(col("sup_fix").isNotNull()).select("item", "sup_fix")
    )
    provinces = master.select(
        col("com_rgno").alias("byr_rgno"), struct("addr1").alias("buyer")
    )
    if not fits_broadcast(provinces):
        # Few lines need a province. Pre-filtering the master to their buyers can avoid shuffling all lines.
        ambiguous_lines = base.join(
            prepare_lookup(tags.join(retag_rules, "item", "semi")), ITEM_KEY, "semi"
        )
        provinces = provinces.join(
            ambiguous_lines.select("byr_rgno").distinct(), "byr_rgno", "semi"
        )
    lines = (
        base.join(prepare_lookup(tags), ITEM_KEY, "left")
        .join(retag_rules, "item", "left")
        .join(prepare_lookup(provinces), "byr_rgno", "left")
    )

    is_ambiguous = col("retag").isNotNull()
    is_resolved = is_ambiguous & col("buyer").isNotNull()
    is_in_area = array_contains("retag.provinces", col("buyer.addr1"))
    area_item = when(is_in_area, col("retag.item_in")).otherwise(col("retag.item_out"))
    status = (
        when(is_resolved, "area")
        .when(is_ambiguous, "ambiguous")
        .when(col("item").isNull(), "untagged")
    )
    resolved = lines.withColumns(
        {
            "item": when(is_resolved, area_item).otherwise(col("item")),
            "status": status.otherwise("dictionary"),
        }
    )

    override_keys = ["sup_rgno", *ITEM_KEY]
    has_override = struct(*override_keys) == struct(
        *(f"sup_fix.{name}" for name in override_keys)
    )
    return resolved.join(overrides, "item", "left").select(
        *base.columns,
        when(has_override, col("sup_fix.item")).otherwise(col("item")).alias("item"),
        when(has_override, "override").otherwise(col("status")).alias("status"),
    )


def get_assigned_tags(tagged_lines: DataFrame) -> DataFrame:
    """Return the tag that :func:`tag_lines` assigned to each combination of supplier, buyer and item key."""
    return tagged_lines.select(*_TAGGING_KEY, "item").distinct()


def tag_moves(old_tags: DataFrame, tagged_lines: DataFrame) -> DataFrame:
    """Count lines, item keys and buyers, and sum the amount, for each pair of old and new tag.

    ``old_tags`` is the output of :func:`get_assigned_tags`. Missing tags appear as empty strings.
    Invoice and line numbers are not unique, so the two sides are matched on the tagging key instead.
    This takes one aggregation and no join, and counts each line exactly once.
    """
    tag_pairs = (
        union_by_name(
            old_tags.withColumnRenamed("item", "old_item"),
            tagged_lines.withColumn("is_line", lit(True)),
        )
        .groupBy(*_TAGGING_KEY)
        .agg(
            F.min("old_item").alias("old_item"),
            F.min("item").alias("new_item"),
            count("is_line").alias("line_cnt"),
            F.sum("sup_amt").alias("amt"),
        )
        .filter(col("line_cnt") > 0)
    )
    return tag_pairs.groupBy(
        *(null_to_empty(name).alias(name) for name in ("old_item", "new_item"))
    ).agg(
        F.sum("line_cnt").alias("line_cnt"),
        count_distinct(*ITEM_KEY).alias("key_cnt"),
        count_distinct("byr_rgno").alias("byr_cnt"),
        F.sum("amt").alias("amt"),
    )
