"""Manual tag review: review sheets, priorities and supporting evidence."""

from __future__ import annotations

from functools import reduce
from math import inf
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    grouping,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from tapledger.codes import ITEM_KEY, WHISKY
from tapledger.functions.numbers import total
from tapledger.functions.text import character_runs, null_to_empty
from tapledger.operators.checks import build_count_report
from tapledger.operators.dictionary import reviewed, unreviewed
from tapledger.operators.graphs import connected_components
from tapledger.operators.masters import get_service_items
from tapledger.operators.ranking import max_by_weight
from tapledger.operators.scaling import prepare_lookup, materialize
from tapledger.settings import DEFAULT_SETTINGS, Settings

_WHISKY_TYPE = "09"

# Size ranges of the beer, soju and whisky products covered by reports.
_REPORTED_SIZES = [
    (-inf, 200),
    (330, 375),
    (473, 560),
    (640, 640),
    (700, 700),
    (1000, inf),
]

# (type, size) pairs for standard bottles of wine and rice wine, which no client reports on.
_EXEMPT_TYPE_SIZES = [("06", 750.0), ("04", 720.0), ("04", 900.0)]

# Queues in which the tagging model may request manual review.
_MANUAL_QUEUES = ("1", "2", "6")


def review_sheet(
    base: DataFrame, dictionary: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return each item key's confirmed ('OLD') or proposed ('NEW') tag, with the most common tag for its barcode.

    Tags that differ from the barcode's most common tag are flagged ``is_minor`` for closer review.
    """
    grouping_sets = [[*ITEM_KEY, "barcode"], [*ITEM_KEY, "type_cd"]]
    is_barcode = col("is_barcode")
    key_summary = (
        base.groupingSets(grouping_sets, *ITEM_KEY, "barcode", "type_cd")
        .agg(
            count("*").alias("lines"),
            F.sum("sup_amt").alias("amt"),
            (grouping("barcode") == 0).alias("is_barcode"),
        )
        .groupBy(*ITEM_KEY)
        .agg(
            total("amt", is_barcode).alias("amt"),
            null_to_empty(max_by_weight("barcode", "lines", is_barcode)).alias(
                "barcode"
            ),
            array_join(sort_array(collect_set("type_cd")), " ").alias("types"),
        )
    )
    confirmed_tags = reviewed(dictionary).select(
        *ITEM_KEY, col("item").alias("confirmed")
    )
    tagged_keys = materialize(
        key_summary.join(confirmed_tags, ITEM_KEY, "left")
        .join(proposals.select(*ITEM_KEY, "item"), ITEM_KEY, "left")
        .withColumn("item", coalesce("confirmed", "item"))
    )
    most_common_tags = (
        tagged_keys.filter(col("item").isNotNull())
        .groupBy("barcode", "item")
        .agg(count("*").alias("spellings"))
        .groupBy("barcode")
        .agg(max_by_weight("item", "spellings").alias("most_item"))
    )
    flags = {
        "old_new": when(col("confirmed").isNull(), "NEW").otherwise("OLD"),
        "is_minor": coalesce(col("item") != col("most_item"), lit(False)),
    }
    flagged = tagged_keys.join(
        prepare_lookup(most_common_tags), "barcode", "left"
    ).withColumns(flags)
    return flagged.select(
        *ITEM_KEY, "amt", "old_new", "item", "barcode", "most_item", "is_minor", "types"
    )


def filter_unconfirmed_rows(sheet: DataFrame) -> DataFrame:
    """Return the rows of a :func:`review_sheet` without a confirmed tag."""
    return sheet.filter(col("old_new") == "NEW")


def assign_review_priority(
    sheet: DataFrame, items: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each new row of a :func:`review_sheet` the first matching ``reason`` for manual review, if any."""
    size = col("item_sz")
    is_reported_size = reduce(
        or_,
        (size.between(min_size, max_size) for min_size, max_size in _REPORTED_SIZES),
    )
    is_exempt = reduce(
        or_,
        (
            (col("types") == type_code) & (size == bottle_size)
            for type_code, bottle_size in _EXEMPT_TYPE_SIZES
        ),
    )
    reason = (
        when(F.abs("amt") >= settings.urgent_amount, "amount")
        .when(is_reported_size, "size")
        .when(col("clean_nm").contains(settings.watched_word), "name")
        .when(col("group_cd") == WHISKY, "whisky_item")
        .when(col("types").contains(_WHISKY_TYPE), "whisky_type")
        .when(~is_exempt, "default")
    )
    with_item_group = filter_unconfirmed_rows(sheet).join(
        prepare_lookup(get_service_items(items, "trend").select("item", "group_cd")),
        "item",
        "left",
    )
    return with_item_group.select(
        *ITEM_KEY,
        "item",
        reason.alias("reason"),
        reason.isNotNull().alias("needs_check"),
    )


def review_counts(sheet: DataFrame, priorities: DataFrame) -> DataFrame:
    """Count item keys by review status and by whether they need manual review."""
    flagged = sheet.join(
        priorities.select(*ITEM_KEY, "needs_check"), ITEM_KEY, "left"
    ).fillna({"needs_check": False})
    return flagged.groupBy("old_new", "needs_check").agg(count("*").alias("cnt"))


def summarize_review_workload(sheet: DataFrame) -> DataFrame:
    """Count the unreviewed rows of a returned sheet by whether they were resolved automatically or manually."""
    is_manual = coalesce(
        col("category_idx").isin(*_MANUAL_QUEUES) & (col("predict_label") == "1"),
        lit(False),
    )
    conditions = {"auto": ~is_manual, "manual": is_manual, "total": lit(True)}
    return build_count_report(
        unreviewed(sheet),
        {name: (condition, lit(True)) for name, condition in conditions.items()},
    )


def find_unconfirmed_keys(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the month's distinct item keys without a confirmed tag."""
    return (
        base.select(*ITEM_KEY).distinct().join(reviewed(dictionary), ITEM_KEY, "anti")
    )


def categorize_by_keyword(item_keys: DataFrame, control_lists: DataFrame) -> DataFrame:
    """Assign each item key the category of the highest-priority keyword in its name, or '' if none matches.

    The keyword's first character is the blocking key: a name is compared only with keywords whose initial it contains.
    """
    keywords = control_lists.filter(
        (col("list_cd") == "keyword") & (col("code") != "") & col("val").isNotNull()
    ).select(
        col("code").substr(1, 1).alias("initial"),
        col("code").alias("keyword"),
        struct(col("seq").isNull().alias("is_unranked"), "seq", "val").alias("choice"),
    )
    name_characters = item_keys.select(
        *ITEM_KEY, explode_outer(character_runs(col("clean_nm"), 1)).alias("initial")
    )
    best_match = F.min(when(col("clean_nm").contains(col("keyword")), col("choice")))
    candidates = name_characters.join(
        prepare_lookup(keywords.distinct()), "initial", "left"
    )
    return candidates.groupBy(*ITEM_KEY).agg(
        null_to_empty(best_match["val"]).alias("category")
    )


def barcode_clusters(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cluster item keys that are transitively connected by shared barcodes.

    A cluster should represent one product, so ``tag_cnt`` above 1 indicates a wrong tag or barcode.
    The graph's nodes are barcodes, each linked to the smallest barcode of every item key that uses it.
    This avoids generating all pairs of item keys that share a barcode.
    """
    key_barcodes = materialize(
        base.select(*ITEM_KEY, nullif("barcode", lit("")).alias("barcode")).distinct()
    )
    key_nodes = key_barcodes.groupBy(*ITEM_KEY).agg(F.min("barcode").alias("node"))
    edges = key_barcodes.join(prepare_lookup(key_nodes), ITEM_KEY).select(
        "node", col("barcode").alias("neighbour")
    )
    members = materialize(
        key_nodes.join(prepare_lookup(connected_components(edges)), "node", "left")
        .join(reviewed(dictionary).select(*ITEM_KEY, "item"), ITEM_KEY, "left")
        .select(*ITEM_KEY, "item", coalesce("component", "node").alias("cluster"))
    )
    clusters = (
        members.filter(col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.min(struct(*ITEM_KEY)).alias("root"),
            count("*").alias("keys"),
            count_distinct("item").alias("tags"),
        )
    )
    return members.join(prepare_lookup(clusters), "cluster", "left").select(
        *ITEM_KEY,
        coalesce("root.clean_nm", "clean_nm").alias("root_nm"),
        coalesce("root.item_sz", "item_sz").alias("root_sz"),
        coalesce("keys", lit(1)).alias("key_cnt"),
        coalesce("tags", col("item").isNotNull().cast("long")).alias("tag_cnt"),
    )
