"""Detect suppliers that dropped out of the liquor data and track their buyers.

A supplier is *missing* in a month if it had liquor lines in the previous calendar month and has
none in the current one. Its previous-month buyers are its *orphans*. If they switch to other suppliers,
market coverage is preserved; if they also drop out, market shares shift artificially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tapledger.codes import BUYER_MONTH, ITEM_KEY, SUPPLIER_MONTH
from tapledger.functions.item_text import without_first_field
from tapledger.functions.months import add_months, shift_month
from tapledger.functions.numbers import total
from tapledger.functions.text import null_to_empty, to_yn_flag
from tapledger.operators.masters import get_service_items
from tapledger.operators.ranking import (
    max_by_weight,
    listed,
    with_rank,
    top_n_with_ties,
)
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name
from tapledger.operators.trader_lists import (
    find_absent_supplier_rows,
    shift_to_next_month,
)

_TOP_TEXTS = 3
_TOP_LOSSES = 5
_DRILLDOWN_TEXTS = 10

# A buyer is treated as a chain if both its item name count and its missing supplier count exceed this threshold.
_CHAIN_BREADTH = 8
_POOL_MONTH = ["wr_dt", "pool"]


def _shift_to_previous_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("wr_dt", shift_month("wr_dt", -1))


def _get_orphan_purchases(orphans: DataFrame, liquor: DataFrame) -> DataFrame:
    """Return orphans' liquor lines from all suppliers, with ``period`` 'prev' (previous month) or 'now' (current)."""
    periods = create_map(
        lit("prev"), shift_month("wr_dt", -1), lit("now"), col("wr_dt")
    )
    buyer_periods = orphans.select(
        *BUYER_MONTH, explode(periods).alias("period", "bought_in")
    ).distinct()
    return liquor.withColumnRenamed("wr_dt", "bought_in").join(
        prepare_lookup(buyer_periods), ["bought_in", "byr_rgno"]
    )


def orphaned_buyers(liquor: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sum each missing supplier's previous-month sales per buyer (``amt``), dated to the month it is missing."""
    last_active_months = _shift_to_previous_month(
        find_absent_supplier_rows(shift_to_next_month(suppliers), suppliers)
    )
    return shift_to_next_month(
        liquor.join(prepare_lookup(last_active_months), SUPPLIER_MONTH, "semi")
        .groupBy(*SUPPLIER_MONTH, "byr_rgno")
        .agg(F.min("sup_nm").alias("sup_nm"), F.sum("sup_amt").alias("amt"))
    )


def _with_buyer_purchases(orphans: DataFrame, liquor: DataFrame) -> DataFrame:
    """Add each orphan's name and its previous (``before``) and current (``now``) month's spend, null if none."""
    is_previous = col("period") == "prev"
    buyer_totals = (
        _get_orphan_purchases(orphans, liquor)
        .groupBy(*BUYER_MONTH)
        .agg(
            null_to_empty(F.min(when(is_previous, col("byr_nm")))).alias("byr_nm"),
            F.sum(when(is_previous, col("sup_amt"))).alias("before"),
            F.sum(when(~is_previous, col("sup_amt"))).alias("now"),
        )
    )
    return orphans.join(buyer_totals, BUYER_MONTH, "left")


def build_missing_supplier_report(
    orphans: DataFrame, liquor: DataFrame, lines: DataFrame
) -> DataFrame:
    """Report each missing supplier and how much of its buyers' spend is still covered by the data.

    A supplier that still appears in the raw ``lines`` has only changed its item name format.
    """
    raw_buyers = lines.select(*BUYER_MONTH).distinct().withColumn("buys", lit(True))
    raw_suppliers = (
        lines.select(*SUPPLIER_MONTH).distinct().withColumn("supplies", lit(True))
    )
    metrics = {
        "prev_amt": total("amt"),
        "byr_cnt": count("byr_rgno"),
        "byr_prev_amt": total("before"),
        "byr_now_amt": total("now"),
        "byr_now_cnt": count("now"),
        "byr_raw_cnt": count("buys"),
    }
    per_supplier = (
        _with_buyer_purchases(orphans, liquor)
        .join(raw_buyers, BUYER_MONTH, "left")
        .groupBy(*SUPPLIER_MONTH)
        .agg(
            F.min("sup_nm").alias("sup_nm"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    return per_supplier.join(raw_suppliers, SUPPLIER_MONTH, "left").select(
        *SUPPLIER_MONTH,
        "sup_nm",
        to_yn_flag(col("supplies")).alias("in_raw"),
        *metrics,
        try_divide("byr_now_amt", "byr_prev_amt").alias("amt_ratio"),
        try_divide("byr_now_cnt", "byr_cnt").alias("cnt_ratio"),
    )


def _get_chain_links(links: DataFrame, purchases: DataFrame) -> DataFrame:
    """Filter the links between missing suppliers and buyers to those where the buyer is a chain."""
    item_counts = purchases.groupBy(*BUYER_MONTH).agg(count("*").alias("texts"))
    supplier_counts = links.groupBy(*BUYER_MONTH).agg(count("*").alias("suppliers"))
    chains = item_counts.join(supplier_counts, BUYER_MONTH).filter(
        least("texts", "suppliers") > _CHAIN_BREADTH
    )
    return links.join(prepare_lookup(chains), BUYER_MONTH, "semi")


def _assign_pools(chain_links: DataFrame) -> DataFrame:
    """Assign each supplier a ``pool`` key: a 128-bit hash of its set of chain buyers."""
    hash_parts = [
        bit_xor(xxhash64(lit(part), "byr_rgno")).alias(part) for part in ("high", "low")
    ]
    return chain_links.groupBy(*SUPPLIER_MONTH).agg(struct(*hash_parts).alias("pool"))


def _aggregate_member_purchases(
    purchases: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum the purchases of the buyers in ``members`` by ``keys``, period and item name."""
    return (
        purchases.join(prepare_lookup(members), BUYER_MONTH)
        .groupBy(*keys, "period", "item_nm")
        .agg(F.sum("amt").alias("amt"))
    )


def _add_pool_totals(
    own: DataFrame, pools: DataFrame, pool_totals: DataFrame
) -> DataFrame:
    """Add pool totals to each supplier's non-chain totals (``own``) for every item that could rank in the top N.

    The candidates are all non-chain items and the pool's top items. A top pool item's total can only drop
    if its non-chain amount is negative (net returns), so each negative item adds one more pool candidate.
    """
    keys = [*SUPPLIER_MONTH, "period", "item_nm"]
    negative_counts = own.filter(col("amt") < 0).groupBy(*SUPPLIER_MONTH).count()
    ranks = sequence(lit(1), zeroifnull("count").cast("int") + _TOP_TEXTS)
    candidate_ranks = pools.join(negative_counts, SUPPLIER_MONTH, "left").withColumn(
        "place", explode(ranks)
    )
    top_pool_items = candidate_ranks.join(
        with_rank(pool_totals, [*_POOL_MONTH, "period"], "amt"), [*_POOL_MONTH, "place"]
    )
    return (
        union_by_name(own, top_pool_items.select(*keys))
        .groupBy(*keys)
        .agg(total("amt").alias("own_amt"))
        .join(prepare_lookup(pools), SUPPLIER_MONTH, "left")
        .join(prepare_lookup(pool_totals), [*_POOL_MONTH, "period", "item_nm"], "left")
        .select(*keys, (col("own_amt") + zeroifnull("amt")).alias("amt"))
    )


def missing_supplier_items(orphans: DataFrame, liquor: DataFrame) -> DataFrame:
    """Return the top three items by amount for each missing supplier's buyers, in the previous and current month.

    A chain can be an orphan of many suppliers. To limit join fan-out, chain purchases are aggregated once
    per distinct set of chains, and only the top-N candidates are replicated per supplier.
    """
    links = orphans.select(*SUPPLIER_MONTH, "byr_rgno")
    by_buyer = _get_orphan_purchases(orphans, liquor).groupBy(
        *BUYER_MONTH, "period", "item_nm"
    )
    purchases = materialize(by_buyer.agg(F.sum("sup_amt").alias("amt")))
    chain_links = materialize(_get_chain_links(links, purchases))
    pools = _assign_pools(chain_links)
    members = chain_links.join(pools, SUPPLIER_MONTH).drop("sup_rgno").distinct()
    non_chain_totals = materialize(
        _aggregate_member_purchases(
            purchases, links.join(chain_links, links.columns, "anti"), SUPPLIER_MONTH
        )
    )
    totals = _add_pool_totals(
        non_chain_totals,
        pools,
        materialize(_aggregate_member_purchases(purchases, members, _POOL_MONTH)),
    )
    return top_n_with_ties(totals, [*SUPPLIER_MONTH, "period"], "amt", _TOP_TEXTS)


def vanished_buyers(orphans: DataFrame, liquor: DataFrame) -> DataFrame:
    """Return orphans with no liquor lines in the current month, with their previous-month spend (``prev_amt``)."""
    inactive = _with_buyer_purchases(orphans, liquor).filter(
        col("before").isNotNull() & col("now").isNull()
    )
    return inactive.select(
        *SUPPLIER_MONTH, "byr_rgno", "byr_nm", col("before").alias("prev_amt")
    )


def lost_buyers(vanished: DataFrame) -> DataFrame:
    """Rank each missing supplier's :func:`vanished_buyers` by previous-month spend."""
    return with_rank(vanished, SUPPLIER_MONTH, "prev_amt")


def last_lines_of(vanished: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the invoice lines of the :func:`vanished_buyers` in their last active month."""
    return lines.join(
        prepare_lookup(_shift_to_previous_month(vanished.select(*BUYER_MONTH))),
        BUYER_MONTH,
        "semi",
    )


def _list_agg_if(condition: Column, text: Column, name: str) -> Column:
    return listed(when(condition, text), "place", name)


def lost_buyer_population(
    vanished: DataFrame, base: DataFrame, dictionary: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum the lost spend on reported products per missing supplier, and list the top buyers and products."""
    reported_items = prepare_lookup(
        get_service_items(items, "area", "trend", "matrix").select("item")
    )
    purchases = (
        last_lines_of(vanished, base)
        .join(
            prepare_lookup(
                dictionary.select(*ITEM_KEY, "item").join(
                    reported_items, "item", "semi"
                )
            ),
            ITEM_KEY,
        )
        .groupBy(*BUYER_MONTH, "item")
        .agg(F.sum("sup_amt").alias("amt"))
    )
    names = create_map(lit(False), col("byr_nm"), lit(True), col("item"))
    partition_cols = [*SUPPLIER_MONTH, "is_item"]
    is_item = col("is_item")
    totals_by_name = materialize(
        vanished.join(shift_to_next_month(purchases), BUYER_MONTH)
        .select(*SUPPLIER_MONTH, "amt", explode(names).alias("is_item", "name"))
        .groupBy(*partition_cols, "name")
        .agg(F.sum("amt").alias("amt"))
    )
    label = concat_ws(" : ", "name", col("amt").cast("long").cast("string"))
    top_lists = (
        top_n_with_ties(totals_by_name, partition_cols, "amt", _TOP_LOSSES)
        .groupBy(*SUPPLIER_MONTH)
        .agg(
            _list_agg_if(~is_item, label, "name").alias("top_buyers"),
            _list_agg_if(is_item, label, "name").alias("top_items"),
        )
    )
    amounts = (
        union_by_name(vanished, totals_by_name)
        .groupBy(*SUPPLIER_MONTH)
        .agg(total("amt", is_item).alias("pop_amt"))
    )
    return amounts.join(top_lists, SUPPLIER_MONTH, "left").fillna("")


def missing_supplier_overview(
    report: DataFrame,
    top_items: DataFrame,
    ranked_lost_buyers: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Combine all findings into one row per missing supplier, so a reviewer can decide whether to request its invoices.

    The arguments are the outputs of :func:`build_missing_supplier_report`, :func:`missing_supplier_items`,
    :func:`lost_buyers` and :func:`lost_buyer_population`.
    """
    display_name = without_first_field(col("item_nm"))
    is_previous = col("period") == "prev"
    item_lists = top_items.groupBy(*SUPPLIER_MONTH).agg(
        _list_agg_if(is_previous, display_name, "item_nm").alias("prev_items"),
        _list_agg_if(~is_previous, display_name, "item_nm").alias("now_items"),
    )
    lost_buyer_names = (
        ranked_lost_buyers.filter(col("place") <= _TOP_LOSSES)
        .groupBy(*SUPPLIER_MONTH)
        .agg(listed(col("byr_nm"), "place").alias("lost_names"))
    )
    return (
        report.join(item_lists, SUPPLIER_MONTH, "left")
        .join(lost_buyer_names, SUPPLIER_MONTH, "left")
        .join(population, SUPPLIER_MONTH, "left")
        .fillna(
            "", ["prev_items", "now_items", "lost_names", "top_buyers", "top_items"]
        )
        .fillna(0, ["pop_amt"])
    )


def get_supplier_buyers(base: DataFrame, supplier: str) -> DataFrame:
    """Return the distinct buyers on a supplier's base lines."""
    return materialize(
        base.filter(col("sup_rgno") == supplier).select("byr_rgno").distinct()
    )


def supplier_drilldown(
    buyers: DataFrame, liquor: DataFrame, lines: DataFrame, supplier: str, month: str
) -> DataFrame:
    """Classify a supplier's previous-month ``buyers`` as 'stayed', 'moved', 'raw_only' or 'lost' in ``month``."""
    is_current = col("wr_dt") == month
    is_previous = col("wr_dt") == add_months(month, -1)
    buyers = prepare_lookup(buyers)
    buyer_totals = (
        liquor.filter(is_current | is_previous)
        .join(buyers, "byr_rgno", "semi")
        .groupBy(*BUYER_MONTH, "sup_rgno")
        .agg(F.sum("sup_amt").alias("amt"))
        .groupBy("byr_rgno")
        .agg(
            total("amt", is_previous).alias("prev_amt"),
            total("amt", is_current).alias("now_amt"),
            max_by_weight("sup_rgno", "amt", is_current).alias("main_sup"),
            bool_or(is_current & (col("sup_rgno") == supplier)).alias("stayed"),
        )
    )
    raw_buyers = (
        lines.filter(is_current)
        .select("byr_rgno")
        .join(buyers, "byr_rgno", "semi")
        .distinct()
    )
    status = (
        when(col("stayed"), "stayed")
        .when(col("main_sup").isNotNull(), "moved")
        .when(col("buys"), "raw_only")
        .otherwise("lost")
    )
    buyer_activity = buyer_totals.join(
        raw_buyers.withColumn("buys", lit(True)), "byr_rgno", "left"
    )
    return buyer_activity.select(
        "byr_rgno", status.alias("status"), "prev_amt", "now_amt", "main_sup"
    )


def drilldown_items(
    buyers: DataFrame, liquor: DataFrame, lines: DataFrame, supplier: str, month: str
) -> DataFrame:
    """Return the top items per ``view``, to show whether a supplier stopped selling or changed its item name format.

    'sold_before' covers its previous-month liquor sales, 'sold_now' its current-month lines in the raw
    feed, and 'bought_now' the current-month liquor purchases of its ``buyers`` from any supplier.
    """
    is_current = col("wr_dt") == month
    is_supplier = col("sup_rgno") == supplier
    views = {
        "sold_before": liquor.filter(
            is_supplier & (col("wr_dt") == add_months(month, -1))
        ),
        "sold_now": lines.filter(is_supplier & is_current & col("item_nm").isNotNull()),
        "bought_now": liquor.filter(is_current).join(
            prepare_lookup(buyers), "byr_rgno", "semi"
        ),
    }
    combined = union_by_name(
        *(
            df.select(lit(name).alias("view"), "item_nm", "sup_amt")
            for name, df in views.items()
        )
    )
    item_totals = combined.groupBy("view", "item_nm").agg(
        count("*").alias("line_cnt"), total("sup_amt").alias("amt")
    )
    return top_n_with_ties(item_totals, ["view"], "amt", _DRILLDOWN_TEXTS)
