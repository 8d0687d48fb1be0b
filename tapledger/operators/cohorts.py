"""Retailer cohort selection and each retailer's share of the cohort's purchases by province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tapledger.codes import BEER, BUYER_MONTH, SOJU
from tapledger.functions.numbers import (
    PUBLISHED_DECIMAL_TYPE,
    half_away_from_zero,
    percent,
    total,
)
from tapledger.functions.text import remove_substrings
from tapledger.operators.masters import (
    get_list_codes,
    get_service_items,
    get_territories,
)
from tapledger.operators.ranking import with_distributed_row_number
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name
from tapledger.settings import DEFAULT_SETTINGS, Settings

DOMESTIC_MARKETS = ("B01", "B02", "B03", "B04", "S01", "S02", "S03")

_PROVINCE_MONTH = ["wr_dt", "addr1"]

# Millilitres per case and their least common multiple. Scaling case counts by the LCM keeps sums exact.
_SOJU_CASE_ML = 10_800
_BEER_CASE_ML = 10_000
_CASE_SCALE_FACTOR = 270_000


def market_items(items: DataFrame) -> DataFrame:
    """Return each area product's manual market code, or derive one from container, size, origin and type."""
    size = col("vsl_size")
    soju_type = col("sj_type_cd")
    is_keg = col("vsl_type_cd") == "KEG"
    is_bottle = col("vsl_type_cd") == "BOTTLE"
    is_small_bottle = is_bottle & (size == 330)
    is_large_bottle = is_bottle & (size == 500)
    domestic_code = (
        when(is_keg, "B01")
        .when(is_small_bottle, "B02")
        .when(is_large_bottle, "B03")
        .otherwise("B04")
    )
    import_code = when(is_keg, "B05").when(is_small_bottle, "B06").otherwise("B07")
    beer_code = when(col("prod_cd") == "domestic", domestic_code).when(
        col("prod_cd") == "import", import_code
    )
    soju_code = (
        when((soju_type == "T4") | size.isNull(), "S03")
        .when(size == 360, "S01")
        .otherwise("S02")
    )
    group = col("group_cd")
    derived_code = when(group == BEER, beer_code).when(
        (group == SOJU) & ~soju_type.isin("T6", "T7"), soju_code
    )
    coded_items = get_service_items(items, "area").select(
        "item",
        coalesce("mkt_cd", when(col("item_id").contains("BZ"), derived_code)).alias(
            "mkt_cd"
        ),
        col("mkt_cd").isNull().alias("by_rule"),
    )
    return coded_items.filter(col("mkt_cd").isNotNull())


def with_market_codes(mart: DataFrame, items: DataFrame) -> DataFrame:
    """Add market codes to the area mart, dropping rows whose product has none."""
    return mart.join(prepare_lookup(market_items(items).drop("by_rule")), "item")


def market_purchases(
    coded_mart: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each retailer's monthly purchases per market code, overall and for the client's own products."""
    is_own = col("mfg_nm") == settings.area_maker
    return coded_mart.groupBy(*BUYER_MONTH, "mkt_cd", "addr1", "post_cd").agg(
        total("volume").alias("volume"),
        total("amt").alias("amt"),
        total("volume", is_own).alias("own_volume"),
        total("amt", is_own).alias("own_amt"),
    )


def _filter_eligible_buyers(buyers: DataFrame, master: DataFrame) -> DataFrame:
    """Keep buyers whose address resolved to a building, since cohort members must be possible to visit."""
    resolved = master.filter(
        col("addr_type").isin("NEW", "FIX") & (col("bldng_cnt") > 0)
    )
    return buyers.join(
        prepare_lookup(resolved.select(col("com_rgno").alias("byr_rgno"))),
        "byr_rgno",
        "semi",
    )


def _rank_buyers(
    buyers: DataFrame, partition_cols: list[str], sort_col: str
) -> DataFrame:
    return with_distributed_row_number(
        buyers, partition_cols, [desc(sort_col), "territory_seq", "byr_rgno"], "place"
    )


def aggregate_domestic_buyers(
    purchases: DataFrame, master: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Sum monthly spend on domestic beer and soju for each eligible buyer in a sales territory.

    ``purchases`` is the output of :func:`with_market_codes` or :func:`market_purchases`.
    """
    amounts = (
        purchases.filter(col("mkt_cd").isin(*DOMESTIC_MARKETS))
        .groupBy(*BUYER_MONTH, "addr1", "post_cd")
        .agg(F.sum("amt").alias("amt"))
    )
    return _filter_eligible_buyers(amounts, master).join(
        prepare_lookup(get_territories(code_lists)), "addr1"
    )


def filter_paper_post_codes(buyers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Keep buyers in the post codes covered by the paper feed."""
    return buyers.join(
        prepare_lookup(get_list_codes(code_lists, "paper_post", column="post_cd")),
        "post_cd",
        "semi",
    )


def get_top_buyers(buyers: DataFrame, size: int) -> DataFrame:
    """Return each month's top ``size`` buyers from :func:`aggregate_domestic_buyers`, with their rank in ``place``."""
    ranked = _rank_buyers(buyers, ["wr_dt"], "amt")
    return ranked.filter(col("place") <= size).select(
        *BUYER_MONTH, "post_cd", "amt", "place"
    )


def aggregate_bottle_buyers(
    coded_mart: DataFrame, master: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each eligible buyer's monthly volume of 500 ml bottled beer, overall and for the client (null if none)."""
    is_bottled_beer = (
        (col("group_cd") == BEER)
        & (col("vsl_type_cd") == "BOTTLE")
        & (col("vsl_size") == 500)
    )
    own_volume = when(col("mfg_nm") == settings.area_maker, col("volume"))
    volumes = (
        coded_mart.filter(is_bottled_beer)
        .groupBy(*BUYER_MONTH, "addr1")
        .agg(F.sum("volume").alias("volume"), F.sum(own_volume).alias("own_volume"))
    )
    return _filter_eligible_buyers(volumes, master)


def rival_and_loyal(
    buyers: DataFrame, code_lists: DataFrame, rival_size: int, loyal_size: int
) -> DataFrame:
    """Select each month's top rival and loyal buyers by volume from :func:`aggregate_bottle_buyers`.

    Rival buyers purchase none of the client's beer; for loyal buyers it is at least half of their volume.
    """
    own_share = zeroifnull(try_divide("own_volume", "volume"))
    segment = when(col("own_volume").isNull(), "rival").when(own_share >= 0.5, "loyal")
    segmented = buyers.withColumns({"own_share": own_share, "segment": segment}).filter(
        col("segment").isNotNull()
    )
    ranked = _rank_buyers(
        segmented.join(prepare_lookup(get_territories(code_lists)), "addr1", "left"),
        ["wr_dt", "segment"],
        "volume",
    )
    size = when(col("segment") == "rival", rival_size).otherwise(loyal_size)
    return ranked.filter(col("place") <= size).select(
        *BUYER_MONTH, "segment", "volume", "own_share", "place"
    )


def top_up_panel(buyers: DataFrame, code_lists: DataFrame, size: int) -> DataFrame:
    """Select existing panel members and top up to ``size`` with the highest-volume rival buyers.

    ``buyers`` is the output of :func:`aggregate_bottle_buyers`. Existing members are always retained,
    so a size of 0 returns only them. All buyers tied at the cutoff are included.
    """
    panel = (
        get_list_codes(code_lists, "panel", column="byr_rgno")
        .distinct()
        .withColumn("origin", lit("panel"))
    )
    labelled = materialize(
        buyers.join(panel, "byr_rgno", "left").fillna({"origin": "topup"})
    )
    members = labelled.filter(col("origin") == "panel")
    candidates = labelled.filter(
        (col("origin") == "topup") & col("own_volume").isNull()
    )
    cutoffs = (
        with_distributed_row_number(
            candidates.select("wr_dt", "volume"), ["wr_dt"], [desc("volume")], "place"
        )
        .join(
            prepare_lookup(members.groupBy("wr_dt").agg(count("*").alias("taken"))),
            "wr_dt",
            "left",
        )
        .filter(col("place") + zeroifnull("taken") <= size)
        .groupBy("wr_dt")
        .agg(F.min("volume").alias("cut"))
    )
    new_members = candidates.join(
        prepare_lookup(cutoffs, bounded_by=labelled), "wr_dt"
    ).filter(col("volume") >= col("cut"))
    return union_by_name(members, new_members).select(*BUYER_MONTH, "origin", "volume")


def build_analysis_mart(purchases: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter the output of :func:`market_purchases` to each month's cohort."""
    return purchases.join(cohort, BUYER_MONTH, "semi")


def _to_scaled_cases(volume_col: str) -> Column:
    case_ml = when(col("mkt_cd").contains(SOJU), _SOJU_CASE_ML).otherwise(_BEER_CASE_ML)
    return col(volume_col) * (_CASE_SCALE_FACTOR / case_ml)


def _aggregate_by_province(analysis_mart: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum(_to_scaled_cases("volume")).alias("province_parts"),
        F.sum("amt").alias("province_amt"),
    ]
    return prepare_lookup(analysis_mart.groupBy(*_PROVINCE_MONTH).agg(*agg_exprs))


def retailer_ratios(analysis_mart: DataFrame) -> DataFrame:
    """Express each :func:`build_analysis_mart` row as a percentage of the cohort's cases and amount in its province."""
    return analysis_mart.join(
        _aggregate_by_province(analysis_mart), _PROVINCE_MONTH
    ).select(
        *BUYER_MONTH,
        "mkt_cd",
        "addr1",
        percent(_to_scaled_cases("volume"), "province_parts").alias("qt_ratio"),
        percent("amt", "province_amt").alias("amt_ratio"),
        percent(_to_scaled_cases("own_volume"), "province_parts").alias("qt_own_ratio"),
        percent("own_amt", "province_amt").alias("amt_own_ratio"),
    )


def retailer_sheet(analysis_mart: DataFrame, master: DataFrame) -> DataFrame:
    """Return each cohort retailer's name and address, with the province totals used as its ratio denominators."""
    retailers = analysis_mart.select(*BUYER_MONTH, "addr1").distinct()
    with_totals = retailers.join(
        _aggregate_by_province(analysis_mart), _PROVINCE_MONTH
    ).drop("addr1")
    return with_totals.join(
        master.withColumnRenamed("com_rgno", "byr_rgno"), "byr_rgno"
    ).select(
        *BUYER_MONTH,
        # Strip '=' so that spreadsheets do not interpret the name as a formula.
        remove_substrings(col("com_nm"), "=").alias("retailer_name"),
        concat_ws(
            " ", "addr1", "addr2", "addr3d", "dnum", "addr3r", "rnum", "post_cd"
        ).alias("address"),
        "addr1",
        "addr2",
        "addr3d",
        "post_cd",
        "bldng_cnt",
        half_away_from_zero(col("province_parts"), lit(_CASE_SCALE_FACTOR))
        .cast(PUBLISHED_DECIMAL_TYPE)
        .alias("qt_territory"),
        col("province_amt").cast(PUBLISHED_DECIMAL_TYPE).alias("amt_territory"),
    )
