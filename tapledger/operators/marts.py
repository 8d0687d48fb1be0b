"""Fact marts for the three services: tagged lines filtered to each client's market and enriched with addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, zeroifnull

from tapledger.codes import BUYER_MONTH, NO_ADDRESS, WHOLE_AREA
from tapledger.functions.item_text import states_on_premise
from tapledger.operators.companies import move_district_to_neighbourhood
from tapledger.operators.masters import (
    get_city_mapping,
    get_list_codes,
    get_service_items,
)
from tapledger.operators.scaling import prepare_lookup
from tapledger.settings import DEFAULT_SETTINGS, Settings

AREA_COLUMNS = ["addr1", "addr2", "addr3d", "addr3r", "post_cd"]
ITEM_ATTRIBUTES = [
    "item_id",
    "group_cd",
    "vsl_size",
    "vsl_type_cd",
    "prod_cd",
    "sj_type_cd",
    "mfg_nm",
    "dist_nm",
    "brnd_nm",
    "mkt_ctgy_nm",
    "tier_nm",
]
_LINE_COLUMNS = [
    "wr_dt",
    "iss_id",
    "item_no",
    "sup_rgno",
    "byr_rgno",
    "item",
    "item_qt",
    "sup_amt",
]

# End-buyer columns required by the marts. Other product attributes are joined after aggregation.
END_BUYER_COLUMNS = [*_LINE_COLUMNS, "volume", "group_cd"]

# Marks beer without a channel code, which the matrix client does not count as on-premise.
_BEER_WITHOUT_CHANNEL = ";;05;"


def _get_item_attributes(items: DataFrame, service: str) -> DataFrame:
    return prepare_lookup(
        get_service_items(items, service).select("item", *ITEM_ATTRIBUTES)
    )


def _get_service_lines(
    tagged_lines: DataFrame, items: DataFrame, service: str
) -> DataFrame:
    """Return the lines for a service's products, with product attributes and volume in millilitres."""
    lines = tagged_lines.select(*_LINE_COLUMNS).join(
        _get_item_attributes(items, service), "item"
    )
    return lines.withColumn("volume", col("item_qt") * zeroifnull("vsl_size"))


def _normalise_city(settings: Settings) -> Column:
    return (
        when(col("addr1") == settings.cityless_province, WHOLE_AREA)
        .otherwise(col("addr2"))
        .alias("addr2")
    )


def end_buyer_lines(
    tagged_lines: DataFrame, items: DataFrame, control_lists: DataFrame
) -> DataFrame:
    """Return on-premise lines for the area service's products, excluding sales to resellers.

    Resellers are manufacturers' plants, their known direct customers, and anyone buying from a plant that month.
    """
    is_on_premise = states_on_premise(col("item_nm"))
    # Evaluate the predicate in the aggregate so only plant lines are parsed; a filter would be pushed down to all lines.
    plant_customers = (
        tagged_lines.join(
            prepare_lookup(get_list_codes(control_lists, "plant", column="sup_rgno")),
            "sup_rgno",
            "semi",
        )
        .groupBy(*BUYER_MONTH)
        .agg(bool_or(is_on_premise).alias("is_on_premise"))
        .filter("is_on_premise")
        .select(*BUYER_MONTH)
    )
    return (
        _get_service_lines(tagged_lines.filter(is_on_premise), items, "area")
        .join(
            prepare_lookup(
                get_list_codes(control_lists, "plant", "first_trade", column="byr_rgno")
            ),
            "byr_rgno",
            "anti",
        )
        .join(prepare_lookup(plant_customers), BUYER_MONTH, "anti")
    )


def _get_area_addresses(master: DataFrame, settings: Settings) -> DataFrame:
    with_address = master.filter(col("addr1").isNotNull() & col("post_cd").isNotNull())
    return with_address.select(
        "com_rgno", "addr1", _normalise_city(settings), "addr3d", "addr3r", "post_cd"
    ).fillna(WHOLE_AREA)


def get_area_purchases(
    end_buyers: DataFrame, master: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join end-buyer lines to buyer addresses, dropping buyers without an address.

    Callers that only aggregate :func:`area_mart` can use this instead to avoid its shuffle.
    """
    buyers = _get_area_addresses(master, settings).withColumnRenamed(
        "com_rgno", "byr_rgno"
    )
    return end_buyers.withColumnsRenamed({"item_qt": "qty", "sup_amt": "amt"}).join(
        prepare_lookup(buyers), "byr_rgno"
    )


def area_mart(
    end_buyers: DataFrame,
    items: DataFrame,
    master: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate purchases by month, supplier, buyer and product. An address is required for buyers only."""
    keys = ["wr_dt", "sup_rgno", "byr_rgno", "item"]
    supplier_area_columns = ["sup_addr1", "sup_addr2"]
    totals = end_buyers.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("item_qt", "volume", "sup_amt"))
    )
    suppliers = (
        _get_area_addresses(master, settings)
        .select("com_rgno", "addr1", "addr2")
        .toDF("sup_rgno", *supplier_area_columns)
    )
    return (
        get_area_purchases(totals, master, settings)
        .join(prepare_lookup(suppliers), "sup_rgno", "left")
        .fillna(NO_ADDRESS, supplier_area_columns)
        .join(_get_item_attributes(items, "area"), "item")
        .select(
            *keys,
            "qty",
            "volume",
            "amt",
            *AREA_COLUMNS,
            *supplier_area_columns,
            *ITEM_ATTRIBUTES,
        )
    )


def supplier_mart(
    end_buyers: DataFrame, items: DataFrame, master: DataFrame, control_lists: DataFrame
) -> DataFrame:
    """Aggregate end-buyer sales by month, supplier and product, for suppliers located in a sales region."""
    cities = (
        move_district_to_neighbourhood(master)
        .select(col("com_rgno").alias("sup_rgno"), "addr1", "addr2")
        .fillna("")
    )
    sales = end_buyers.groupBy("wr_dt", "sup_rgno", "item").agg(
        F.sum("volume").alias("volume"), F.sum("sup_amt").alias("amt")
    )
    return (
        sales.join(prepare_lookup(cities), "sup_rgno")
        .join(
            prepare_lookup(get_city_mapping(control_lists, "wide_region")),
            ["addr1", "addr2"],
        )
        .join(_get_item_attributes(items, "area"), "item")
        .select(*sales.columns, "wide_region", *ITEM_ATTRIBUTES)
    )


def _get_eligible_buyers(
    master: DataFrame, control_lists: DataFrame, exclusion_list: str
) -> DataFrame:
    """Return companies that have a province and are not on the exclusion list, so one join applies both filters."""
    with_province = master.filter(col("addr1").isNotNull()).withColumnRenamed(
        "com_rgno", "byr_rgno"
    )
    return with_province.join(
        get_list_codes(control_lists, exclusion_list, column="byr_rgno"),
        "byr_rgno",
        "anti",
    )


def trend_mart(
    tagged_lines: DataFrame,
    items: DataFrame,
    master: DataFrame,
    control_lists: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return trend service lines for non-wholesale buyers with a province. Districts are treated as neighbourhoods."""
    buyers = _get_eligible_buyers(
        move_district_to_neighbourhood(master), control_lists, "wholesale"
    )
    addresses = buyers.select(
        "byr_rgno", "addr1", _normalise_city(settings), "addr3"
    ).fillna("")
    return _get_service_lines(tagged_lines, items, "trend").join(
        prepare_lookup(addresses), "byr_rgno"
    )


def matrix_mart(
    tagged_lines: DataFrame,
    items: DataFrame,
    master: DataFrame,
    control_lists: DataFrame,
) -> DataFrame:
    """Return matrix service lines: imported beer sold to non-chain buyers with a province."""
    addresses = _get_eligible_buyers(master, control_lists, "chain").select(
        "byr_rgno", "addr1", "addr2"
    )
    lines = _get_service_lines(
        tagged_lines.filter(~col("item_nm").contains(_BEER_WITHOUT_CHANNEL)),
        items,
        "matrix",
    )
    return lines.join(prepare_lookup(addresses), "byr_rgno").fillna(
        "", ["addr2", "mkt_ctgy_nm", "tier_nm"]
    )
