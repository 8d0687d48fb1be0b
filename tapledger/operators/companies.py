"""The company master: one canonical name and address per company, resolved from the variants on invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)

from tapledger.codes import BEER, ITEM_KEY, SOJU
from tapledger.functions.address_text import parcel
from tapledger.functions.text import trim_text
from tapledger.operators.checks import build_count_report
from tapledger.operators.dictionary import reviewed
from tapledger.operators.masters import get_service_items
from tapledger.operators.ranking import first_per_key, max_by_weight
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name

ADDRESS_PARTS = ["addr1", "addr2", "addr3d", "addr3r", "dnum", "rnum", "post_cd"]
MASTER_COLUMNS = [
    "com_rgno",
    "com_nm",
    *ADDRESS_PARTS,
    "bldng_cnt",
    "addr_type",
    "addr_date",
]

# Sources of a company record, highest priority first.
_ADDRESS_SOURCES = ["fixed", "refined", "carried", "legacy", "none"]
_OTHER_POPULATION = 3


def aggregate_population_amounts(
    base: DataFrame, dictionary: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum each company's invoice amounts by side (supplier or buyer), raw name, raw address and population.

    ``pop_order`` is 1 for reported beer, 2 for reported soju and 3 otherwise, so that addresses
    where a company trades reported products take priority.
    """
    group = col("group_cd")
    populations = get_service_items(items, "area").select(
        "item", when(group == BEER, 1).when(group == SOJU, 2).alias("pop_order")
    )
    population_lookup = (
        reviewed(dictionary)
        .join(prepare_lookup(populations), "item")
        .select(*ITEM_KEY, "pop_order")
    )

    def build_party_struct(side: str) -> Column:
        raw_cols = (
            col(f"{side}_{suffix}").alias(f"com_{suffix}")
            for suffix in ("rgno", "nm", "addr")
        )
        return struct(lit(side).alias("side"), *raw_cols)

    return (
        base.join(
            prepare_lookup(population_lookup, bounded_by=dictionary), ITEM_KEY, "left"
        )
        .fillna({"pop_order": _OTHER_POPULATION})
        .select(
            inline(array(build_party_struct("sup"), build_party_struct("byr"))),
            "pop_order",
            "sup_amt",
        )
        .groupBy("side", "com_rgno", "com_nm", "com_addr", "pop_order")
        .agg(F.sum("sup_amt").alias("amt"))
    )


def select_company_representatives(
    amounts: DataFrame, address_dictionary: DataFrame
) -> DataFrame:
    """Select each company's top-ranked building and name, and count its buildings.

    Rows from :func:`aggregate_population_amounts` are ranked by ``pop_order``, then by descending amount.
    """

    def build_sort_key(value_col: str) -> Column:
        return struct(
            "pop_order", (-col("amt")).alias("amt"), col(value_col).alias("value")
        )

    buildings = address_dictionary.select("src_adrs", "bd_mng_no")
    per_building = (
        amounts.withColumn("src_adrs", trim_text("com_addr"))
        .join(prepare_lookup(buildings), "src_adrs", "left")
        .groupBy("com_rgno", "bd_mng_no")
        .agg(
            F.min(
                when(col("bd_mng_no").isNotNull(), build_sort_key("bd_mng_no"))
            ).alias("building"),
            F.min(when(col("com_nm") != "", build_sort_key("com_nm"))).alias("name"),
        )
    )
    representatives = per_building.groupBy("com_rgno").agg(
        F.min("building")["value"].alias("bd_mng_no"),
        F.min("name")["value"].alias("com_nm"),
        count("building").cast("int").alias("bldng_cnt"),
    )
    return representatives.filter(col("bldng_cnt") > 0)


def refined_addresses(representatives: DataFrame, register: DataFrame) -> DataFrame:
    """Look up and parse the register address of each named company from :func:`select_company_representatives`.

    A building missing from the register falls back to the address of the first building on its parcel.
    A valid address has seven components, or eight if the city has districts; all others are dropped.
    """
    register = materialize(register.select("bd_mng_no", "pnu", "com_addr"))
    building_lookup = register.select("bd_mng_no", col("com_addr").alias("own_addr"))
    parcel_lookup = first_per_key(register, ["pnu"], ["bd_mng_no"]).select(
        "pnu", col("com_addr").alias("parcel_addr")
    )
    named_companies = representatives.filter(col("com_nm").isNotNull()).withColumn(
        "pnu", parcel("bd_mng_no")
    )
    matched = named_companies.join(prepare_lookup(parcel_lookup), "pnu").join(
        prepare_lookup(building_lookup), "bd_mng_no", "left"
    )
    parsed = matched.withColumn(
        "parts", split(coalesce("own_addr", "parcel_addr"), "[, ]")
    )
    trailing_indices = {
        "addr3d": -5,
        "dnum": -4,
        "addr3r": -3,
        "rnum": -2,
        "post_cd": -1,
    }
    return parsed.filter(size("parts").isin(7, 8)).select(
        "com_rgno",
        "com_nm",
        when(col("own_addr").isNotNull(), "building")
        .otherwise("parcel")
        .alias("matched_by"),
        get("parts", 0).alias("addr1"),
        array_join(
            F.slice("parts", 2, when(size("parts") == 8, 2).otherwise(1)), " "
        ).alias("addr2"),
        *(
            try_element_at("parts", lit(index)).alias(name)
            for name, index in trailing_indices.items()
        ),
        "bldng_cnt",
    )


def _move_district_to_city(legacy: DataFrame) -> DataFrame:
    """Move the district from the start of ``addr3d``, where the legacy cleaner put it, to the end of ``addr2``."""
    parts = split("addr3d", " ")
    first = get(parts, 0)
    has_district = size(parts) == 2
    return legacy.withColumns(
        {
            "addr2": when(
                has_district & (first != ""), concat_ws(" ", "addr2", first)
            ).otherwise(col("addr2")),
            "addr3d": when(has_district, get(parts, 1)).otherwise(first),
        }
    )


def get_primary_names(amounts: DataFrame) -> DataFrame:
    """Return the name with the highest total amount for each trading company."""
    by_name = amounts.groupBy("com_rgno", "com_nm").agg(F.sum("amt").alias("amt"))
    return by_name.groupBy("com_rgno").agg(
        max_by_weight("com_nm", "amt").alias("com_nm")
    )


def company_master(
    amounts: DataFrame,
    refined: DataFrame,
    overrides: DataFrame,
    previous: DataFrame,
    legacy: DataFrame,
    month: str,
) -> DataFrame:
    """Build one row per company that traded or has an address override, using the highest-priority source.

    The order of precedence is manual override, this month's refined address, the previous master and the
    legacy address cleaner. ``origin`` records the source used.
    """
    primary_names = get_primary_names(amounts)
    date_cols = {"addr_date": lit(month)}
    carried_over = (
        previous.filter(col("com_nm").isNotNull())
        .select(*MASTER_COLUMNS)
        .withColumn("origin", lit("carried"))
    )
    normalised_legacy = _move_district_to_city(
        legacy.filter(col("addr1").isNotNull())
    ).withColumns(
        {
            **date_cols,
            "origin": lit("legacy"),
            "addr_type": lit("OLD"),
            "bldng_cnt": lit(0),
        }
    )
    fallbacks = primary_names.join(
        union_by_name(carried_over, normalised_legacy).drop("com_nm"),
        "com_rgno",
        "left",
    )
    candidates = union_by_name(
        overrides.withColumns({**date_cols, "origin": lit("fixed")}),
        refined.withColumns(
            {**date_cols, "origin": lit("refined"), "addr_type": lit("NEW")}
        ),
        fallbacks.withColumn(
            "com_nm", when(col("origin").isNotNull(), col("com_nm"))
        ).fillna({"origin": "none"}),
    )
    deduplicated = first_per_key(
        candidates, ["com_rgno"], [array_position(lit(_ADDRESS_SOURCES), col("origin"))]
    )
    return deduplicated.select("com_rgno", "origin", *MASTER_COLUMNS[1:])


def move_district_to_neighbourhood(master: DataFrame) -> DataFrame:
    """Move the city district from ``addr2`` to ``addr3d``, and add ``addr3`` as ``addr3d`` plus the road name."""
    has_district = col("addr2").rlike(r"\A[^ ]* [^ ]+\z")
    district = substring_index("addr2", " ", -1)
    updated = master.withColumns(
        {
            "addr2": when(has_district, substring_index("addr2", " ", 1)).otherwise(
                col("addr2")
            ),
            "addr3d": when(has_district, concat_ws(" ", district, "addr3d")).otherwise(
                col("addr3d")
            ),
        }
    )
    return updated.withColumn(
        "addr3", when(col("addr3d").isNotNull(), concat_ws(" ", "addr3d", "addr3r"))
    )


def address_source_counts(master: DataFrame) -> DataFrame:
    """Count companies by address type and address month."""
    return master.groupBy("addr_type", "addr_date").agg(count("*").alias("cnt"))


def summarize_address_coverage(master: DataFrame, month: str) -> DataFrame:
    """Report address coverage by source and by whether the address dates from ``month``."""
    addr_type = col("addr_type")
    addr_date = col("addr_date")
    all_rows = lit(True)
    is_new = addr_type == "NEW"
    is_old = addr_type == "OLD"
    ratio_conditions = {
        "new_current": (is_new & (addr_date == month), is_new),
        "new_earlier": (is_new & (addr_date != month), is_new),
        "old_current": (is_old & (addr_date == month), is_old),
        "old_earlier": (is_old & (addr_date != month), is_old),
        "bf1m": (addr_type == "BF1M", all_rows),
        "fix": (addr_type == "FIX", all_rows),
        "refined": (addr_type.isNotNull(), all_rows),
        "unrefined": (addr_type.isNull(), all_rows),
        "total": (all_rows, all_rows),
    }
    return build_count_report(master, ratio_conditions)
