"""Sanity checks on the marts and results before delivery to clients.

A *population* is a market that a client tracks, such as soju in the area service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapledger.codes import BEER, SOJU, WHISKY
from tapledger.functions.months import shift_month
from tapledger.functions.numbers import total
from tapledger.functions.text import null_to_empty
from tapledger.operators.checks import flag_row_presence
from tapledger.operators.ranking import month_lag_window
from tapledger.operators.scaling import union_by_name
from tapledger.settings import DEFAULT_SETTINGS, Settings

_POPULATION_MONTH = ["pop", "wr_dt"]


def build_population_facts(
    area: DataFrame,
    trend: DataFrame,
    matrix: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Union the three marts into one schema, labelled by population (``pop``). ``is_own`` is null for unknown makers."""

    def select_facts(
        mart: DataFrame,
        population: Column,
        maker_column: str,
        own_maker: str,
        amount_column: str,
    ) -> DataFrame:
        return mart.select(
            population.alias("pop"),
            "wr_dt",
            "sup_rgno",
            "byr_rgno",
            "volume",
            col(amount_column).alias("amount"),
            col(maker_column).alias("maker"),
            (col(maker_column) == own_maker).alias("is_own"),
        )

    group = col("group_cd")
    origin = col("prod_cd")
    area_beer = when(origin == "domestic", "area_domestic_beer").when(
        origin == "import", "area_import_beer"
    )
    area_population = when(group == SOJU, "area_soju").when(group == BEER, area_beer)
    trend_population = when(group == BEER, "trend_beer").when(
        group == WHISKY, "trend_whisky"
    )
    return union_by_name(
        select_facts(area, area_population, "mfg_nm", settings.area_maker, "amt"),
        select_facts(
            trend, trend_population, "dist_nm", settings.trend_distributor, "sup_amt"
        ),
        select_facts(
            matrix,
            lit("matrix_beer"),
            "dist_nm",
            settings.matrix_distributor,
            "sup_amt",
        ),
    ).filter(col("pop").isNotNull())


def aggregate_population_totals(facts: DataFrame) -> DataFrame:
    """Sum volume and amount per population and month, with the client's own total and its share as a fraction."""
    measures = [
        struct(
            lit(name).alias("measure"),
            total(name).alias("total"),
            total(name, col("is_own")).alias("own"),
        )
        for name in ("volume", "amount")
    ]
    totals = facts.groupBy(*_POPULATION_MONTH).agg(array(*measures).alias("measures"))
    return totals.select(*_POPULATION_MONTH, inline("measures")).withColumn(
        "own_share", try_divide("own", "total")
    )


def compare_to_prior_period(totals: DataFrame, lag_months: int) -> DataFrame:
    """Compare :func:`aggregate_population_totals` rows with those ``lag_months`` months earlier, where both exist."""
    lag_window = month_lag_window(["pop", "measure"], lag_months)
    prev_columns = {
        f"prev_{name}": first(name).over(lag_window)
        for name in ("total", "own", "own_share")
    }
    changes = [
        try_divide(col("total") - col("prev_total"), "prev_total").alias(
            "total_change"
        ),
        try_divide(col("own") - col("prev_own"), "prev_own").alias("own_change"),
        (col("own_share") - col("prev_own_share")).alias("share_diff"),
    ]
    comparable = totals.withColumns(prev_columns).filter(col("prev_total").isNotNull())
    return comparable.select(
        *_POPULATION_MONTH,
        "measure",
        "prev_total",
        "total",
        "prev_own",
        "own",
        *changes,
    )


def retention(facts: DataFrame) -> DataFrame:
    """Compute the share of suppliers and of buyer volume retained from the previous month, and retained buyers' growth.

    Retained buyers show whether a change in share comes from the market or from a change in the sample.
    """
    company_by_side = create_map(
        lit("sup"), col("sup_rgno"), lit("byr"), col("byr_rgno")
    )
    volume_filters = {"volume": None, "own": col("is_own"), "other": ~col("is_own")}
    prev_month_window = month_lag_window(["pop", "side", "rgno"])
    per_company = (
        facts.select("*", explode(company_by_side).alias("side", "rgno"))
        .groupBy(*_POPULATION_MONTH, "side", "rgno")
        .agg(
            *(
                total("volume", condition).alias(name)
                for name, condition in volume_filters.items()
            )
        )
        .withColumns(
            {
                f"prev_{name}": first(name).over(prev_month_window)
                for name in volume_filters
            }
        )
    )
    is_supplier = col("side") == "sup"
    is_retained = col("prev_volume").isNotNull()
    is_retained_buyer = is_retained & ~is_supplier
    growth_ratios = [
        try_divide(
            total(name, is_retained_buyer), total(f"prev_{name}", is_retained_buyer)
        ).alias(f"{name}_ratio")
        for name in volume_filters
    ]
    ratios = per_company.groupBy(*_POPULATION_MONTH).agg(
        try_divide(count_if(is_retained & is_supplier), count_if(is_supplier)).alias(
            "sup_ratio"
        ),
        try_divide(
            total("volume", is_retained_buyer), total("volume", ~is_supplier)
        ).alias("common_share"),
        *growth_ratios,
    )
    has_prev_month = count("*").over(month_lag_window(["pop"])) > 0
    return (
        ratios.withColumn("is_comparable", has_prev_month)
        .filter("is_comparable")
        .drop("is_comparable")
    )


def maker_share_drift(facts: DataFrame) -> DataFrame:
    """Compute the month-over-month drift in each maker's share of its population's volume."""
    population_window = Window.partitionBy(*_POPULATION_MONTH)
    volumes = facts.groupBy(
        *_POPULATION_MONTH, null_to_empty("maker").alias("maker")
    ).agg(F.sum("volume").alias("volume"))
    month_by_role = create_map(
        lit("now"), col("wr_dt"), lit("prev"), shift_month("wr_dt", 1)
    )
    paired_volumes = (
        volumes.select(
            "pop", "maker", "volume", explode(month_by_role).alias("role", "wr_dt")
        )
        .groupBy(*_POPULATION_MONTH, "maker")
        .agg(
            *(
                F.sum(when(col("role") == role, col("volume"))).alias(role)
                for role in ("prev", "now")
            )
        )
        .withColumns(
            {
                f"{role}_total": F.sum(role).over(population_window)
                for role in ("prev", "now")
            }
        )
        .dropna(subset=["prev_total", "now_total"])
    )
    prev_share, current_share = (
        zeroifnull(try_divide(role, f"{role}_total")) for role in ("prev", "now")
    )
    return paired_volumes.select(
        *_POPULATION_MONTH,
        "maker",
        prev_share.alias("prev_share"),
        current_share.alias("now_share"),
        (current_share - prev_share).alias("drift"),
    )


def changed_menus(
    old_shares: DataFrame,
    new_shares: DataFrame,
    old_items: DataFrame,
    new_items: DataFrame,
) -> DataFrame:
    """Return the menus whose result rows changed between two runs or were ``expected`` to change.

    A menu is expected to change if its product selection differs between the runs.
    """
    is_changed = col("in_old") != col("in_new")
    actual_changes = (
        flag_row_presence(old_shares, new_shares)
        .filter(is_changed)
        .select("mn_id", "in_old", "in_new")
    )
    selections = (
        items.select("mn_id", "role_cd", "item") for items in (old_items, new_items)
    )
    expected_changes = (
        flag_row_presence(*selections)
        .filter(is_changed)
        .select("mn_id", lit(True).alias("expected"))
    )
    return (
        union_by_name(actual_changes, expected_changes)
        .groupBy("mn_id")
        .agg(
            (count("expected") > 0).alias("expected"),
            count_if("in_old").alias("only_old_cnt"),
            count_if("in_new").alias("only_new_cnt"),
        )
    )
