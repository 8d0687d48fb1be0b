"""Market shares for the area service, by buyer area, supplier region and brand.

Each row reports market size and market share for three measures: volume (``qt``), amount (``amt``)
and company count (``com``). Metrics based on too few companies are suppressed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from tapledger.codes import BEER, NATION, SOJU
from tapledger.functions.numbers import (
    PUBLISHED_DECIMAL_TYPE,
    half_even,
    half_even_units,
    half_up,
)
from tapledger.functions.text import null_to_empty
from tapledger.operators.cells import (
    ShareDefinitions,
    build_basket_cells,
    roll_up,
    compute_share_totals,
)
from tapledger.operators.marts import AREA_COLUMNS
from tapledger.operators.masters import get_service_items
from tapledger.operators.scaling import union_by_name
from tapledger.settings import DEFAULT_SETTINGS, Settings

# Not a strict hierarchy, because post codes and roads span neighbourhoods. L2S merges a city's districts.
AREA_LEVELS = {
    "L0": (),
    "L1": ("addr1",),
    "L2": ("addr1", "addr2"),
    "L2S": ("addr1", "addr2"),
    "L3": ("addr1", "addr2", "addr3d"),
    "L4": ("addr1", "addr2", "addr3d", "addr3r"),
    "L5": ("addr1", "addr2", "post_cd"),
    "L6": ("addr1", "addr2", "addr3d", "addr3r", "post_cd"),
}
ALL_LEVELS = tuple(AREA_LEVELS)

# Market sizes are published in litres, units of 100,000 won and number of companies.
MARKET_UNITS = {"qt": 1000, "amt": 100_000, "com": 1}
SHARE_COLUMNS = [
    f"{measure}_{metric}" for measure in MARKET_UNITS for metric in ("market", "ms")
]
BRAND_COLUMNS = ["vsl_type_cd", "vsl_size", "mfg_nm", "brnd_nm"]

_MEASURES = {"qt": "volume", "amt": "amt"}

# Maps a measure's (denominator, numerator, unit) to (market size, share), rounded to two decimals.
_Rounding = Callable[[Column, Column, int], tuple[Column, Column]]


def _area_at_level(level: str, settings: Settings) -> Column:
    """Map ``area`` to its enclosing area at ``level`` in the published format, or null if there is none."""
    area = col("area")
    fields = {**dict.fromkeys(AREA_COLUMNS, lit("")), "addr1": lit(NATION)}
    fields.update({name: area[name] for name in AREA_LEVELS[level]})
    has_level = (
        fields["addr1"] != settings.cityless_province
        if level in ("L2", "L2S")
        else lit(True)
    )
    if level == "L2S":
        has_level &= area["addr2"].contains(" ")
        fields["addr2"] = substring_index(area["addr2"], " ", 1)
    return when(
        has_level,
        struct(
            lit(level).alias("lvl"),
            *(field.alias(name) for name, field in fields.items()),
        ),
    )


def _build_area_cells(
    mart: DataFrame,
    definitions: ShareDefinitions,
    levels: Sequence[str],
    settings: Settings,
) -> DataFrame:
    area_columns = {"addr1"}.union(*(AREA_LEVELS[level] for level in levels))
    base_cells = build_basket_cells(
        mart, definitions, "byr_rgno", _MEASURES, sorted(area_columns)
    )
    return roll_up(base_cells, [_area_at_level(level, settings) for level in levels])


def _round_metrics_exact(
    market: Column, own: Column, unit: int
) -> tuple[Column, Column]:
    return half_even_units(market, unit), half_even(own, market, scale=100)


def _round_metrics_double(
    market: Column, own: Column, unit: int
) -> tuple[Column, Column]:
    return half_up(market / unit), half_up(try_divide(own, market), scale=100)


def _round_and_suppress(
    totals: DataFrame,
    keys: Sequence[str],
    round_metrics: _Rounding,
    unsuppressed_flag: str | None,
    settings: Settings,
) -> DataFrame:
    """Select the keys, six rounded metrics and suppression flag ``yn``. Rows with too few companies get zeros and 'Y'."""
    meets_threshold = col("com_market") >= settings.min_companies
    metrics = []
    for measure, unit in MARKET_UNITS.items():
        metrics += round_metrics(
            when(meets_threshold, col(f"{measure}_market")), col(f"{measure}_own"), unit
        )
    zero = lit(0).cast(PUBLISHED_DECIMAL_TYPE)
    metric_columns = [
        coalesce(metric.cast(PUBLISHED_DECIMAL_TYPE), zero).alias(name)
        for name, metric in zip(SHARE_COLUMNS, metrics)
    ]
    return totals.select(
        *keys,
        *metric_columns,
        when(meets_threshold, unsuppressed_flag).otherwise("Y").alias("yn"),
    )


def area_shares(
    mart: DataFrame,
    definitions: ShareDefinitions,
    levels: Sequence[str] = ALL_LEVELS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each menu's market size and share per area at the given levels, from its creation month onward."""
    # Range partitioning gives each task few months and levels, which reduces the number of output files.
    cells = _build_area_cells(mart, definitions, levels, settings).repartitionByRange(
        "wr_dt", "area"
    )
    effective_totals = compute_share_totals(cells, definitions).filter(
        col("crtn_ym") <= col("wr_dt")
    )
    return _round_and_suppress(
        effective_totals,
        ["wr_dt", "mn_id", "lvl", *AREA_COLUMNS],
        _round_metrics_exact,
        "",
        settings,
    )


def region_totals(supplier_mart: DataFrame, definitions: ShareDefinitions) -> DataFrame:
    """Compute each menu's unsuppressed denominator and numerator per sales region; ``com`` counts suppliers."""
    return compute_share_totals(
        build_basket_cells(
            supplier_mart, definitions, "sup_rgno", _MEASURES, ["wide_region"]
        ),
        definitions,
    )


def region_shares(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Round and suppress :func:`region_totals` for publication. This report rounds half-up instead of half-even."""
    return _round_and_suppress(
        totals, ["wr_dt", "mn_id", "wide_region"], _round_metrics_double, None, settings
    )


def _build_brand_share_definitions(items: DataFrame) -> ShareDefinitions:
    """Define one share per brand and container, with all of the group's products in that container as the denominator."""
    products = get_service_items(items, "brand").select(
        "item",
        "group_cd",
        zeroifnull("vsl_size").alias("vsl_size"),
        *(
            null_to_empty(name).alias(name)
            for name in ("vsl_type_cd", "mfg_nm", "brnd_nm")
        ),
    )
    container_keys = ["group_cd", "vsl_type_cd", "vsl_size"]
    market_items = (
        products.drop("item")
        .distinct()
        .join(products.select(*container_keys, "item"), container_keys)
    )
    role_dfs = [
        market_items.withColumn("role_cd", lit("deno")),
        products.withColumn("role_cd", lit("nume")),
    ]
    return ShareDefinitions.of(union_by_name(*role_dfs))


def brand_shares(
    mart: DataFrame, items: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each brand's share by container type and size for the regional soju and beer reports."""
    is_soju = col("group_cd") == SOJU
    is_beer = col("group_cd") == BEER
    regional_mart = mart.filter(
        (is_soju & col("addr1").isin(*settings.soju_report_provinces))
        | (is_beer & col("addr1").isin(*settings.beer_report_provinces))
    )
    definitions = _build_brand_share_definitions(items)
    cells = _build_area_cells(
        regional_mart,
        definitions,
        [level for level in AREA_LEVELS if level != "L2S"],
        settings,
    )
    brand_totals = compute_share_totals(cells, definitions).filter(
        (col("com_own") > 0) & (is_beer | (col("lvl") != "L0"))
    )
    reports = brand_totals.withColumn("report", when(is_soju, "soju").otherwise("beer"))
    return _round_and_suppress(
        reports,
        ["wr_dt", "report", "lvl", *AREA_COLUMNS, *BRAND_COLUMNS],
        _round_metrics_exact,
        "",
        settings,
    )
