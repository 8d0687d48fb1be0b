"""The trend service: market shares, their month-over-month changes, and client-facing views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    elt,
    explode,
    first,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
)

from tapledger.codes import NATION, WHISKY, WHOLE_AREA
from tapledger.functions.months import fiscal_labels, fiscal_period, fiscal_year_start
from tapledger.functions.numbers import half_up, percent
from tapledger.operators.cells import (
    ShareDefinitions,
    build_basket_cells,
    pivot_by_role,
    roll_up,
    compute_share_totals,
)
from tapledger.operators.masters import get_service_menus
from tapledger.operators.ranking import month_lag_window
from tapledger.operators.scaling import prepare_lookup, union_by_name
from tapledger.settings import DEFAULT_SETTINGS, Settings

TREND_AREA_KEY = ["addr_lvl", "addr1", "addr2", "addr3"]
MENU_AREA_KEY = ["mn_id", *TREND_AREA_KEY]
MEASURES = ["qt", "amt", "bottle", "deal"]

_SUM_COLUMNS = {"qt": "volume", "amt": "sup_amt", "bottle": "item_qt"}
_NATIONAL_AREA = {"addr1": NATION, "addr2": WHOLE_AREA, "addr3": WHOLE_AREA}
DISPLAY_AREA_KEY = ["mn_id", "addr_lvl", "addr1", "addr2", "address"]
_WEB_COLUMNS = {"data_qt": "qt", "data_amt": "amt", "data_dealer": "deal"}

# The client's reporting units: millilitres per equivalent unit of whisky and of beer, and won per unit of amount.
_WHISKY_UNIT = 9_000
_BEER_UNIT = 90_000
_AMOUNT_UNIT = 1_000_000
_MISSING_VALUE = "-"


def _area_at_depth(depth: int) -> Column:
    """Build an area key from the first ``depth`` parts of ``area``. The nation and the provinces are both level 0."""
    parts = [
        (col("area")[name] if index < depth else lit(rollup_label)).alias(name)
        for index, (name, rollup_label) in enumerate(_NATIONAL_AREA.items())
    ]
    return struct(lit(max(depth - 1, 0)).alias("addr_lvl"), *parts)


def aggregate_trend_totals(mart: DataFrame, definitions: ShareDefinitions) -> DataFrame:
    """Aggregate each menu's market and own volume, amount, bottles and buyers (``deal``) at four area levels."""
    neighbourhoods = build_basket_cells(
        mart, definitions, "byr_rgno", _SUM_COLUMNS, list(_NATIONAL_AREA)
    ).withColumnRenamed("com", "deal")
    cells = roll_up(
        neighbourhoods,
        [_area_at_depth(depth) for depth in range(len(_NATIONAL_AREA) + 1)],
    )
    return (
        compute_share_totals(cells, definitions)
        .drop("crtn_ym")
        .withColumnRenamed("group_cd", "mn_type_cd")
    )


def trend_shares(totals: DataFrame) -> DataFrame:
    """Add each measure's market share (``_som``) and its change since the previous calendar month (``_gap``).

    Product returns can push a share outside 0 to 100 or a market total below zero; the gap is null for such months.
    """
    prev_month_window = month_lag_window(MENU_AREA_KEY)
    columns = []
    for measure in MEASURES:
        market = col(f"{measure}_market")
        own = col(f"{measure}_own")
        share = percent(own, market)
        valid_share = when((market > 0) & share.between(0, 100), share)
        gap = valid_share - first(valid_share).over(prev_month_window)
        columns += [
            market,
            own,
            share.alias(f"{measure}_som"),
            gap.alias(f"{measure}_gap"),
        ]
    return totals.select("wr_dt", *MENU_AREA_KEY, *columns, "mn_type_cd")


def compute_national_shares(item_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each menu's national volume and amount shares from ``qt`` and ``amt`` per month and product."""
    keys, measures = ["wr_dt", "mn_id"], ["qt", "amt"]
    metric_columns = []
    for name in measures:
        metric_columns += [
            f"{name}_market",
            f"{name}_own",
            percent(f"{name}_own", f"{name}_market").alias(f"{name}_som"),
        ]
    return pivot_by_role(item_totals.join(members, "item"), keys, measures).select(
        *keys, *metric_columns
    )


def get_combined_menu_members(menus: DataFrame) -> DataFrame:
    """Map each combined menu (``combined_id``) to its member menus (``mn_id``)."""
    members = explode(array_distinct("sum_of")).alias("mn_id")
    return get_service_menus(menus, "trend").select(
        col("mn_id").alias("combined_id"), members
    )


def combined_menus(totals: DataFrame, menus: DataFrame) -> DataFrame:
    """Sum the member menus' numerators for each combined menu. Buyers are not deduplicated across members."""
    return (
        totals.join(prepare_lookup(get_combined_menu_members(menus)), "mn_id")
        .groupBy("wr_dt", col("combined_id").alias("mn_id"), *TREND_AREA_KEY)
        .agg(*(F.sum(f"{measure}_own").alias(f"{measure}_own") for measure in MEASURES))
    )


def fiscal_year_to_date(shares: DataFrame, month: str) -> DataFrame:
    """Return the shares for ``month`` ('current') and for earlier months of its fiscal year ('history').

    A menu and area present in prior years but missing from this year's history gets a 'skeleton' row
    with null metrics, so that it remains visible in the client's UI.
    """
    year_start = fiscal_year_start(month)
    is_past = col("wr_dt") < month
    year_to_date = shares.filter(col("wr_dt").between(year_start, month)).withColumns(
        {
            "period": fiscal_period("wr_dt"),
            "kind": when(is_past, "history").otherwise("current"),
        }
    )
    placeholders = (
        shares.filter(is_past)
        .groupBy(*MENU_AREA_KEY, "mn_type_cd")
        .agg(bool_and(col("wr_dt") < year_start).alias("is_dormant"))
        .filter("is_dormant")
        .select(
            *MENU_AREA_KEY,
            "mn_type_cd",
            lit("").alias("period"),
            lit("skeleton").alias("kind"),
        )
    )
    return union_by_name(year_to_date.drop("wr_dt"), placeholders)


def _two_decimals(value: Column) -> Column:
    return half_up(value).cast("string")


def trend_export(shares: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Format shares for export with fiscal periods, client units, two-decimal strings and small-cell suppression."""
    volume_unit = when(col("mn_type_cd") == WHISKY, _WHISKY_UNIT).otherwise(_BEER_UNIT)
    market_texts = {
        "qt": _two_decimals(col("qt_market") / volume_unit),
        "amt": _two_decimals(col("amt_market") / _AMOUNT_UNIT),
        "bottle": _two_decimals(col("bottle_market")),
        "deal": col("deal_market").cast("string"),
    }
    is_disclosable = col("deal_market") >= settings.min_companies
    metric_columns = []
    for measure, market_text in market_texts.items():
        market, own, share, gap = (
            col(f"{measure}_{metric}") for metric in ("market", "own", "som", "gap")
        )
        share_text = (
            when(market != 0, _two_decimals(share))
            .when(own == 0, "NaN")
            .otherwise("Infinity")
        )
        for metric, text in {
            "market": market_text,
            "som": share_text,
            "gap": _two_decimals(gap),
        }.items():
            metric_columns.append(
                coalesce(when(is_disclosable, text), lit(_MISSING_VALUE)).alias(
                    f"{measure}_{metric}"
                )
            )
    with_address = shares.withColumn(
        "address", elt(col("addr_lvl") + 1, "addr1", "addr2", "addr3")
    )
    return with_address.select(
        "wr_dt",
        fiscal_period("wr_dt").alias("period"),
        *DISPLAY_AREA_KEY,
        *metric_columns,
    )


def get_first_seen_areas(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first-seen month per menu and area (``keys``), the only history that later fiscal years need."""
    return rows.groupBy(*keys).agg(F.min("wr_dt").alias("wr_dt"))


def web_view(exported: DataFrame, month: str) -> DataFrame:
    """Group :func:`trend_export` rows up to ``month`` by menu and area, with this fiscal year's periods as JSON."""

    def build_measure_struct(measure: str) -> Column:
        return struct(
            *(
                col(f"{measure}_{name}").alias(name.upper())
                for name in ("market", "som", "gap")
            )
        )

    entry = struct(
        "period",
        *(
            build_measure_struct(measure).alias(measure)
            for measure in _WEB_COLUMNS.values()
        ),
    )
    current_year_entries = collect_list(
        when(col("wr_dt") >= fiscal_year_start(month), entry)
    )
    json_columns = [
        to_json(map_from_arrays("periods.period", f"periods.{measure}")).alias(name)
        for name, measure in _WEB_COLUMNS.items()
    ]
    return (
        exported.filter(col("wr_dt") <= month)
        .groupBy(*DISPLAY_AREA_KEY)
        .agg(sort_array(current_year_entries).alias("periods"))
        .select(
            *DISPLAY_AREA_KEY,
            lit(fiscal_labels(month).year).alias("fiscal_year"),
            *json_columns,
        )
    )
