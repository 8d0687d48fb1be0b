"""Tests for share aggregation and the area, trend and matrix outputs derived from it."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, concat_ws, lit, struct

from tapledger.operators import area_share, cells, marts, matrix, trend
from tapledger.operators.cells import ShareDefinitions
from tests.rows import (
    HOUSEHOLD_TEXT,
    TWO_BEERS,
    make_company,
    entry,
    menu,
    make_product,
    tagged,
)
from tests.support import create_df, collect_sorted_tuples

MEMBERS_SCHEMA = (
    "mn_id string, crtn_ym string, group_cd string, role_cd string, item string"
)


@pytest.fixture(scope="module")
def book(spark):
    """Share definitions for one menu created in 202208, with lager as numerator and both beers as denominator."""
    roles = [("deno", "lager"), ("deno", "stout"), ("nume", "lager")]
    return ShareDefinitions.of(
        create_df(
            spark, MEMBERS_SCHEMA, [("M1", "202208", "B", *role) for role in roles]
        )
    )


def create_input_dfs(spark, lines, companies, control_lists=(), products=TWO_BEERS):
    tables = {
        "tagged_lines": lines,
        "item_master": products,
        "companies": companies,
        "control_lists": control_lists,
    }
    return [create_df(spark, name, rows) for name, rows in tables.items()]


def area_mart(spark, *args, **kwargs):
    lines_df, items_df, companies_df, control_lists_df = create_input_dfs(
        spark, *args, **kwargs
    )
    return marts.area_mart(
        marts.end_buyer_lines(lines_df, items_df, control_lists_df),
        items_df,
        companies_df,
    )


def test_share_totals_match_reference_when_baskets_span_multiple_bitmask_words(spark):
    rng = Random(1)
    products = [f"P{i}" for i in range(20)]
    roles = ("deno", "nume")
    baskets = {
        (f"M{i}", role): rng.sample(products, 4) for i in range(100) for role in roles
    }
    facts = [
        (
            month,
            "B",
            f"B{buyer}",
            f"town {buyer % 5}",
            rng.choice(products),
            rng.randrange(-3, 10),
        )
        for month in ("202201", "202202")
        for buyer in rng.choices(range(40), k=200)
    ]
    amounts = defaultdict(int)
    buyers = defaultdict(set)
    for month, _, buyer, town, item, amount in facts:
        for menu_id, role in (key for key, basket in baskets.items() if item in basket):
            for area in (town, "all"):
                amounts[month, menu_id, area, role] += amount
                buyers[month, menu_id, area, role].add(buyer)
    expected = [
        (
            *key,
            *(amounts[(*key, role)] for role in roles),
            *(len(buyers[(*key, role)]) for role in roles),
        )
        for key in sorted({key[:3] for key in amounts if key[3] == "deno"})
    ]

    members = [
        (menu_id, "", "B", role, item)
        for (menu_id, role), basket in baskets.items()
        for item in basket
    ]
    definitions = ShareDefinitions.of(create_df(spark, MEMBERS_SCHEMA, members))
    facts_df = create_df(
        spark,
        "wr_dt string, group_cd string, buyer string, town string, item string, amount long",
        facts,
    )
    town_cells_df = cells.build_basket_cells(
        facts_df, definitions, "buyer", {"amt": "amount"}, ["town"]
    )
    totals_df = cells.compute_share_totals(
        cells.roll_up(town_cells_df, [col("area"), struct(lit("all").alias("town"))]),
        definitions,
    )
    assert len(definitions.mask_words) == 4
    assert (
        collect_sorted_tuples(
            totals_df,
            "wr_dt",
            "mn_id",
            "town",
            "amt_market",
            "amt_own",
            "com_market",
            "com_own",
        )
        == expected
    )


def test_area_mart_keeps_on_premise_purchases_of_end_buyers_with_address(spark):
    lines = [
        tagged(buyer=buyer)
        for buyer in ("bar", "bar", "listed", "reseller", "no post code", "no master")
    ]
    lines += [tagged(buyer="bar", item_nm=HOUSEHOLD_TEXT, supplier="plant")]
    lines += [
        tagged("cider", "reseller", supplier="plant"),
        tagged(buyer="reseller", month="202208"),
    ]
    companies = [
        make_company("bar", addr3r=None),
        make_company("listed"),
        make_company("no post code", post_cd=None),
    ]
    companies += [make_company("reseller", "누리특별자치시")]
    mart_df = area_mart(
        spark,
        lines,
        companies,
        [entry("plant", "plant"), entry("first_trade", "listed")] * 2,
    )
    assert collect_sorted_tuples(
        mart_df, "wr_dt", "byr_rgno", "volume", "addr2", "addr3r", "sup_addr1"
    ) == [
        ("202208", "reseller", 5000.0, "전체", "별로", "주소없음"),
        ("202209", "bar", 10000.0, "솔시", "전체", "주소없음"),
    ]


def test_areas_with_fewer_than_three_buyers_are_masked(spark, book):
    companies = [
        make_company("B1", city="솔시 동구"),
        make_company("B2", city="솔시 동구"),
        make_company("B3", city="솔시 서구"),
    ]
    lines = [
        tagged("lager", "B1", 1),
        tagged("stout", "B1", 9),
        tagged("stout", "B2", 10),
        tagged("stout", "B3", 12),
    ]
    mart_df = area_mart(spark, [*lines, tagged(month="202207")], companies)
    shares_df = area_share.area_shares(mart_df, book, ["L0", "L2", "L2S"])
    metrics_col = concat_ws(" ", *area_share.SHARE_COLUMNS)
    assert collect_sorted_tuples(
        shares_df, "wr_dt", "lvl", "addr1", "addr2", metrics_col, "yn"
    ) == [
        ("202209", "L0", "전국", "", "16.00 3.12 0.32 3.12 3.00 33.33", ""),
        ("202209", "L2", "나래도", "솔시 동구", "0.00 0.00 0.00 0.00 0.00 0.00", "Y"),
        ("202209", "L2", "나래도", "솔시 서구", "0.00 0.00 0.00 0.00 0.00 0.00", "Y"),
        ("202209", "L2S", "나래도", "솔시", "16.00 3.12 0.32 3.12 3.00 33.33", ""),
    ]


def test_regional_shares_count_suppliers_and_round_half_up(spark, book):
    sales_by_supplier = {"S1": ("lager", 1), "S2": ("stout", 15), "S3": ("stout", 16)}
    sales = [
        tagged(item, quantity=quantity, supplier=supplier_id)
        for supplier_id, (item, quantity) in sales_by_supplier.items()
    ]
    suppliers = [
        make_company(supplier_id, city="솔시 동구") for supplier_id in sales_by_supplier
    ]
    lines_df, items_df, companies_df, control_lists_df = create_input_dfs(
        spark, sales, suppliers, [entry("wide_region", "나래도", "솔시", "East")] * 2
    )
    mart_df = marts.supplier_mart(
        marts.end_buyer_lines(lines_df, items_df, control_lists_df),
        items_df,
        companies_df,
        control_lists_df,
    )
    shares_df = area_share.region_shares(area_share.region_totals(mart_df, book))
    metrics_col = concat_ws(" ", *area_share.SHARE_COLUMNS)
    assert collect_sorted_tuples(shares_df, "wide_region", metrics_col, "yn") == [
        ("East", "16.00 3.13 0.32 3.13 3.00 33.33", None)
    ]


@pytest.fixture(scope="module")
def national_trend(spark, book):
    """National trend for three buyers over five months, with a calendar gap and one month that nets to zero."""
    lager_quantities = {
        "202204": 10,
        "202206": 20,
        "202207": 60,
        "202208": -20,
        "202209": 20,
    }
    lines = [
        tagged("lager", "B1", quantity, month)
        for month, quantity in lager_quantities.items()
    ]
    lines += [
        tagged("stout", buyer, 10, month)
        for month in lager_quantities
        for buyer in ("B2", "B3")
    ]
    mart_df = marts.trend_mart(
        *create_input_dfs(
            spark, lines, [make_company(buyer) for buyer in ("B1", "B2", "B3")]
        )
    )
    shares_df = trend.trend_shares(trend.aggregate_trend_totals(mart_df, book)).filter(
        "addr1 = '전국'"
    )
    return spark.createDataFrame(shares_df.toArrow())


def test_share_gap_requires_two_valid_consecutive_months(national_trend):
    assert collect_sorted_tuples(
        trend.trend_export(national_trend),
        "period",
        "qt_market",
        "qt_som",
        "qt_gap",
        "deal_market",
    ) == [
        ("F22P10", "0.17", "33.33", "-", "3"),
        ("F22P12", "0.22", "50.00", "-", "3"),
        ("F23P01", "0.44", "75.00", "25.00", "3"),
        ("F23P02", "0.00", "Infinity", "-", "3"),
        ("F23P03", "0.22", "50.00", "-", "3"),
    ]


def test_web_view_contains_fiscal_year_to_date(national_trend):
    export_df = trend.trend_export(national_trend)
    july_json = '{"F23P01":{"MARKET":"0.44","SOM":"75.00","GAP":"25.00"}}'
    assert collect_sorted_tuples(
        trend.web_view(export_df, "202207"), "fiscal_year", "data_qt"
    ) == [("F23", july_json)]
    assert collect_sorted_tuples(
        trend.web_view(export_df, "202307"), "fiscal_year", "data_qt"
    ) == [("F24", "{}")]


def test_area_with_only_prior_year_history_keeps_skeleton_row(national_trend):
    july_df, august_df = (
        trend.fiscal_year_to_date(national_trend, month)
        for month in ("202207", "202208")
    )
    assert collect_sorted_tuples(july_df, "period", "kind", "qt_som") == [
        ("", "skeleton", None),
        ("F23P01", "current", 75.0),
    ]
    assert collect_sorted_tuples(august_df, "period", "kind") == [
        ("F23P01", "history"),
        ("F23P02", "current"),
    ]


def test_matrix_includes_unsold_brands_and_counts_null_brands_in_market_total(spark):
    brands = {"lager": "lager", "stout": "stout", "plain": None}
    products = [
        make_product(name, brnd_nm=brand, mkt_ctgy_nm="Normal", tier_nm="Top")
        for name, brand in brands.items()
    ]
    sales = [tagged("lager", quantity=1), tagged("plain", quantity=3)]
    lines_df, items_df, companies_df, control_lists_df = create_input_dfs(
        spark,
        sales,
        [make_company()],
        [entry("branch", "나래도", "솔시", "North")],
        products,
    )
    trade_df = matrix.city_trade(
        marts.matrix_mart(lines_df, items_df, companies_df, control_lists_df)
    )
    shares_df = matrix.matrix_shares(
        matrix.compute_denominators(trade_df),
        matrix.compute_numerators(trade_df),
        items_df,
        control_lists_df,
    )
    overall_df = shares_df.filter(
        "division = 'Quantity' AND category = 'Total' AND tier = 'Total'"
    )
    assert shares_df.count() == 2 * (1 + 4 + 4)
    assert collect_sorted_tuples(
        overall_df, "brand", "branch", "market_vol", "market_ms"
    ) == [
        ("Total", "North", 2000.0, 25.0),
        ("lager", "North", 2000.0, 25.0),
        ("stout", "North", 2000.0, 0.0),
    ]


def test_brand_share_is_computed_per_container_and_masked_below_three_buyers(spark):
    products = [
        make_product("lager"),
        make_product("stout", None),
        make_product("can", vsl_type_cd="CAN"),
    ]
    sales = [
        tagged("lager", "B1", 1),
        tagged("stout", "B2", 15),
        tagged("stout", "B3", 16),
        tagged("can", "B1"),
    ]
    buyers = [
        make_company("B1"),
        make_company("B2"),
        make_company("B3", post_cd="09999"),
        make_company("far", "바다도"),
    ]
    mart_df = area_mart(
        spark, [*sales, tagged("lager", "far")], buyers, products=products
    )
    share_rows = area_share.brand_shares(
        mart_df, create_df(spark, "item_master", products)
    ).collect()

    def format_rows(level):
        columns = [
            "post_cd",
            *area_share.BRAND_COLUMNS,
            *area_share.SHARE_COLUMNS,
            "yn",
        ]
        return sorted(
            "|".join(str(row[name]) for name in columns)
            for row in share_rows
            if row.lvl == level
        )

    assert {row.report for row in share_rows} == {"beer"}
    # 1/32 is 3.125% and 31/32 is 96.875%; both are ties and use half-even rounding.
    assert format_rows("L0") == [
        "|BOTTLE|500|Velmora|lager|16.00|3.12|0.32|3.12|3.00|33.33|",
        "|BOTTLE|500||stout|16.00|96.88|0.32|96.88|3.00|66.67|",
        "|CAN|500|Velmora|can|0.00|0.00|0.00|0.00|0.00|0.00|Y",
    ]
    assert [line for line in format_rows("L5") if line.startswith("09999")] == [
        "09999|BOTTLE|500||stout|0.00|0.00|0.00|0.00|0.00|0.00|Y"
    ]


def test_combined_menu_sums_buyer_counts_without_deduplicating(spark):
    area_schema = "wr_dt string, addr_lvl int, addr1 string, addr2 string, addr3 string"
    metrics_schema = (
        "mn_id string, qt_own double, amt_own double, bottle_own double, deal_own long"
    )
    own_metrics = [
        ("T1", 5.0, 50.0, 1.0, 1),
        ("T2", -2.0, 20.0, 2.0, 1),
        ("T3", 9.0, 90.0, 9.0, 9),
    ]
    totals_df = create_df(
        spark,
        f"{area_schema}, {metrics_schema}",
        [("202209", 0, "전국", "", "", *row) for row in own_metrics],
    )
    menus = [menu("both", service="trend", sum_of=["T1", "T2", "T1", None, "unknown"])]
    menus += [
        menu("retired", service="trend", sum_of=["T3"], use_yn="N"),
        menu("T1", service="trend"),
    ]
    combined_df = trend.combined_menus(totals_df, create_df(spark, "menus", menus))
    assert collect_sorted_tuples(combined_df) == [
        ("202209", "both", 0, "전국", "", "", 3.0, 70.0, 3.0, 2)
    ]


def test_audit_lists_lines_of_category_fully_offset_by_returns(spark):
    products = [
        make_product("lager", mkt_ctgy_nm="Normal"),
        make_product("stout", mkt_ctgy_nm="Draught"),
    ]
    sales = [
        tagged("lager", quantity=2),
        tagged("lager", quantity=-2),
        tagged("stout", quantity=1),
    ]
    lines_df, items_df, companies_df, control_lists_df = create_input_dfs(
        spark, sales, [make_company()], products=products
    )
    mart_df = marts.matrix_mart(lines_df, items_df, companies_df, control_lists_df)
    audit_df = matrix.find_negative_cell_lines(mart_df, matrix.city_trade(mart_df))
    assert collect_sorted_tuples(
        audit_df,
        "mkt_ctgy_nm",
        "volume",
        "sup_amt",
        "market_amt",
        "cate_amt",
        "is_return",
    ) == [
        ("Normal", -1000.0, -2000.0, 1000.0, 0.0, True),
        ("Normal", 1000.0, 2000.0, 1000.0, 0.0, False),
    ]
