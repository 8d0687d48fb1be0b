"""Tests for cohort size cutoffs, which the sample tables are too small to exercise."""

import pytest

from tapledger.operators import cohorts
from tests.rows import make_company, entry, make_product
from tests.support import create_df, collect_sorted_tuples

BOTTLE_BUYERS_SCHEMA = (
    "wr_dt string, byr_rgno string, addr1 string, volume double, own_volume double"
)


def test_market_codes_derive_from_container_origin_and_type(spark):
    coded = {
        "B01": {"vsl_type_cd": "KEG"},
        "B03": {},
        "B04": {"vsl_size": None},
        "B06": {"prod_cd": "import", "vsl_size": 330},
        "B07": {"prod_cd": "import"},
        "S01": {"group_cd": "S", "sj_type_cd": "T1", "vsl_size": 360},
        "S03": {"group_cd": "S", "sj_type_cd": "T4", "vsl_size": 360},
        "X99": {"mkt_cd": "X99", "item_id": None},
    }
    uncoded = {
        "a": {"item_id": "AB1"},
        "b": {"group_cd": "S"},
        "c": {"group_cd": "S", "sj_type_cd": "T6"},
    }
    items_df = create_df(
        spark,
        "item_master",
        [
            make_product(name, **overrides)
            for name, overrides in (coded | uncoded).items()
        ],
    )
    assert collect_sorted_tuples(cohorts.market_items(items_df), "item", "mkt_cd") == [
        (code, code) for code in coded
    ]


def test_top_buyers_breaks_ties_by_territory_then_id(spark):
    rows = [
        ("d", 9.0, 5),
        ("c", 5.0, None),
        ("b", 5.0, 1),
        ("e", 5.0, 1),
        ("a", 5.0, 2),
    ]
    schema = (
        "wr_dt string, post_cd string, byr_rgno string, amt double, territory_seq int"
    )
    buyers_df = create_df(
        spark,
        schema,
        [(month, "", *row) for month in ("202201", "202202") for row in rows],
    )
    assert collect_sorted_tuples(
        cohorts.get_top_buyers(buyers_df, 3), "wr_dt", "place", "byr_rgno"
    ) == [
        (month, rank, buyer)
        for month in ("202201", "202202")
        for rank, buyer in enumerate("dcb", 1)
    ]


def test_rival_and_loyal_segments_have_separate_size_limits(spark):
    volumes = {"r1": (9, None), "r2": (8, None), "r3": (7, None)}
    volumes |= {"mixed": (20, 9), "l1": (6, 3), "l2": (5, 5), "nil": (0, 0)}
    buyers_df = create_df(
        spark,
        BOTTLE_BUYERS_SCHEMA,
        [("202201", buyer, "나래도", *metrics) for buyer, metrics in volumes.items()],
    )
    cohort_df = cohorts.rival_and_loyal(
        buyers_df, create_df(spark, "control_lists", []), rival_size=2, loyal_size=1
    )
    actual = collect_sorted_tuples(cohort_df, "segment", "place", "byr_rgno")
    assert actual == [("loyal", 1, "l1"), ("rival", 1, "r1"), ("rival", 2, "r2")]


@pytest.mark.parametrize(
    ("size", "admitted"), [(0, []), (3, [9]), (5, [7, 7, 8, 9]), (99, [5, 7, 7, 8, 9])]
)
def test_top_up_panel_includes_all_ties_at_cutoff(spark, size, admitted):
    rivals = [
        (f"rival {index}", volume, None) for index, volume in enumerate([9, 8, 7, 7, 5])
    ]
    rows = [("p1", 1, None), ("p2", 2, 2), ("customer", 50, 1), *rivals]
    buyers_df = create_df(
        spark,
        BOTTLE_BUYERS_SCHEMA,
        [("202201", buyer, "나래도", *metrics) for buyer, *metrics in rows],
    )
    panel_df = create_df(
        spark,
        "control_lists",
        [entry("panel", code) for code in ("p1", "p1", "p2", "inactive")],
    )
    actual = collect_sorted_tuples(
        cohorts.top_up_panel(buyers_df, panel_df, size), "origin", "volume"
    )
    assert actual == [
        ("panel", 1),
        ("panel", 2),
        *(("topup", volume) for volume in admitted),
    ]


def test_retailer_ratios_use_separate_case_sizes_for_soju_and_beer(spark):
    key_schema = "wr_dt string, addr1 string, byr_rgno string, mkt_cd string"
    metric_schema = "volume double, amt double, own_volume double, own_amt double"
    rows = [
        ("202201", "나래도", "B1", "S01", 32_400, 5, 10_800, 5),
        ("202201", "나래도", "B2", "B03", 10_000, -5, 0, 0),
    ]
    ratios_df = cohorts.retailer_ratios(
        create_df(spark, f"{key_schema}, {metric_schema}", rows)
    )
    assert collect_sorted_tuples(
        ratios_df, "byr_rgno", "qt_ratio", "qt_own_ratio", "amt_ratio"
    ) == [
        ("B1", 75, 25, None),
        ("B2", 25, 0, None),
    ]


def test_retailer_sheet_cleans_names_and_rounds_case_quantities_half_up(spark):
    schema = "wr_dt string, addr1 string, byr_rgno string, mkt_cd string, volume double, amt double"
    purchases = [
        ("B1", "B03", 30.0, 1.0),
        ("B1", "S01", 10_800.0, 2.0),
        ("B2", "B01", 20.0, 4.0),
    ]
    master_rows = [
        make_company("B1", com_nm="=Moon=", dnum="7", rnum=""),
        make_company("B2", city=None, com_nm=None),
    ]
    analysis_df = create_df(
        spark, schema, [("202209", "나래도", *row) for row in purchases]
    )
    sheet_df = cohorts.retailer_sheet(
        analysis_df, create_df(spark, "companies", master_rows)
    )
    case_quantity = sheet_df.qt_territory.cast("string")
    assert collect_sorted_tuples(
        sheet_df, "byr_rgno", "retailer_name", "address", case_quantity, "amt_territory"
    ) == [
        ("B1", "Moon", "나래도 솔시 달동 7 별로  01234", "1.01", 7),
        ("B2", None, "나래도 달동 별로 01234", "1.01", 7),
    ]
