"""Tests for address resolution, building matching and the company master."""

import json
from datetime import datetime

import pytest

from tapledger.operators import addresses, companies
from tapledger.operators.masters import filter_company_source
from tapledger.plans import companies as jobs
from tapledger.plans.run import Run
from tapledger.sources.address_search import URL_SETTING
from tests.rows import (
    base,
    building,
    make_building_number,
    make_company,
    make_invoice,
    make_product,
    search,
    spelling,
)
from tests.support import (
    create_df,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)

HOUSE = make_building_number(1)
ANNEX = make_building_number(1, 2)
ELSEWHERE = make_building_number(2)
AMOUNTS_SCHEMA = (
    "com_rgno string, com_nm string, com_addr string, pop_order int, amt double"
)


def test_address_dictionary_uses_latest_resolved_search(spark):
    searches = [
        search(1, "a", [ELSEWHERE], day=1),
        search(3, " a\t", [None, ANNEX, "", HOUSE, ANNEX], day=2),
        search(2, "a", [HOUSE], day=2),
        search(4, "a", [HOUSE, ELSEWHERE], day=3),
        search(5, "a", None, day=4),
        search(6, "b", [""]),
        search(7, " ", [HOUSE]),
    ]
    resolved_df = addresses.address_dictionary(
        create_df(spark, "address_searches", searches)
    )
    assert collect_sorted_tuples(resolved_df, "src_adrs", "bd_mng_no", "hit_cnt") == [
        ("a", ANNEX, 3)
    ]


def test_buildings_are_deduplicated_to_latest_version(spark):
    updated_at = datetime(2022, 1, 1)
    versions = [building(HOUSE, 9), building(HOUSE, 1, updt_time=updated_at)]
    versions += [building(HOUSE, 2, updt_time=updated_at, sgg_nm=None)]
    assert collect_sorted_tuples(
        addresses.get_latest_buildings(create_df(spark, "buildings", versions)),
        "com_addr",
    ) == [("나래도,,달동,7,별로,12-3,01234",)]


def test_building_matched_by_road_and_lot_is_counted_once(spark):
    buildings = [
        building(HOUSE, 1),
        building(ANNEX, 2, jibn_ma_no=8),
        building(ELSEWHERE, 3, jibn_ma_no=9, bd_ma_no=50),
    ]
    expected = {
        "나래 솔시 별로 12-3, 달동 7": (2, HOUSE),
        "나래도 솔시 달동 8 2층": (1, ANNEX),
        "나래도 솔시 별로 12-3 달동 9": (3, None),
        "나래도 별로 12-3": (0, None),
        "가온 솔시 별로 12-3": (0, None),
        "(달동 7)": (0, None),
    }
    queue_df = addresses.build_search_queue(
        create_df(spark, "base_lines", [base(byr_addr=address) for address in expected])
    )
    matched_df = addresses.match_with_register(
        queue_df,
        addresses.get_latest_buildings(create_df(spark, "buildings", buildings)),
    )
    assert {
        address: tuple(result) for address, *result in matched_df.collect()
    } == expected


def test_company_building_selection_prioritizes_reported_products_over_amount(spark):
    rows = [
        ("B1", "", "beer hall ", 1, 5.0),
        ("B1", "Depot", "depot", 3, 900.0),
        ("B1", "Annex", "unknown", 2, 1.0),
    ]
    lookup_df = create_df(
        spark,
        "src_adrs string, bd_mng_no string",
        [("beer hall", ELSEWHERE), ("depot", HOUSE)],
    )
    representatives_df = companies.select_company_representatives(
        create_df(spark, AMOUNTS_SCHEMA, [*rows, ("B2", "Lost", None, 1, 1.0)]),
        lookup_df,
    )
    assert collect_sorted_tuples(representatives_df) == [("B1", ELSEWHERE, "Annex", 2)]


def test_unregistered_building_falls_back_to_parcel_address(spark):
    buildings = [
        building(HOUSE, 1, sgg_nm="솔시 동구"),
        building(ELSEWHERE, 2, zip_cd=None),
    ]
    building_numbers = {
        "own": HOUSE,
        "borrowed": ANNEX,
        "six parts": ELSEWHERE,
        "nowhere": make_building_number(3),
    }
    schema = "com_rgno string, com_nm string, bd_mng_no string, bldng_cnt int"
    representatives_df = create_df(
        spark,
        schema,
        [(name, name, number, 1) for name, number in building_numbers.items()],
    )
    refined_df = companies.refined_addresses(
        representatives_df,
        addresses.get_latest_buildings(create_df(spark, "buildings", buildings)),
    )
    assert collect_sorted_tuples(
        refined_df, "com_rgno", "matched_by", "addr2", "rnum"
    ) == [
        ("borrowed", "parcel", "솔시 동구", "12-3"),
        ("own", "building", "솔시 동구", "12-3"),
    ]


def test_company_master_uses_highest_priority_available_source(spark):
    company_ids = ["fixed", "refined", "carried", "legacy", "none"]
    amounts = [
        (id_, name, None, 3, amount)
        for id_ in company_ids
        for name, amount in (("Main", 5.0), ("Rare", 1.0))
    ]
    source_rows = [
        make_company("fixed", source="fixed"),
        make_company("idle", source="fixed"),
        make_company("idle master"),
    ]
    source_rows += [
        make_company("carried", source="fixed", use_yn="N"),
        make_company("legacy", com_nm=None),
    ]
    source_rows += [make_company(id_) for id_ in company_ids[:3]]
    source_rows += [
        make_company(id_, source="legacy", addr3d="동구 달동")
        for id_ in company_ids[:4]
    ]
    source_dfs = (
        filter_company_source(create_df(spark, "companies", source_rows), name)
        for name in ("fixed", "master", "legacy")
    )
    refined_df = create_df(
        spark,
        "companies",
        [make_company(id_, com_nm="Traced") for id_ in company_ids[:2]],
    )

    master_df = companies.company_master(
        create_df(spark, AMOUNTS_SCHEMA, amounts), refined_df, *source_dfs, "202210"
    )
    assert collect_sorted_tuples(
        master_df, "com_rgno", "origin", "com_nm", "addr2", "addr_date"
    ) == [
        ("carried", "carried", "Main", "솔시", "202209"),
        ("fixed", "fixed", "fixed bar", "솔시", "202210"),
        ("idle", "fixed", "idle bar", "솔시", "202210"),
        ("legacy", "legacy", "Main", "솔시 동구", "202210"),
        ("none", "none", None, None, None),
        ("refined", "refined", "Traced", "솔시", "202210"),
    ]


def test_address_dictionary_updates_are_order_independent_and_idempotent(
    spark, tmp_path
):
    searches = [
        search(1, "a", [HOUSE], month=1),
        search(2, "a", [ANNEX], month=2),
        search(3, "a", [ELSEWHERE], month=3),
    ]
    tables = write_tables(
        spark,
        tmp_path / "input",
        address_searches=[*searches, search(4, "b", [HOUSE], month=2)],
    )
    for month in ("202201", "202203", "202202", "202202"):
        dictionary_df = jobs.update_address_dictionary(
            Run(tables, str(tmp_path), month)
        )
    assert collect_sorted_tuples(dictionary_df, "src_adrs", "bd_mng_no") == [
        ("a", ELSEWHERE),
        ("b", HOUSE),
    ]


@pytest.fixture
def search_service(spark, tmp_path):
    """Stub the external address search service with one response file per supported query."""
    (tmp_path / "new road").write_text(json.dumps({"hits": [ANNEX]}))
    with session_settings(spark, {URL_SETTING: tmp_path.as_uri() + "/{query}"}):
        yield


@pytest.mark.usefixtures("search_service")
def test_search_service_is_queried_only_for_uncached_addresses(spark, tmp_path):
    raw_addresses = ["old road", "new road (rear)", "dead road"]
    lines = [
        make_invoice(month, byr_addr=address)
        for month in ("202201", "202202")
        for address in raw_addresses
    ]
    searches = [search(1, "old road", [HOUSE])]
    tables = write_tables(
        spark, tmp_path / "input", invoice_lines=lines, address_searches=searches
    )
    january_run = Run(tables, str(tmp_path / "warehouse"), "202201")

    assert collect_sorted_tuples(
        jobs.search_addresses(january_run), "src_adrs", "status", "hits"
    ) == [
        ("dead road", "failed", None),
        ("new road (rear)", "searched", [ANNEX]),
        ("old road", "logged", [HOUSE]),
    ]
    dictionary_df = jobs.update_address_dictionary(january_run)
    assert collect_sorted_tuples(dictionary_df, "src_adrs", "bd_mng_no") == [
        ("new road (rear)", ANNEX),
        ("old road", HOUSE),
    ]
    february_df = jobs.search_addresses(january_run.for_months("202202"))
    assert collect_sorted_tuples(february_df, "status") == [
        ("failed",),
        ("logged",),
        ("logged",),
    ]


def test_aggregates_amounts_by_population_for_buyers_and_suppliers(spark):
    lines = [
        base("라거"),
        base("라거", amount=-30.0),
        base("소주"),
        base("미검토"),
        base("unknown"),
    ]
    dictionary_rows = [
        spelling(),
        spelling("소주", "soju"),
        spelling("미검토", saw="안봄"),
    ]
    amounts_df = companies.aggregate_population_amounts(
        create_df(spark, "base_lines", [*lines, base(byr_nm="Moon")]),
        create_df(spark, "item_dictionary", dictionary_rows),
        create_df(
            spark, "item_master", [make_product(), make_product("soju", group_cd="S")]
        ),
    )
    assert collect_sorted_tuples(amounts_df.drop("com_addr")) == [
        ("byr", "B1", None, 1, 70.0),
        ("byr", "B1", None, 2, 100.0),
        ("byr", "B1", None, 3, 200.0),
        ("byr", "B1", "Moon", 1, 100.0),
        ("sup", "S1", None, 1, 170.0),
        ("sup", "S1", None, 2, 100.0),
        ("sup", "S1", None, 3, 200.0),
    ]


def test_district_moves_to_neighbourhood_only_when_city_has_exactly_one_district(spark):
    master_rows = [
        make_company("1", city="솔시 북구"),
        make_company("2", city="솔시 북구", addr3d=None),
        make_company("3", city="a b c"),
    ]
    master_rows += [make_company("4", city=None, addr3d=None)]
    result_df = companies.move_district_to_neighbourhood(
        create_df(spark, "companies", master_rows)
    )
    assert collect_sorted_tuples(result_df, "com_rgno", "addr2", "addr3d", "addr3") == [
        ("1", "솔시", "북구 달동", "북구 달동 별로"),
        ("2", "솔시", "북구", "북구 별로"),
        ("3", "a b c", "달동", "달동 별로"),
        ("4", None, None, None),
    ]


def test_counts_companies_by_address_source_and_age(spark):
    sources = [
        ("NEW", "202210"),
        ("NEW", "202210"),
        ("NEW", "202209"),
        ("FIX", None),
        (None, None),
    ]
    master_df = create_df(
        spark,
        "companies",
        [
            make_company(addr_type=addr_type, addr_date=month)
            for addr_type, month in sources
        ],
    )
    counts = collect_sorted_tuples(companies.address_source_counts(master_df))
    assert counts == [
        (None, None, 1),
        ("FIX", None, 1),
        ("NEW", "202209", 1),
        ("NEW", "202210", 2),
    ]
    assert collect_sorted_tuples(
        companies.summarize_address_coverage(master_df, "202210")
    ) == [
        ("bf1m", 0, "0.0%"),
        ("fix", 1, "20.0%"),
        ("new_current", 2, "66.7%"),
        ("new_earlier", 1, "33.3%"),
        ("old_current", 0, None),
        ("old_earlier", 0, None),
        ("refined", 4, "80.0%"),
        ("total", 5, "100.0%"),
        ("unrefined", 1, "20.0%"),
    ]
