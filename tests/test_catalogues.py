"""Tests for client catalogues, whose layout is configured in the control lists."""

import pytest

from tapledger.errors import BadArgument, MissingInput
from tapledger.plans.catalogues import write_client_catalogues
from tapledger.plans.run import Run
from tests.rows import entry, make_product
from tests.support import list_published_versions, collect_sorted_tuples, write_tables

PRODUCTS = [
    make_product("lager", ' a "b", c ', item_id="BZ10", mkt_cd="B09"),
    make_product("stout", None, item_id="BZ9"),
    make_product("cider", group_cd="", mkt_cd="X01"),
    make_product("mead", group_cd=None),
]
CONTROL_LISTS = [
    entry("catalogue_column", "items", "item", "제품", 1),
    entry("catalogue_column", "items/area/B", "item", "맥주", 2),
    entry("catalogue_column", "items/area/B", "mfg_nm", "Mfg. name", 1),
    entry("market_name", "B09", val="수제"),
    entry("market_name", "B03", val="큰 병"),
]


def make_run(spark, base_dir, control_lists):
    tables = write_tables(
        spark, base_dir / "input", item_master=PRODUCTS, control_lists=control_lists
    )
    return Run(tables, str(base_dir / "warehouse"), "202209")


def test_cells_round_trip_with_configured_headers(spark, tmp_path):
    cells_df = write_client_catalogues(make_run(spark, tmp_path, CONTROL_LISTS), "area")
    assert collect_sorted_tuples(cells_df) == [
        ("area/", "cider", 1, "NO", "1"),
        ("area/", "cider", 2, "제품", "cider"),
        ("area/B", "lager", 1, "NO", "2"),
        ("area/B", "lager", 2, "Mfg. name", ' a "b", c '),
        ("area/B", "lager", 3, "맥주", "lager"),
        ("area/B", "stout", 1, "NO", "1"),
        ("area/B", "stout", 2, "Mfg. name", ""),
        ("area/B", "stout", 3, "맥주", "stout"),
        ("market_items", "lager", 1, "ITEM", "lager"),
        ("market_items", "lager", 2, "MARKET_NAME", "수제"),
        ("markets", "B03", 1, "MARKET_NAME", "큰 병"),
        ("markets", "B03", 2, "MARKET_CODE", "B03"),
        ("markets", "B09", 1, "MARKET_NAME", "수제"),
        ("markets", "B09", 2, "MARKET_CODE", "B09"),
    ]


def test_unknown_column_or_client_fails_before_publishing(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        [*CONTROL_LISTS, entry("catalogue_column", "items/trend/W", "colour")],
    )
    with pytest.raises(MissingInput, match="colour"):
        write_client_catalogues(run)
    with pytest.raises(BadArgument):
        write_client_catalogues(run, "nobody")
    assert not list_published_versions(run.warehouse)
