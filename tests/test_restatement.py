"""Tests for restating a month that has already been delivered to clients."""

import json

import pytest

from tapledger.errors import AlreadyFinished, MissingInput
from tapledger.operators import checks
from tapledger.plans import retailer_service, trend_service
from tapledger.plans.restatement import restate_month
from tapledger.plans.run import Run
from tests.rows import OWN_SHARE_RULES, TWO_BEERS, make_company, entry, menu, tagged
from tests.support import (
    fail_on_purpose,
    create_df,
    list_published_versions,
    collect_sorted_tuples,
    write_tables,
)

PURCHASES = [("lager", "B1", 20.0), ("stout", "B2", 10.0), ("stout", "B3", 10.0)]


@pytest.fixture
def june(spark, tmp_path):
    """A run for the fiscal year's last month. An erroneous line from supplier S2 makes its share 75% (July: 50%)."""
    tagged_rows = [
        tagged(*purchase, month)
        for purchase in PURCHASES
        for month in ("202206", "202207")
    ]
    tables = write_tables(
        spark,
        tmp_path / "input",
        tagged_lines=[*tagged_rows, tagged("lager", "B4", 40.0, "202206", "S2")],
        item_master=TWO_BEERS,
        menus=[menu("T1", service="trend")],
        filter_rules=OWN_SHARE_RULES,
        companies=[
            make_company("B1"),
            make_company("B2"),
            make_company("B3"),
            make_company("B4", "가온특별시"),
        ],
        control_lists=[
            entry("territory", "나래도", seq=1),
            entry("territory", "가온특별시", seq=2),
        ],
    )
    return Run(tables, str(tmp_path / "warehouse"), "202206")


def test_restatement_propagates_to_next_fiscal_year_and_resumes_after_failure(
    june, monkeypatch
):
    july = june.for_months("202207")
    corrected_df = june.tables["tagged_lines"].filter("sup_rgno <> 'S2'")
    june.together(
        lambda: retailer_service.build_retailer_sheet(
            june.for_months(["202206", "202207"])
        ),
        lambda: [trend_service.publish_trend(run) for run in (june, july)],
    )
    versions_before = list_published_versions(june.warehouse)
    with pytest.raises(AlreadyFinished):
        restate_month(june, corrected_df)
    assert list_published_versions(june.warehouse) == versions_before

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(trend_service, "publish_trend", fail_on_purpose)
        restate_month(june.replacing(), corrected_df)
    assert collect_sorted_tuples(restate_month(june.replacing(), corrected_df)) == [
        ("retailer_sheet", "202206", "가온특별시", 0, 1, 0),
        ("retailer_sheet", "202206", "나래도", 3, 0, 0),
        ("retailer_sheet", "202207", "나래도", 3, 0, 0),
        ("trend_export", "202206", "가온특별시", 0, 3, 0),
        ("trend_export", "202206", "나래도", 3, 0, 0),
        ("trend_export", "202206", "전국", 1, 1, 1),
        ("trend_export", "202207", "나래도", 3, 0, 0),
        ("trend_export", "202207", "전국", 1, 1, 1),
        ("trend_web_view", "202206", "가온특별시", 0, 3, 0),
        ("trend_web_view", "202206", "나래도", 3, 0, 0),
        ("trend_web_view", "202206", "전국", 1, 1, 1),
        ("trend_web_view", "202207", "가온특별시", 0, 3, 0),
        ("trend_web_view", "202207", "나래도", 3, 0, 0),
        ("trend_web_view", "202207", "전국", 1, 1, 1),
    ]
    web_df = (
        trend_service.get_default_store(june)
        .table("web", "fiscal_year")
        .read("F23")
        .filter("addr1 = '전국'")
    )
    assert json.loads(web_df.first().data_qt) == {
        "F23P01": {"MARKET": "0.22", "SOM": "50.00", "GAP": "0.00"}
    }
    rewritten_partitions = {
        path.partition("/version=")[0]
        for path in list_published_versions(june.warehouse) - versions_before
    }
    assert (
        "sheets/retailer_export/companies/feed=dti/month=202206" in rewritten_partitions
    )
    assert {
        path.partition("/")[0] for path in rewritten_partitions if "202207" in path
    } == {"trend_export", "trend_web_view"}
    assert not june.finished_months("share_area")


def test_restatement_rejects_missing_or_incomplete_input(june, tmp_path):
    lines_df = june.tables["tagged_lines"]
    for invalid_input in (
        str(tmp_path / "nothing"),
        lines_df.drop("item"),
        lines_df.filter("wr_dt = '202207'"),
    ):
        with pytest.raises(MissingInput):
            restate_month(june.replacing(), invalid_input)
    assert not list_published_versions(june.warehouse)


def test_row_hash_comparison_covers_all_columns_and_is_null_safe(spark):
    def hash_rows(rows):
        df = create_df(spark, "area string, a string, b string", rows)
        return df.select("area", checks.hash_row(df).alias("digest"))

    old_df = hash_rows(
        [(None, None, "x"), ("moved", None, "x"), ("emptied", None, "x")]
    )
    new_df = hash_rows([(None, None, "x"), ("moved", "x", None), ("emptied", "", "x")])
    changes_df = checks.count_changes_by_group(old_df, new_df, ["area"])
    assert collect_sorted_tuples(changes_df) == [
        (None, 1, 0, 0),
        ("emptied", 1, 1, 1),
        ("moved", 1, 1, 1),
    ]
