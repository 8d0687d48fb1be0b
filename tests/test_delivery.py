"""Tests for monthly client delivery from the electronic and paper invoice feeds."""

from dataclasses import replace

import pytest

from tapledger.errors import AlreadyFinished, BadArgument, MissingInput
from tapledger.operators import marts
from tapledger.plans import closing, delivery, tagging
from tapledger.plans.run import Run
from tests.rows import (
    OWN_SHARE_RULES,
    TWO_BEERS,
    make_company,
    entry,
    make_invoice,
    menu,
    spelling,
    tagged,
)
from tests.support import (
    fail_on_purpose,
    list_published_versions,
    read_delimited_rows,
    collect_sorted_tuples,
    write_tables,
)

POST_CODES = {"B1": "01234", "B2": "01234", "B3": "09999"}


@pytest.fixture
def run(spark, tmp_path):
    """A run with three bars, where B3 is outside the post codes covered by the paper feed."""
    amounts = {"B1": 300.0, "B2": 100.0, "B3": 600.0}
    paper_invoices = [
        make_invoice("202301", buyer=buyer, amount=amount, feed="inv")
        for buyer, amount in amounts.items()
    ]
    sources = ("master", "fixed")
    tables = write_tables(
        spark,
        tmp_path / "input",
        invoice_lines=[
            *paper_invoices,
            make_invoice("202301", supplier="B1", buyer="B2"),
        ],
        tagged_lines=[tagged(buyer=buyer) for buyer in POST_CODES],
        item_master=TWO_BEERS,
        item_dictionary=[spelling()],
        menus=[menu("M1"), menu("T1", service="trend")],
        filter_rules=OWN_SHARE_RULES,
        companies=[
            make_company(buyer, source=source, post_cd=code)
            for buyer, code in POST_CODES.items()
            for source in sources
        ],
        control_lists=[
            entry("territory", "나래도"),
            entry("paper_post", "01234"),
            entry("wide_region", "나래도", "솔시"),
        ],
    )
    return Run(tables, str(tmp_path / "warehouse"), "202209")


def test_client_failure_is_isolated_and_retry_skips_completed_deliveries(
    run, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(marts, "matrix_mart", fail_on_purpose)
        assert collect_sorted_tuples(
            delivery.deliver_month(run).filter("status <> 'done'")
        ) == [("matrix", "failed", "mart_matrix")]
    versions_before_retry = list_published_versions(run.warehouse)
    assert (
        collect_sorted_tuples(delivery.deliver_month(run), "status") == [("done",)] * 6
    )
    assert all(
        "matrix" in version
        for version in list_published_versions(run.warehouse) - versions_before_retry
    )

    receipt = {row.output_nm: row for row in delivery.delivery_receipt(run).collect()}
    expected_counts = {
        "ANVR01": 2,
        "CD_ANVR": 7,
        "LV2W_MAP": 1,
        "COMP_INFO": 3,
        "web": 4,
        "marker": 1,
        "soju": 0,
        "lines": 0,
    }
    assert (
        len(receipt) == 28
        and {name: receipt[name].row_cnt for name in expected_counts} == expected_counts
    )
    assert receipt["ANALYSIS_RESULT"].retailer_header.startswith(
        "YM,VAT_NO,MARKET_CODE,"
    )
    (empty_sheet_dir,) = tmp_path.glob("warehouse/sheets/brand_report/**/report=soju")
    assert [row[:2] for row in read_delimited_rows(empty_sheet_dir)] == [
        ["wr_dt", "lvl"]
    ]


def test_paper_feed_uses_separate_vendors_cohort_and_month_label(run):
    paper_run = replace(run, feed="inv", months="202301")
    with pytest.raises(BadArgument):
        closing.close_paper_month(run)
    with pytest.raises(MissingInput, match="item_dictionary"):
        closing.close_paper_month(paper_run)

    tagging.get_dictionary_source_run(paper_run).publish(
        "item_dictionary", lambda: run.tables["item_dictionary"]
    )
    electronic_versions = list_published_versions(run.warehouse)
    assert collect_sorted_tuples(
        closing.close_paper_month(paper_run),
        "wr_dt",
        "area_ym",
        "byr_rgno",
        "qt_ratio",
        "amt_ratio",
    ) == [
        ("202301", "902301", "B1", 50.0, 75.0),
        ("202301", "902301", "B2", 50.0, 25.0),
    ]
    assert {
        version
        for version in list_published_versions(run.warehouse)
        if "feed=dti" in version
    } == electronic_versions
    with pytest.raises(AlreadyFinished):
        closing.close_paper_month(paper_run)
