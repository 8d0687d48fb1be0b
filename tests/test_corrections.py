"""Rerunning jobs on a populated warehouse produces updated results or raises an error, never stale results."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tapledger.errors import AlreadyFinished, MissingInput, OutdatedInput
from tapledger.operators import trend
from tapledger.plans import (
    area_service,
    closing,
    companies,
    extraction,
    lineage,
    marts,
    monitoring,
    retailer_service,
    tagging,
    trend_service,
    upstream,
)
from tapledger.plans.run import Run
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Tables
from tests.rows import (
    OWN_SHARE_RULES,
    TWO_BEERS,
    make_building_number,
    make_company,
    entry,
    make_invoice,
    menu,
    search,
    spelling,
    tagged,
)
from tests.support import read_delimited_rows, collect_sorted_tuples, write_tables

BUYERS = {"B1": 100, "B2": 20, "B3": 10}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Input tables for three bars. The largest buys the client's lager, and October adds a new item spelling."""
    tagged_rows = [
        tagged("lager" if buyer == "B1" else "stout", buyer, quantity, month)
        for month in ("202206", "202208", "202209")
        for buyer, quantity in BUYERS.items()
    ]
    texts = ["2000000000001;03;05;라거", "2000000000002;03;05;신상"]
    invoice_rows = [
        make_invoice(month, "S1", buyer, text)
        for month in ("202001", "202210")
        for buyer in BUYERS
        for text in texts
    ]
    searches = [
        search(month, f"street {month}", [make_building_number(month)], month=month)
        for month in range(1, 5)
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("input"),
        tagged_lines=tagged_rows,
        invoice_lines=invoice_rows,
        item_master=TWO_BEERS,
        item_dictionary=[spelling()],
        menus=[menu("M1"), menu("T1", service="trend")],
        filter_rules=OWN_SHARE_RULES,
        companies=[
            make_company(buyer, source=source)
            for buyer in BUYERS
            for source in ("master", "fixed")
        ],
        control_lists=[entry("territory", "나래도", seq=1)],
        address_searches=searches,
    )


@pytest.fixture
def run(tables, tmp_path):
    return Run(tables, str(tmp_path / "warehouse"), "202209")


@pytest.fixture
def corrected(spark, run):
    """The same run with replace=True and the largest buyer's quantities and amounts divided by 100."""
    divisor = when(col("byr_rgno") == "B1", 100).otherwise(1)
    lines_df = run.tables["tagged_lines"].withColumns(
        {name: col(name) / divisor for name in ("item_qt", "sup_amt")}
    )
    return replace(
        run,
        tables=Tables(spark, run.tables.folder, tagged_lines=lines_df),
        replace=True,
    )


def test_every_published_dataset_declares_lineage():
    source_code = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(lineage.__file__).parent.glob("*.py")
    )
    published = set(
        re.findall(
            r'(?:\.publish\(|_(?:by_group|totals|earlier_years)\(run, )\s*"(\w+)"',
            source_code,
        )
    )
    assert published == lineage.SOURCES.keys()
    assert all(lineage.upstream_of(name) <= published for name in published)


def test_tag_sheet_updates_propagate_to_closed_month_lines_and_shares(run, tmp_path):
    october_run = run.for_months("202210")
    sheet_path = tmp_path / "sheet.csv"

    def save_and_count_tags(tag):
        sheet_path.write_text(
            f"clean_nm,item_sz,item\n라거,500,lager\n신상,500,{tag}\n", encoding="utf-8"
        )
        assert (
            collect_sorted_tuples(
                tagging.save_tags(october_run, str(sheet_path)), "status"
            )
            == [("success",)] * 3
        )
        return collect_sorted_tuples(
            october_run.read("tagged_lines").groupBy("item").count()
        )

    assert set(
        collect_sorted_tuples(closing.close_month(october_run), "qt_market", "qt_ms")
    ) == {(15, 100)}
    assert save_and_count_tags("lager") == [("lager", 6)]
    assert (
        save_and_count_tags("stout")
        == save_and_count_tags("stout")
        == [("lager", 3), ("stout", 3)]
    )
    assert len(list((tmp_path / "warehouse/tagged_lines").rglob("_FINISHED"))) == 3
    assert collect_sorted_tuples(
        area_service.compute_area_shares(october_run).filter("lvl = 'L0'"),
        "qt_market",
        "qt_ms",
    ) == [(30, 50)]
    with pytest.raises(MissingInput):
        tagging.save_tags(october_run, str(tmp_path / "no such sheet.csv"))

    tagging.correct_dictionary(october_run, str(sheet_path))
    with pytest.raises(OutdatedInput, match="tagged_lines"):
        marts.build_trend_mart(october_run)


def test_mart_correction_propagates_to_cohort_and_exports(run, corrected, tmp_path):
    marts.build_area_mart(run)
    retailer_service.compute_retailer_ratios(run)
    marts.build_area_mart(corrected)
    cohort_df = retailer_service.select_cohort(replace(run, replace=True))
    assert collect_sorted_tuples(cohort_df, "place", "byr_rgno", "amt") == [
        (1, "B2", 20_000),
        (2, "B3", 10_000),
        (3, "B1", 1000),
    ]

    closing.run_services(run, "agg", "retailer")
    latest_version_dir = max(
        (tmp_path / "warehouse/sheets/retailer_export/ratios").rglob("version=*")
    )
    assert float(read_delimited_rows(latest_version_dir, "\t")[1][4]) == pytest.approx(
        100 / 31
    )


def test_replacing_sheet_does_not_rebuild_upstream_tables(run, tmp_path):
    for _ in range(2):
        retailer_service.build_retailer_sheet(replace(run, replace=True))
    version_counts = [
        len(list((tmp_path / "warehouse" / name).rglob("_FINISHED")))
        for name in ("cohort", "retailer_sheet")
    ]
    assert version_counts == [1, 2]


def test_corrected_or_older_trend_month_requires_replace_and_never_rolls_back_web_table(
    run, corrected
):
    def read_national_shares():
        web_df = (
            trend_service.get_default_store(run)
            .table("web", "fiscal_year")
            .read()
            .filter("addr1 = '전국'")
        )
        return re.findall(
            r'"(F23P..)":\{"MARKET":"[0-9.]+","SOM":"([0-9.]+)"', web_df.first().data_qt
        )

    trend_service.compute_trend_shares(run.for_months(["202206", "202208", "202209"]))
    for month in ("202208", "202209"):
        trend_service.publish_trend(run.for_months(month))
    trend_service.assemble_fiscal_year(run)
    with pytest.raises(AlreadyFinished, match="already shows 202209"):
        trend_service.publish_trend(run.for_months("202208"))

    trend_service.compute_trend_shares(corrected.for_months(["202208", "202209"]))
    with pytest.raises(AlreadyFinished, match="other figures"):
        trend_service.publish_trend(run)
    assert read_national_shares() == [("F23P02", "76.92"), ("F23P03", "76.92")]

    trend_service.publish_trend(corrected.for_months("202208"))
    assert read_national_shares() == [("F23P02", "3.23"), ("F23P03", "3.23")]
    history_df = trend_service.assemble_fiscal_year(run).filter("kind = 'history'")
    assert history_df.first().qt_som == pytest.approx(100 / 31)


def test_address_dictionary_includes_searches_from_skipped_and_later_months(run):
    companies.update_address_dictionary(run.for_months("202201"))
    stored_df = companies.update_address_dictionary(run.for_months("202203"))
    assert collect_sorted_tuples(stored_df, "src_adrs") == [
        ("street 1",),
        ("street 2",),
        ("street 3",),
    ]
    assert upstream.address_dictionary(run).count() == 4


def with_unreadable_month(run, table_name, month, table_dir):
    """Return a run backed by a copy of the table with one month's partition corrupted, so scanning it fails."""
    run.tables[table_name].write.partitionBy("wr_dt").parquet(str(table_dir))
    for path in (table_dir / f"wr_dt={month}").glob("*.parquet"):
        path.write_bytes(b"damaged on purpose for the test")
    lines_df = run.spark.read.schema(SCHEMAS[table_name]).parquet(str(table_dir))
    return replace(
        run, tables=Tables(run.spark, run.tables.folder, **{table_name: lines_df})
    )


def test_base_and_collection_trend_prune_month_partitions(run, tmp_path):
    extraction.update_vendors(run.for_months("202001"))
    october_run = with_unreadable_month(
        run.for_months("202210"), "invoice_lines", "202001", tmp_path / "lines"
    )
    assert extraction.build_base(october_run).count() == 6
    assert collect_sorted_tuples(
        monitoring.report_collection_trend(october_run), "wr_dt", "raw_cnt"
    ) == [("202210", 6)]


def test_publish_trend_reads_one_fiscal_year_and_computes_web_view_once(
    run, tmp_path, monkeypatch
):
    trend_service.publish_trend(run.for_months("202208"))
    captured_views = []
    original_web_view = trend.web_view
    monkeypatch.setattr(
        trend,
        "web_view",
        lambda *args: captured_views.append(original_web_view(*args))
        or captured_views[-1],
    )
    september_run = with_unreadable_month(
        run, "tagged_lines", "202206", tmp_path / "lines"
    )
    assert ("web", "F23", 4, 4) in collect_sorted_tuples(
        trend_service.publish_trend(september_run)
    )
    assert len(captured_views) == 1 and september_run.finished_months(
        "trend_web_view"
    ) == ["202208", "202209"]
