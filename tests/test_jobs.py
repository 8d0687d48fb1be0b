"""Tests for the monthly warehouse jobs: outputs, input validation and restart behaviour."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tapledger.errors import AlreadyFinished, ValidationError, MissingInput
from tapledger.operators import extraction as extraction_steps
from tapledger.operators import marts as mart_steps
from tapledger.operators import matrix
from tapledger.plans import (
    area_service,
    catalogues,
    closing,
    extraction,
    feed_service,
    matrix_service,
    retailer_service,
    trend_service,
    verification,
)
from tapledger.plans.run import Run
from tapledger.settings import Settings
from tapledger.sources.client_tables import ParquetClientStore, ParquetClientTable
from tapledger.sources.tables import Tables
from tests.rows import (
    OWN_SHARE_RULES,
    make_company,
    entry,
    make_invoice,
    menu,
    make_product,
    spelling,
    tagged,
)
from tests.support import (
    create_df,
    read_delimited_rows,
    collect_sorted_tuples,
    write_tables,
)

BUYERS = ["B1", "B2", "B3"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Input for three bars: two closed months of tagged lines, then two of raw invoices where B3 becomes a supplier."""
    tagged_rows = [
        tagged("stout", buyer, 10, month)
        for month in ("202208", "202209")
        for buyer in BUYERS
    ]
    raw_invoices = [
        make_invoice(month, buyer=buyer)
        for month in ("202210", "202211")
        for buyer in BUYERS
    ]
    paper_invoices = [
        make_invoice("202210", supplier, feed="inv") for supplier in ("S1", "grocer")
    ]
    beers = [
        make_product("lager", dist_nm="Quorrin", mkt_ctgy_nm="Normal"),
        make_product("stout", "Other", item_id="BZ0"),
    ]
    control_rows = [
        entry("territory", "나래도", seq=1),
        entry("paper_post", "09999"),
        entry("non_liquor_add", "grocer"),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("input"),
        tagged_lines=[
            *tagged_rows,
            tagged("lager", "B1", 10, "202208"),
            tagged("lager", "B1", 30, "202209"),
        ],
        invoice_lines=[
            *raw_invoices,
            make_invoice("202211", "B3", "B4"),
            *paper_invoices,
        ],
        item_master=beers,
        item_dictionary=[spelling()],
        menus=[menu("M1"), menu("T1", service="trend")],
        filter_rules=OWN_SHARE_RULES,
        companies=[
            make_company("B1"),
            make_company("B2", post_cd="09999"),
            make_company("B3"),
        ],
        control_lists=control_rows,
    )


@pytest.fixture
def run(tables, tmp_path):
    return Run(tables, str(tmp_path), "202209")


def stop(*_, **__):
    raise OSError("stopped")


def list_commit_markers(directory):
    return sorted(directory.rglob("_FINISHED"))


@pytest.mark.parametrize(
    "arguments", [{"months": "2022-09"}, {"months": []}, {"feed": "fax"}]
)
def test_run_rejects_invalid_arguments(run, arguments):
    with pytest.raises(ValueError):
        replace(run, **arguments)


@pytest.mark.parametrize(("stage", "client"), [("all", "all"), ("mart", "nobody")])
def test_services_reject_invalid_arguments_before_writing(run, tmp_path, stage, client):
    with pytest.raises(ValueError, match="must be one of"):
        closing.run_services(run, stage, client)
    assert not list(tmp_path.iterdir())


def test_overwriting_committed_month_requires_replace(run, tmp_path):
    october_run = run.for_months("202210")
    extraction.extract_liquor(october_run)
    with pytest.raises(AlreadyFinished):
        extraction.extract_liquor(october_run)
    assert extraction.extract_liquor(replace(october_run, replace=True)).count() == 3
    assert (
        len(list_commit_markers(tmp_path / "liquor_lines/feed=dti/month=202210")) == 2
    )


def test_extraction_reads_landed_months_without_source_table(spark, run, tmp_path):
    extraction.land_months(run.for_months("202210"))
    with pytest.raises(AlreadyFinished):
        extraction.land_invoices(run.tables["invoice_lines"], run.warehouse)
    run_without_source = replace(run, tables=Tables(spark, tmp_path / "nothing"))
    assert (
        extraction.extract_liquor(run_without_source.for_months("202210")).count() == 3
    )
    with pytest.raises(MissingInput):
        extraction.extract_liquor(run_without_source.for_months("202211"))


def test_empty_month_requires_allow_empty(run):
    with pytest.raises(MissingInput, match="203001"):
        extraction.extract_liquor(run.for_months(["202210", "203001"]))
    assert not run.finished_months("liquor_lines")
    assert extraction.extract_liquor(
        replace(run, months="203001", allow_empty=True)
    ).isEmpty()


def test_reach_estimate_uses_stored_summaries_without_source_lines(
    spark, run, tmp_path
):
    verification.summarise_reach(run.for_months(["202208", "202209"]))
    master_tables = {name: run.tables[name] for name in ("item_master", "companies")}
    run_without_lines = replace(
        run,
        tables=Tables(spark, tmp_path / "nothing", **master_tables),
        months=["202208", "202209"],
    )
    reach_df = verification.estimate_reach(run_without_lines).filter("addr1 = '전국'")
    assert collect_sorted_tuples(reach_df, "brnd_nm", "buyer_cnt") == [
        ("lager", 1),
        ("stout", 3),
    ]


def test_failed_task_publishes_nothing(spark, run):
    failing_df = spark.range(8, numPartitions=8).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        run.publish("numbers", lambda: failing_df)
    assert not run.finished_months("numbers")
    assert run.publish("numbers", lambda: spark.range(8)).count() == 8


def test_incremental_runs_match_backfill(run, tmp_path):
    months = ["202210", "202211"]
    backfill_run = replace(run, warehouse=str(tmp_path / "backfill"), months=months)
    run.together(
        lambda: [extraction.build_base(run.for_months(month)) for month in months],
        lambda: extraction.build_base(backfill_run),
    )
    for name in ("vendors", "retailer_changes", "base_lines"):
        assert collect_sorted_tuples(run.read(name, months)) == collect_sorted_tuples(
            backfill_run.read(name)
        )
    assert collect_sorted_tuples(run.read("new_buyers", ["202211"]), "rgno") == [
        ("B4",)
    ]
    assert read_delimited_rows(
        tmp_path / "sheets/retailer_counts/feed=dti/month=202211"
    )[1] == ["202211", "2", "1", "1"]


def test_close_month_resumes_after_last_committed_stage(run, tmp_path, monkeypatch):
    october_run = run.for_months("202210")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(mart_steps, "area_mart", stop)
        closing.close_month(october_run)
    markers_before = list_commit_markers(tmp_path)
    assert october_run.finished_months(
        "tagged_lines"
    ) and not october_run.finished_months("mart_area")

    monkeypatch.setattr(extraction_steps, "base_lines", stop)
    shares_df = closing.close_month(october_run)
    assert collect_sorted_tuples(
        shares_df, "lvl", "qt_market", "qt_ms", "com_market"
    ) == [("L0", 15, 100, 3), ("L1", 15, 100, 3)]
    assert {
        path.relative_to(tmp_path).parts[0]
        for path in list_commit_markers(tmp_path)
        if path not in markers_before
    } == {
        "mart_area",
        "headline_shares",
    }
    with pytest.raises(AlreadyFinished):
        closing.close_month(october_run)


def test_client_failure_does_not_block_other_clients(run, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(mart_steps, "trend_mart", stop)
        statuses = collect_sorted_tuples(
            closing.run_services(run, "mart"), "dataset", "status"
        )
    assert statuses == [
        ("mart_area", "done"),
        ("mart_matrix", "done"),
        ("mart_trend", "failed"),
    ]
    assert (
        collect_sorted_tuples(closing.run_services(run, "mart"), "status", "row_cnt")
        == [("done", 4)] * 3
    )
    assert len(list_commit_markers(tmp_path / "mart_area")) == 1

    monkeypatch.setattr(mart_steps, "trend_mart", stop)
    assert collect_sorted_tuples(
        closing.run_services(run.for_months("202209"), "mart", "trend"), "status"
    ) == [("done",)]


def test_updated_exclusions_apply_to_next_extraction(run):
    paper_run = replace(run, months="202210", feed="inv")
    extraction.review_exclusions(paper_run)
    extraction.update_exclusions(paper_run)
    assert collect_sorted_tuples(extraction.extract_liquor(paper_run), "sup_rgno") == [
        ("S1",)
    ]


def test_area_export_uses_per_file_columns_and_paper_feed_month_label(run, tmp_path):
    area_service.export_area_shares(replace(run, feed="inv"), delimiter="|")

    def read_export_lines(name):
        return [
            "|".join(row)
            for row in read_delimited_rows(tmp_path / "sheets/area_export" / name, "|")
        ]

    assert read_export_lines("ANVR02") == [
        "YM|ANVR_SET_CD|LEVEL1|LEVEL2|NUMER_CD|DENOM_CD|QT_MARKET|QT_MS|AMT_MARKET|AMT_MS|COM_MARKET|COM_MS|YN",
        "902209|ANVR02|나래도|솔시|OWN|ALL|30.00|50.00|0.60|50.00|3.00|33.33|",
    ]
    assert read_export_lines("ADDR05") == [
        "YM|LEVEL1|LEVEL2|POST_CD",
        "902209|나래도|솔시|01234",
        "902209|나래도|솔시|09999",
    ]
    assert (
        read_export_lines("CD_DIMENSION")[1]
        == '902209|||OWN|mfg_nm = "Velmora"||ALL|group_cd = "B"'
    )
    assert read_export_lines("CD_ANVR")[-1] == "902209|ANVR13|13|Level2W"


def test_trend_gaps_use_stored_previous_month(spark, run):
    trend_service.compute_trend_shares(run.for_months("202208"))
    september_tables = Tables(
        spark,
        run.tables.folder,
        tagged_lines=run.tables["tagged_lines"].filter("wr_dt = '202209'"),
    )
    shares_df = trend_service.compute_trend_shares(
        replace(run, tables=september_tables)
    )
    assert set(collect_sorted_tuples(shares_df, "wr_dt", "qt_som", "qt_gap")) == {
        ("202209", 50.0, 25.0)
    }

    for _ in range(2):
        fiscal_year_df = trend_service.assemble_fiscal_year(run)
    assert collect_sorted_tuples(fiscal_year_df.groupBy("kind").count()) == [
        ("current", 4),
        ("history", 4),
    ]


def test_trend_marker_is_written_only_after_row_counts_reconcile(run, monkeypatch):
    trend_service.export_trend(run.for_months(["202208", "202209"]))
    marker_table = trend_service.get_default_store(run).table("marker", "period")
    original_load = ParquetClientTable.load

    def load_with_missing_web_rows(table, rows, period):
        original_load(table, rows.limit(1) if period == "F23" else rows, period)

    with monkeypatch.context() as patch, pytest.raises(ValidationError) as exc_info:
        patch.setattr(ParquetClientTable, "load", load_with_missing_web_rows)
        trend_service.publish_trend(run)
    assert ("web", "F23", 4, 1) in collect_sorted_tuples(exc_info.value.rows)
    assert not marker_table.has("F23P03")

    load_counts = collect_sorted_tuples(trend_service.publish_trend(run))
    assert load_counts == [
        ("export", "F23P03", 4, 4),
        ("marker", "F23P03", 1, 1),
        ("web", "F23", 4, 4),
    ]


def test_transaction_delivery_is_idempotent(spark, run, tmp_path):
    store = ParquetClientStore(spark, str(tmp_path / "client"))
    for month in ("202208", "202209", "202209"):
        feed_service.deliver_transactions(run.for_months(month), store)
    delivered_df = store.table("transactions", "wr_dt").read()
    assert collect_sorted_tuples(delivered_df, "wr_dt", "seq", "cnt") == [
        ("202208", 1, 10),
        ("202209", 1, 30),
    ]


@pytest.mark.parametrize(
    ("arguments", "cohort"),
    [
        ({"feed": "inv"}, ["B2"]),
        (
            {"settings": Settings(cohort_rule="rival_and_loyal", rival_size=1)},
            ["B1", "B2"],
        ),
    ],
)
def test_retailer_ratios_apply_cohort_rule(run, tmp_path, arguments, cohort):
    retailer_service.compute_retailer_ratios(replace(run, **arguments))
    assert [
        row[1]
        for row in read_delimited_rows(tmp_path / "sheets/retailer_export/ratios", "\t")
    ] == ["VAT_NO", *cohort]


def test_matrix_report_writes_sorted_sheet_per_category(run, tmp_path):
    matrix_service.compute_matrix_shares(run)
    (total_dir,) = (tmp_path / "sheets/matrix_report").rglob("sheet=Total")
    header, *rows = read_delimited_rows(total_dir)
    assert header == list(matrix_service.HEADINGS.values())
    assert [row[header.index("Brand")] for row in rows] == ["Total"] * 2 + [
        "lager"
    ] * 4 + ["stout"] * 4
    assert len(read_delimited_rows(total_dir.parent / "sheet=Normal")) > 1
    assert (
        read_delimited_rows(total_dir.parent / "sheet=Draught")
        == read_delimited_rows(total_dir.parent / "sheet=Others")
        == [header]
    )


def test_matrix_audit_fails_on_null_metric(run):
    metrics = {
        **dict.fromkeys(matrix.METRIC_COLUMNS, lit(1.0)),
        "cate_ms": lit(None).cast("double"),
    }
    run.publish("share_matrix", lambda: run.spark.range(1).withColumns(metrics))
    with pytest.raises(ValidationError, match="null figure"):
        matrix_service.audit_matrix(run)
    assert not run.finished_months("matrix_negative_lines")


def test_totals_report_writes_volume_and_amount_sheets(run, tmp_path):
    verification.verify_month_on_month(run)
    sheets = {
        sheet_dir.name: read_delimited_rows(sheet_dir)
        for sheet_dir in (tmp_path / "sheets").rglob("measure=*")
    }
    assert sheets["measure=volume"][1][:4] == [
        "area_domestic_beer",
        "202209",
        "20000.0",
        "30000.0",
    ]
    assert sheets["measure=amount"][1][:4] == [
        "area_domestic_beer",
        "202209",
        "40000.0",
        "60000.0",
    ]


def test_catalogue_uses_custom_header_mapping(run, tmp_path):
    catalogues.write_item_catalogue(
        run, "trend", headings={"item": "제품", "list_no": "번호"}
    )
    assert read_delimited_rows(tmp_path / "sheets/catalogue") == [
        ["제품", "번호"],
        ["stout", "1"],
        ["lager", "2"],
    ]


def test_catalogue_columns_and_market_names_come_from_control_lists(
    spark, run, tmp_path
):
    column_specs = [
        ("items/area/B", "mfg_nm", "제조사", 2),
        ("items/area/B", "item", "맥주", 1),
        ("items/trend", "item", None),
    ]
    control_rows = [
        *(entry("catalogue_column", *spec) for spec in column_specs),
        entry("market_name", "B03", val="큰 병"),
    ]
    run = replace(
        run,
        tables=Tables(
            spark,
            run.tables.folder,
            control_lists=create_df(spark, "control_lists", control_rows),
        ),
    )
    catalogues.write_item_catalogue(run)
    catalogues.write_market_catalogue(run)
    catalogue_dir = tmp_path / "sheets/catalogue"
    expected_area_rows = [
        ["NO", "맥주", "제조사"],
        ["1", "stout", "Other"],
        ["2", "lager", "Velmora"],
    ]
    assert read_delimited_rows(catalogue_dir / "items/area/B") == expected_area_rows
    assert read_delimited_rows(catalogue_dir / "items/trend/B") == [
        ["NO", "item"],
        ["1", "stout"],
        ["2", "lager"],
    ]
    assert read_delimited_rows(catalogue_dir / "items/matrix/B")[0] == list(
        catalogues.ITEM_HEADINGS.values()
    )
    assert read_delimited_rows(catalogue_dir / "markets")[1:] == [
        ["B03", "큰 병", "lager"],
        ["B03", "큰 병", "stout"],
    ]
    assert read_delimited_rows(catalogue_dir / "market_codes") == [
        ["Market", "Market Name"],
        ["B03", "큰 병"],
    ]


def test_end_to_end_run_delivers_all_client_files(run, tmp_path):
    assert set(collect_sorted_tuples(closing.run_services(run, "whole"), "status")) == {
        ("done",)
    }
    manifest = {row.sheet: row for row in closing.delivered_files(run).collect()}
    assert manifest.keys() == {
        sheet for sheets in closing.CLIENT_SHEETS.values() for sheet in sheets
    }
    for row in manifest.values():
        delimiter = closing.CLIENT_SHEETS[row.client][row.sheet].delimiter
        header, *data_rows = read_delimited_rows(
            tmp_path / "sheets" / row.sheet, delimiter
        )
        assert (", ".join(header), len(data_rows)) == (row.header, row.row_cnt)
    assert [
        "|".join(fields)
        for fields in read_delimited_rows(
            tmp_path / "sheets/retailer_export/companies", "\t"
        )
    ] == [
        "YM|VAT_NO|RETAILER_NAME|ADDRESS|LEVEL1|LEVEL2|LEVEL3|POST_CD|ADDRESS_CNT|TERRITORY|QT_TERRITORY|AMT_TERRITORY",
        "202209|B1|B1 bar|나래도 솔시 달동 별로 01234|나래도|솔시|달동|01234|1|나래도|3.00|60000.00",
        "202209|B2|B2 bar|나래도 솔시 달동 별로 09999|나래도|솔시|달동|09999|1|나래도|3.00|60000.00",
        "202209|B3|B3 bar|나래도 솔시 달동 별로 01234|나래도|솔시|달동|01234|1|나래도|3.00|60000.00",
    ]
    assert trend_service.get_default_store(run).table("marker", "period").has("F23P03")


def test_mart_failure_skips_downstream_stages(run, monkeypatch):
    monkeypatch.setattr(mart_steps, "trend_mart", stop)
    statuses = set(
        collect_sorted_tuples(
            closing.run_services(run, "whole", "trend"), "stage", "status"
        )
    )
    assert statuses == {("mart", "failed"), ("agg", "skipped"), ("deliver", "skipped")}


def test_reports_menus_affected_by_item_master_change(spark, run, tmp_path):
    old_master_df = run.tables["item_master"].withColumn("mfg_nm", lit("Velmora"))
    old_master_df.write.parquet(str(tmp_path / "old/item_master.parquet"))
    assert collect_sorted_tuples(
        verification.report_changed_menus(run, str(tmp_path / "old"))
    ) == [("M1", True, 5, 5)]
    with pytest.raises(MissingInput):
        verification.report_changed_menus(run, str(tmp_path / "nothing"))


def test_menu_coverage_report_reflects_filter_rule_changes(spark, run):
    assert verification.verify_menus(run).isEmpty()
    tables_with_missing_rules = Tables(
        spark,
        run.tables.folder,
        filter_rules=run.tables["filter_rules"].filter("fltr_id = 'OWN'"),
    )
    uncovered_df = verification.verify_menus(
        replace(run, tables=tables_with_missing_rules)
    )
    assert collect_sorted_tuples(uncovered_df, "service_cd", "item", "line_cnt") == [
        ("area", "stout", 3),
        ("trend", "stout", 3),
    ]
