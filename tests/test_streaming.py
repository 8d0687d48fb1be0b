"""Tests for streaming jobs across restarts, covering late-arriving rows and idempotent batch replay."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapledger.plans.extraction import land_months
from tapledger.plans.run import Run
from tapledger.sources.datasets import Dataset
from tapledger.sources.tables import Tables
from tapledger.streaming import jobs
from tapledger.streaming.inbox import FileStreamSource, create_replay_source
from tapledger.streaming.intake import InvoiceIntake, get_active_runs
from tests.rows import (
    ARRIVAL_TIME,
    OWN_SHARE_RULES,
    TWO_BEERS,
    base,
    make_building_number,
    make_company,
    make_invoice,
    menu,
    search,
    spelling,
    tagged,
)
from tests.support import (
    create_arrow_table,
    create_df,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Yield a helper that writes rows to the source directory, runs a streaming job and returns its output.

    With ``crash``, the job first fails after publishing the batch but before checkpointing it, then restarts.
    """
    source_dir = tmp_path / "inbox"
    original_publish = Dataset.publish
    source_dir.mkdir()

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    def run_job(job, table_name, rows, *master_tables, crash=False):
        if rows:
            pq.write_table(
                create_arrow_table(table_name, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        job_args = (
            FileStreamSource(spark, str(source_dir)),
            str(tmp_path / "output"),
            *master_tables,
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Dataset, "publish", publish_then_fail)
                job(*job_args).result()
        return job(*job_args).result()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_job


def test_invoice_lines_are_stored_exactly_once(feed):
    line = make_invoice(sup_nm="a")
    resent_line = make_invoice(sup_nm="a", rcv_ts=ARRIVAL_TIME + timedelta(days=400))
    near_duplicates = [
        make_invoice(sup_addr="a"),
        make_invoice(sup_nm="a", sup_addr=""),
    ]
    assert feed(jobs.take_in_invoices, "invoice_lines", []).isEmpty()
    assert feed(jobs.take_in_invoices, "invoice_lines", [line, line]).count() == 1
    stored_df = feed(
        jobs.take_in_invoices,
        "invoice_lines",
        [resent_line, *near_duplicates, make_invoice("202112")],
        crash=True,
    )
    assert collect_sorted_tuples(stored_df, "wr_dt", "sup_nm", "sup_addr") == [
        ("202112", None, None),
        ("202201", None, "a"),
        ("202201", "a", None),
        ("202201", "a", ""),
    ]


@pytest.fixture
def drafted(monkeypatch):
    """Capture every DataFrame passed to ``Dataset.draft`` during a test."""
    captured_dfs, original_draft = [], Dataset.draft

    def capture_draft(dataset, df, *args, **kwargs):
        captured_dfs.append(df)
        return original_draft(dataset, df, *args, **kwargs)

    monkeypatch.setattr(Dataset, "draft", capture_draft)
    return captured_dfs


def test_lines_are_shuffled_once_when_fingerprints_are_not_broadcast(
    spark, tmp_path, drafted, capsys
):
    lines = [make_invoice(iss_id=f"I{i % 5}", item_no=str(i)) for i in range(40)]
    intake = InvoiceIntake(spark, str(tmp_path))
    intake.add(create_df(spark, "invoice_lines", lines[:10]), 0)
    drafted.clear()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        intake.add(create_df(spark, "invoice_lines", lines + lines), 1)
        drafted[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_tuples(intake.read()) == collect_sorted_tuples(
        create_df(spark, "invoice_lines", lines)
    )


def test_large_batch_is_written_in_bounded_files_sorted_by_invoice(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("tapledger.streaming.intake._ROWS_PER_TASK", 20)
    lines = [
        make_invoice(iss_id=f"I{min(i % 10, 4)}", item_no=str(i)) for i in range(100)
    ]
    stored_df = feed(jobs.take_in_invoices, "invoice_lines", lines)
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        create_df(spark, "invoice_lines", lines)
    )
    for path in stored_df.inputFiles():
        invoice_ids = [row.iss_id for row in spark.read.parquet(path).collect()]
        assert invoice_ids == sorted(invoice_ids)
        assert len(invoice_ids) <= 20


@pytest.mark.parametrize("copies, merged_early", [(3, False), (30, True)])
def test_deduplication_keeps_earliest_arrival(
    spark, tmp_path, drafted, capsys, monkeypatch, copies, merged_early
):
    monkeypatch.setattr("tapledger.streaming.intake._ROWS_PER_TASK", 20)
    existing_line = make_invoice(item_no="7")
    earliest_line = make_invoice(rcv_ts=ARRIVAL_TIME)
    duplicates = [
        make_invoice(rcv_ts=ARRIVAL_TIME + timedelta(days=days))
        for days in range(1, copies)
    ]
    intake = InvoiceIntake(spark, str(tmp_path))
    intake.add(create_df(spark, "invoice_lines", [existing_line]), 0)
    drafted.clear()
    intake.add(
        create_df(
            spark,
            "invoice_lines",
            [make_invoice(rcv_ts=None), *duplicates, earliest_line, existing_line],
        ),
        1,
    )
    assert collect_sorted_tuples(intake.read()) == collect_sorted_tuples(
        create_df(spark, "invoice_lines", [existing_line, earliest_line])
    )
    drafted[0].explain()
    assert ("partial_min" in capsys.readouterr().out) == merged_early


def test_active_fingerprint_run_count_stays_small():
    assert [get_active_runs(last_run) for last_run in (0, 3, 8, 9, 64, 74)] == [
        [],
        [3, 2, 1],
        [8],
        [9, 8],
        [64],
        [74, 73, 72, 64],
    ]
    assert max(len(get_active_runs(last_run)) for last_run in range(9000)) < 30


def test_duplicates_are_detected_after_fingerprint_compaction(
    spark, tmp_path, listed_paths
):
    def create_batch_df(*invoice_numbers):
        lines = [
            make_invoice(iss_id=f"I{number}", iss_dt="20220102" if number % 2 else None)
            for number in invoice_numbers
        ]
        return create_df(spark, "invoice_lines", lines)

    intake = InvoiceIntake(spark, str(tmp_path))
    for batch_id in range(8):
        intake.add(create_batch_df(batch_id), batch_id)
    listed_paths.clear()
    intake.add(create_batch_df(0, 3, 8), 8)
    listed_partitions = set(
        re.findall(r"(batch|run)=0*([0-9]+)", " ".join(listed_paths))
    )
    assert listed_partitions == {("batch", "8"), ("run", "8"), ("run", "9")}
    InvoiceIntake(spark, str(tmp_path)).add(create_batch_df(0, 3, 8), 8)
    assert collect_sorted_tuples(intake.read(), "iss_id") == [
        (f"I{number}",) for number in range(9)
    ]


def test_lands_month_from_streaming_intake(spark, feed, tmp_path):
    feed(
        jobs.take_in_invoices, "invoice_lines", [make_invoice(), make_invoice(feed="")]
    )
    assert (
        feed(
            jobs.take_in_invoices,
            "invoice_lines",
            [make_invoice("202202"), make_invoice(feed="")],
        ).count()
        == 3
    )
    run = Run(
        Tables(spark, tmp_path / "nothing"), str(tmp_path / "warehouse"), "202201"
    )
    assert collect_sorted_tuples(
        land_months(run, str(tmp_path / "output"))
    ) == collect_sorted_tuples(create_df(spark, "invoice_lines", [make_invoice()]))


def test_supplier_verdict_switches_between_accepted_and_rejected(feed):
    def update_verdict(*texts, crash=False):
        rows = [make_invoice(text=text) for text in texts]
        verdicts_df = feed(
            jobs.watch_supplier_verdicts, "invoice_lines", rows, crash=crash
        )
        return collect_sorted_tuples(verdicts_df, "line_cnt", "verdict", "liquor_amt")

    assert update_verdict("1234567890;beer") == [(1, "ratio", 100.0)]
    assert update_verdict("ice", "ice", "ice", crash=True) == [(4, "rejected", 0.0)]
    assert update_verdict(";03;05beer") == [(5, "strict", 200.0)]


def test_late_lines_are_counted_by_issue_date(feed):
    assert feed(jobs.watch_daily_collection, "invoice_lines", []).isEmpty()
    feed(
        jobs.watch_daily_collection,
        "invoice_lines",
        [make_invoice(iss_dt="20220123"), make_invoice(iss_dt="20220230")],
    )
    late_line = make_invoice(iss_dt="20220123", rcv_ts=ARRIVAL_TIME + timedelta(days=1))
    daily_counts_df = feed(jobs.watch_daily_collection, "invoice_lines", [late_line])
    assert collect_sorted_tuples(
        daily_counts_df, "issue_day", "line_cnt", "late_cnt"
    ) == [("20220123", 2, 1), ("unknown", 1, 0)]


def test_returns_clear_urgent_flag_on_queued_spelling(spark, feed, tmp_path):
    tables = write_tables(spark, tmp_path / "input", item_dictionary=[spelling()])
    queue_df = feed(
        jobs.queue_new_spellings,
        "base_lines",
        [base(), base("신상", amount=500_000.0)],
        tables,
    )
    assert collect_sorted_tuples(queue_df, "clean_nm", "urgent") == [("신상", True)]
    queue_df = feed(
        jobs.queue_new_spellings,
        "base_lines",
        [base("신상", amount=-1.0, iss_dt=None)],
        tables,
    )
    assert collect_sorted_tuples(queue_df, "line_cnt", "first_dt", "urgent") == [
        (2, "20221001", False)
    ]


def test_address_upsert_ignores_late_arriving_older_search(feed):
    feed(
        jobs.upsert_addresses,
        "address_searches",
        [search(1, "a", [make_building_number(1)], day=5)],
    )
    second_batch = [
        search(2, "a", [make_building_number(2)], day=4),
        search(3, "a", [], day=6),
    ]
    second_batch += [search(4, "b", [make_building_number(3)])]
    stored_df = feed(
        jobs.upsert_addresses, "address_searches", second_batch, crash=True
    )
    assert collect_sorted_tuples(stored_df, "src_adrs", "search_id") == [
        ("a", 1),
        ("b", 4),
    ]


def test_national_shares_update_incrementally(spark, feed, tmp_path):
    master_tables = {
        "item_master": TWO_BEERS,
        "filter_rules": OWN_SHARE_RULES,
        "menus": [menu(service="trend")],
    }
    tables = write_tables(
        spark, tmp_path / "input", companies=[make_company()], **master_tables
    )
    feed(
        jobs.watch_national_shares,
        "tagged_lines",
        [tagged("stout", quantity=30)],
        tables,
    )
    second_batch = [tagged("lager"), tagged(buyer="unknown")]
    shares_df = feed(
        jobs.watch_national_shares, "tagged_lines", second_batch, tables, crash=True
    )
    assert collect_sorted_tuples(shares_df, "qt_market", "qt_som") == [(20000.0, 25.0)]


def test_replay_reads_table_in_place_if_it_has_enough_files(spark, sample, tmp_path):
    lines_df = create_df(spark, "base_lines", [base(str(i)) for i in range(6)])
    lines_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "base_lines.parquet")
    )
    assert create_replay_source(
        Tables(spark, tmp_path), "base_lines"
    ) == FileStreamSource(spark, str(tmp_path / "base_lines.parquet"), 2)

    split_df = spark.read.parquet(create_replay_source(sample, "base_lines").folder)
    assert len(split_df.inputFiles()) == 3
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        sample["base_lines"]
    )
