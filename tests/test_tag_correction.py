"""Tests for correcting tags in a previously tagged month."""

import pytest

from tapledger.errors import ValidationError, JobError, MissingInput, OutdatedInput
from tapledger.operators import dictionary
from tapledger.plans import restatement, tagging, upstream
from tapledger.plans.run import Run
from tapledger.queries.tagging import write_tag_sheet_csv
from tests.rows import TWO_BEERS, base, review, spelling, tagged
from tests.support import (
    fail_on_purpose,
    create_df,
    list_published_versions,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """A tagged month whose lines share one invoice and line number, including a return and an empty item name."""
    lines = [
        base(),
        base(),
        base(buyer="B2", amount=-30.0),
        base("신상", amount=7.0),
        base("", "S2", "B2", 5.0),
    ]
    tables = write_tables(
        spark,
        tmp_path / "in",
        base_lines=lines,
        item_master=TWO_BEERS,
        item_dictionary=[spelling()],
    )
    october_run = Run(tables, str(tmp_path / "warehouse"), "202210")
    tagging.tag_lines(october_run)
    return october_run


def sheet(run, *tags):
    rows = [review(name, tag) for name, tag in zip(["라거", "신상", ""], tags)]
    return write_tag_sheet_csv(create_df(run.spark, "tag_reviews", rows))


def test_correction_applies_each_new_sheet_and_is_idempotent(run):
    first_changes_df = tagging.correct_tags(run, sheet(run, "lager", "stout", "stout"))
    assert collect_sorted_tuples(first_changes_df) == [
        ("", "stout", 2, 2, 2, 12.0),
        ("lager", "lager", 3, 1, 2, 170.0),
    ]

    expected_changes = [
        ("lager", "stout", 3, 1, 2, 170.0),
        ("stout", "lager", 1, 1, 1, 5.0),
        ("stout", "stout", 1, 1, 1, 7.0),
    ]
    assert (
        collect_sorted_tuples(
            tagging.correct_tags(run, sheet(run, "stout", "stout", "lager"))
        )
        == expected_changes
    )
    versions = list_published_versions(run.warehouse)
    assert sum(version.startswith("corrected_dictionary/") for version in versions) == 2
    assert (
        collect_sorted_tuples(
            tagging.correct_tags(run, sheet(run, "stout", "stout", "lager"))
        )
        == expected_changes
    )
    assert list_published_versions(run.warehouse) == versions


def test_missing_or_invalid_sheet_publishes_nothing(run, tmp_path):
    versions = list_published_versions(run.warehouse)
    with pytest.raises(MissingInput):
        tagging.correct_tags(run, str(tmp_path / "no such sheet.csv"))
    with pytest.raises(ValidationError) as exc_info:
        tagging.correct_tags(run, sheet(run, "lager", "stout"))
    assert collect_sorted_tuples(exc_info.value.rows, "check_nm", "clean_nm") == [
        ("row_count", None),
        ("untagged_key", ""),
    ]
    assert list_published_versions(run.warehouse) == versions


def test_failed_correction_leaves_month_intact_but_stale_until_rerun(run, monkeypatch):
    path = sheet(run, "stout", "stout", "stout")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(dictionary, "tag_lines", fail_on_purpose)
        tagging.correct_tags(run, path)
    assert collect_sorted_tuples(run.read("tagged_lines").groupBy("item").count()) == [
        (None, 2),
        ("lager", 3),
    ]
    with pytest.raises(OutdatedInput):
        upstream.tagged_lines(run)
    assert collect_sorted_tuples(
        tagging.correct_tags(run, path), "old_item", "line_cnt"
    ) == [("", 2), ("lager", 3)]


def test_tagging_does_not_overwrite_restated_month(spark, run):
    restatement.restate_month(
        run.replacing(),
        create_df(spark, "tagged_lines", [tagged("stout", month="202210")]),
    )
    assert collect_sorted_tuples(tagging.tag_lines.ensure(run), "item") == [("stout",)]
    with pytest.raises(JobError, match="restated"):
        tagging.correct_tags(run, sheet(run, "lager", "lager", "lager"))
