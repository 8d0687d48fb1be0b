"""Tests for sanity-check metrics, generic data quality checks and dataset diffs."""

import pytest

from tapledger.errors import ValidationError
from tapledger.operators import checks, verification
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        ("202212", "S1", "steady", "own", 10.0),
        ("202212", "S1", "gone", "rival", 30.0),
        ("202301", "S1", "steady", "own", 20.0),
        ("202301", "S2", "steady", None, 10.0),
        ("202301", "S2", "new", "own", 10.0),
        ("202303", "S1", "steady", "own", 99.0),
    ]
    schema = (
        "wr_dt string, sup_rgno string, byr_rgno string, maker string, volume double"
    )
    return create_df(spark, schema, rows).selectExpr(
        "*", "'beer' AS pop", "0D AS amount", "maker = 'own' AS is_own"
    )


def test_month_over_month_changes_require_consecutive_months(facts):
    changes_df = verification.compare_to_prior_period(
        verification.aggregate_population_totals(facts), 1
    )
    assert collect_sorted_tuples(
        changes_df, "wr_dt", "measure", "total_change", "own_change", "share_diff"
    ) == [
        ("202301", "amount", None, None, None),
        ("202301", "volume", 0.0, 2.0, 0.5),
    ]


def test_retention_uses_companies_present_in_both_months(facts):
    assert collect_sorted_tuples(verification.retention(facts)) == [
        ("beer", "202301", 0.5, 0.75, 3.0, 2.0, None)
    ]


def test_share_drift_includes_makers_from_either_month(facts):
    drift_df = verification.maker_share_drift(facts)
    assert collect_sorted_tuples(drift_df, "maker", "drift") == [
        ("", 0.25),
        ("own", 0.5),
        ("rival", -0.75),
    ]


def test_datasets_are_compared_on_common_columns(spark):
    old = [
        ("same", None, 1, "x"),
        ("blank", None, 1, "x"),
        (None, "a", 1, "x"),
        ("dropped", "a", 1, "x"),
    ]
    new = [
        ("same", None, 1),
        ("same", None, 1),
        ("blank", "", 1),
        (None, "b", 2),
        ("added", "a", 1),
    ]
    old = create_df(
        spark, "id string, name string, size int, note string", old
    ).withColumnRenamed("size", "size.ml")
    new = create_df(spark, "id string, name string, size int", new).withColumnRenamed(
        "size", "size.ml"
    )
    assert collect_sorted_tuples(checks.diff_by_key(old, new, ["id"])) == [
        (None, "changed", "name,size.ml"),
        ("added", "only_new", ""),
        ("blank", "changed", "name"),
        ("dropped", "only_old", ""),
    ]
    assert collect_sorted_tuples(checks.summarize_diff(old, new)) == [
        (4, 5, "note", "")
    ]


@pytest.mark.parametrize("keys", ["a", "abb", "abc"])
def test_missing_duplicate_or_extra_keys_fail_validation(spark, keys):
    actual_df, expected_df = (
        create_df(spark, "key string", [(key,) for key in key_values])
        for key_values in (keys, "ab")
    )
    with pytest.raises(ValidationError):
        checks.require_one_row_per_key(actual_df, expected_df, ["key"])


def test_changed_menus_reports_actual_and_expected_changes(spark):
    shares_schema = "mn_id string, area string, share double"
    members_schema = "mn_id string, role_cd string, item string"
    unchanged_rows = [("steady", "north", None), ("silent", "north", 1.0)]
    changed_df = verification.changed_menus(
        create_df(
            spark,
            shares_schema,
            [*unchanged_rows, ("moved", "north", 1.0), ("surprise", "north", None)],
        ),
        create_df(
            spark,
            shares_schema,
            [
                *unchanged_rows,
                ("moved", "north", 2.0),
                ("moved", "south", 2.0),
                ("surprise", "north", 0.0),
            ],
        ),
        create_df(
            spark,
            members_schema,
            [("steady", "deno", "lager"), ("silent", "nume", "lager")],
        ),
        create_df(
            spark,
            members_schema,
            [("steady", "deno", "lager"), ("moved", "deno", "stout")],
        ),
    )
    assert collect_sorted_tuples(changed_df) == [
        ("moved", True, 1, 2),
        ("silent", True, 0, 0),
        ("surprise", False, 1, 1),
    ]
