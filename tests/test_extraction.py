"""Tests for extracting base lines from raw invoice lines and maintaining the trader lists."""

import pytest

from tapledger.operators import extraction, trader_lists
from tests.rows import HOUSEHOLD_TEXT, ON_PREMISE_TEXT, entry, make_invoice
from tests.support import create_df, collect_sorted_tuples

LOOSE_MATCH_TEXT = "1234567890;beer"
VENDORS_SCHEMA = "rgno string, since_ym string"
SUPPLIERS_SCHEMA = "wr_dt string, sup_rgno string"


def test_validation_flags_missing_zero_or_malformed_fields(spark):
    invalid_overrides = [
        {"item_nm": None},
        {"item_sz": None},
        {"item_up": None},
        {"sup_amt": None},
        {"sup_amt": 0.0},
    ]
    invalid_overrides += [
        {"item_qt": quantity} for quantity in (None, "0.00", "1,200", "6병")
    ]
    lines_df = create_df(
        spark,
        "invoice_lines",
        [
            make_invoice(item_qt=" -0.5 "),
            *({**make_invoice(), **override} for override in invalid_overrides),
        ],
    )
    assert [
        row.valid for row in extraction.with_validation_flags(lines_df).collect()
    ] == [True, *[False] * len(invalid_overrides)]


def test_supplier_conformity_is_classified_per_month(spark):
    texts_by_month_and_supplier = {
        ("202201", "half"): [LOOSE_MATCH_TEXT, "ice"],
        ("202202", "half"): [LOOSE_MATCH_TEXT, "ice", "ice"],
        ("202201", "once"): [ON_PREMISE_TEXT, "ice", "ice"],
        ("202201", "blank"): [";ice"],
    }
    rows = [
        make_invoice(month, supplier, text=text)
        for (month, supplier), texts in texts_by_month_and_supplier.items()
        for text in texts
    ]
    lines_df = create_df(spark, "invoice_lines", rows * 2)

    assert collect_sorted_tuples(
        extraction.classify_supplier_conformity(lines_df),
        "wr_dt",
        "sup_rgno",
        "verdict",
    ) == [
        ("202201", "blank", "ratio"),
        ("202201", "half", "ratio"),
        ("202201", "once", "strict"),
        ("202202", "half", "rejected"),
    ]
    suppliers_df = extraction.conforming_suppliers(lines_df)
    assert collect_sorted_tuples(suppliers_df) == [
        ("202201", "half"),
        ("202201", "once"),
    ]
    liquor_df = extraction.filter_liquor_lines_by_supplier(lines_df, suppliers_df)
    assert (
        collect_sorted_tuples(liquor_df, "item_nm")
        == [(LOOSE_MATCH_TEXT,)] * 2 + [(ON_PREMISE_TEXT,)] * 2
    )


def test_extend_vendors_preserves_first_seen_month(spark):
    existing_df = create_df(
        spark, VENDORS_SCHEMA, [("old", None), ("old", None), ("recent", "202112")]
    )
    suppliers_df = create_df(
        spark,
        SUPPLIERS_SCHEMA,
        [("202201", "old"), ("202201", "recent"), ("202203", "new"), ("202202", "new")],
    )
    vendors_df = trader_lists.extend_vendors(existing_df, suppliers_df)
    assert collect_sorted_tuples(vendors_df) == [
        ("new", "202202"),
        ("old", None),
        ("recent", "202112"),
    ]


def test_retail_lines_exclude_buyer_from_first_month_as_wholesaler(spark):
    buyers = ["bar", "old", "turned", None]
    rows = [
        make_invoice(month, buyer=buyer)
        for month in ("202201", "202202")
        for buyer in buyers
    ]
    lines_df = create_df(spark, "invoice_lines", rows)
    retail_df = extraction.retail_lines(
        lines_df,
        create_df(spark, VENDORS_SCHEMA, [("old", None), ("turned", "202202")]),
    )
    assert collect_sorted_tuples(retail_df, "wr_dt", "byr_rgno") == [
        ("202201", "bar"),
        ("202201", "turned"),
        ("202202", "bar"),
    ]


def test_base_contains_only_parsed_on_premise_lines(spark):
    refund_row = make_invoice(amount=-100.0, item_sz="0.5L", item_up=-10.0)
    excluded_rows = [
        make_invoice(text=HOUSEHOLD_TEXT),
        make_invoice(item_sz="BOX"),
        make_invoice(text="2000000000001;03;05;★"),
    ]
    base_df = extraction.base_lines(
        extraction.on_premise_lines(
            create_df(spark, "invoice_lines", [refund_row, *excluded_rows])
        )
    )
    parsed_rows = collect_sorted_tuples(
        base_df,
        "clean_nm",
        "item_sz",
        "barcode",
        "type_cd",
        "channel",
        "item_qt",
        "item_up",
    )
    assert parsed_rows == [("라거", 500.0, "R2000000000001", "05", "03", -10.0, 10.0)]


def test_retailers_stay_listed_until_they_become_wholesalers(spark):
    retailers_df = create_df(spark, "rgno string", [("idle",), ("idle",), ("vendor",)])
    vendors_df = create_df(
        spark, VENDORS_SCHEMA, [("vendor", None), ("turned", "202205")]
    )
    purchases_df = create_df(
        spark,
        "invoice_lines",
        [make_invoice("202201", buyer="turned"), make_invoice("202205", buyer="late")],
    )
    assert collect_sorted_tuples(
        trader_lists.retailer_changes(
            retailers_df, vendors_df, purchases_df, ["202201", "202205"]
        )
    ) == [
        ("202201", "idle", "kept"),
        ("202201", "turned", "added"),
        ("202201", "vendor", "removed"),
        ("202205", "idle", "kept"),
        ("202205", "late", "added"),
        ("202205", "turned", "removed"),
    ]


@pytest.mark.parametrize("nobody", [[], ["0"], [""]])
def test_exclusion_list_handles_removals_additions_and_clear_sentinels(spark, nobody):
    text_by_supplier = {"brewer": ";03;beer", "grocer": ";03;rice", "florist": "roses"}
    lines_df = create_df(
        spark,
        "invoice_lines",
        [
            make_invoice(supplier=supplier, text=text)
            for supplier, text in text_by_supplier.items()
        ],
    )
    control_rows = [
        entry("non_liquor", "brewer"),
        entry("non_liquor", "grocer"),
        entry("liquor_item", ";03;beer"),
    ]
    control_rows += [entry("non_liquor_add", code) for code in ("florist", *nobody)]

    changes_df = trader_lists.compute_exclusion_list_changes(
        lines_df, create_df(spark, "control_lists", control_rows * 2)
    )
    added_suppliers = {} if nobody else {"florist": "added"}
    expected = {
        "brewer": "removed",
        "grocer": "kept",
        ";03;rice": "added",
        "roses": "added",
        **added_suppliers,
    }
    assert collect_sorted_tuples(changes_df, "code", "outcome") == sorted(
        expected.items()
    )


def test_new_suppliers_are_sampled_only_if_previous_month_has_liquor_suppliers(spark):
    rows = [make_invoice("202202", "new", text=f";03;{name}") for name in "dcbaa"]
    rows += [
        make_invoice("202202", "known"),
        make_invoice("202202", "excluded"),
        make_invoice("202205", "after a gap"),
    ]
    samples_df = trader_lists.new_supplier_samples(
        create_df(spark, "invoice_lines", rows),
        create_df(spark, SUPPLIERS_SCHEMA, [("202201", "known")]),
        create_df(spark, "control_lists", [entry("non_liquor", "excluded")]),
    )
    assert collect_sorted_tuples(samples_df) == [
        ("202202", "new", ";03;a, ;03;b, ;03;c")
    ]
