"""Tests for the data collection reports, with one new and one missing supplier across a year boundary."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import product
from random import Random

import pytest

from tapledger.codes import SUPPLIER_MONTH
from tapledger.operators import dropouts, monitoring
from tapledger.operators.scaling import materialize
from tests.rows import ON_PREMISE_TEXT, TWO_BEERS, base, make_invoice, spelling
from tests.rows import make_product as item
from tests.support import create_df, collect_sorted_tuples

MONTHS = ["202212", "202301"]
LIQUOR_INVOICES = [
    make_invoice("202212", "gone", "moved", amount=100.0, sup_nm="Gone Ltd"),
    make_invoice("202212", "gone", "lost", amount=40.0, byr_nm="Lost Bar"),
    make_invoice("202212", "gone", "dry", amount=50.0),
    make_invoice("202212", "gone", None, amount=5.0),
    make_invoice("202212", "steady", "lost", amount=10.0),
    make_invoice("202301", "steady", "moved", amount=50.0),
    *(
        make_invoice("202301", "new", "other", f"1:03:{name}", amount)
        for name, amount in {"a": 1.0, "b": 2.0, "c": 2.0, "d": 3.0, "e": 4.0}.items()
    ),
]
NON_LIQUOR_INVOICES = [make_invoice("202301", "gone", "dry", "ice")]


@pytest.fixture(scope="module")
def liquor(spark):
    return create_df(spark, "invoice_lines", LIQUOR_INVOICES)


@pytest.fixture(scope="module")
def lines(spark):
    return create_df(spark, "invoice_lines", LIQUOR_INVOICES + NON_LIQUOR_INVOICES)


@pytest.fixture(scope="module")
def suppliers(liquor):
    return liquor.select(*SUPPLIER_MONTH).distinct()


def test_lines_count_as_late_from_eleventh_of_next_month(spark):
    cutoff = datetime(2023, 1, 11, tzinfo=timezone.utc)
    rows = [
        make_invoice("202212", rcv_ts=cutoff, amount=None),
        make_invoice("202212", rcv_ts=cutoff - timedelta(seconds=1)),
    ]
    summary_df = monitoring.summarize_landing(create_df(spark, "invoice_lines", rows))
    assert collect_sorted_tuples(summary_df) == [("dti", "202212", 2, 1, 100.0, 1)]


def test_new_supplier_top_items_include_ties(spark, liquor, suppliers):
    vendors_df = create_df(spark, "rgno string, since_ym string", [("new", "202301")])
    report_df = monitoring.build_new_supplier_report(liquor, suppliers, vendors_df)
    assert collect_sorted_tuples(report_df) == [
        ("202301", "new", "", "", 12.0, "Y", "03;e, 03;d, 03;b, 03;c")
    ]


def test_missing_supplier_report_includes_buyer_purchases(liquor, lines, suppliers):
    report_df = dropouts.build_missing_supplier_report(
        dropouts.orphaned_buyers(liquor, suppliers), liquor, lines
    )
    assert collect_sorted_tuples(report_df) == [
        ("202301", "gone", "Gone Ltd", "Y", 195.0, 3, 200.0, 50.0, 1, 2, 0.25, 1 / 3)
    ]


def test_lost_buyers_are_ranked_by_purchases_across_all_suppliers(liquor, suppliers):
    lost_buyers_df = dropouts.vanished_buyers(
        dropouts.orphaned_buyers(liquor, suppliers), liquor
    )
    ranked_rows = collect_sorted_tuples(
        dropouts.lost_buyers(lost_buyers_df), "byr_rgno", "byr_nm", "prev_amt", "place"
    )
    assert ranked_rows == [("dry", "", 50.0, 1), ("lost", "Lost Bar", 50.0, 1)]


def test_chains_shared_by_missing_suppliers_are_aggregated_once_per_buyer_set(
    spark, monkeypatch
):
    rng = Random(1)
    item_names = [f"text {i}" for i in range(60)]
    chains = ["north", "south", "east", "west"]
    buyers_by_supplier = {
        f"S{i}": [*rng.sample(chains, i % 5), f"bar {i}"] for i in range(300)
    }
    purchases = {
        key: {name: rng.randrange(1, 9) for name in item_names}
        for key in product(MONTHS, chains)
    }
    for month, (*_, bar) in product(MONTHS, buyers_by_supplier.values()):
        purchases[month, bar] = {item_names[0]: 0} | {
            name: rng.randrange(-8, 4) for name in rng.sample(item_names, 3)
        }
    rows = [
        make_invoice(month, "steady", buyer, *line)
        for (month, buyer), amounts in purchases.items()
        for line in amounts.items()
    ]
    rows += [
        make_invoice(MONTHS[0], supplier, buyer, item_names[0], 0)
        for supplier in buyers_by_supplier
        for buyer in buyers_by_supplier[supplier]
    ]

    expected = []
    for supplier, (period, month) in product(
        buyers_by_supplier, zip(("prev", "now"), MONTHS)
    ):
        totals = Counter()
        for buyer in buyers_by_supplier[supplier]:
            totals.update(purchases[month, buyer])
        ranks = {
            name: 1 + sum(other > amount for other in totals.values())
            for name, amount in totals.items()
        }
        top_items = (name for name in ranks if ranks[name] <= 3)
        expected += [
            (MONTHS[1], supplier, period, name, totals[name], ranks[name])
            for name in top_items
        ]

    materialized_dfs = []
    monkeypatch.setattr(
        dropouts,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    invoices_df = create_df(spark, "invoice_lines", rows)
    orphaned_buyers_df = materialize(
        dropouts.orphaned_buyers(
            invoices_df, invoices_df.select(*SUPPLIER_MONTH).distinct()
        )
    )
    assert collect_sorted_tuples(
        dropouts.missing_supplier_items(orphaned_buyers_df, invoices_df)
    ) == sorted(expected)
    assert (
        max(df.count() for df in materialized_dfs)
        < len(buyers_by_supplier) * len(item_names) * len(MONTHS) / 10
    )


def test_collection_trend_counts_by_month_and_excludes_null_buyers(
    liquor, lines, suppliers
):
    assert collect_sorted_tuples(
        monitoring.collection_trend(lines, liquor, suppliers)
    ) == [
        ("202212", 5, 5, 1.0, 2, 3, 205.0, 2.5),
        ("202301", 7, 6, 6 / 7, 2, 2, 62.0, 3.0),
    ]


def test_lost_sales_count_only_reported_products_and_include_ties_at_rank_five(spark):
    amounts = {
        "a": 70.0,
        "b": 60.0,
        "c": 50.0,
        "d": 40.0,
        "e": 30.0,
        "f": 30.0,
        "g": 20.0,
    }
    lost_buyer_rows = [
        ("202301", "S1", buyer, buyer.upper(), 0.0) for buyer in amounts
    ] + [("202301", "S2", "z", "Z", 0.0)]
    purchases = [
        base("흑맥" if buyer == "g" else "라거", buyer=buyer, amount=amount)
        for buyer, amount in amounts.items()
    ]
    purchases += [
        base("와인", buyer="a"),
        base("unknown", buyer="z"),
        base(buyer="stayed"),
    ]
    population_df = dropouts.lost_buyer_population(
        create_df(
            spark,
            "wr_dt string, sup_rgno string, byr_rgno string, byr_nm string, prev_amt double",
            lost_buyer_rows,
        ),
        create_df(
            spark,
            "base_lines",
            [{**line, "wr_dt": "202212"} for line in purchases] + [base(buyer="z")],
        ),
        create_df(
            spark,
            "item_dictionary",
            [spelling(), spelling("흑맥", "stout"), spelling("와인", "wine")],
        ),
        create_df(spark, "item_master", [*TWO_BEERS, item("wine", services=[])]),
    )
    assert collect_sorted_tuples(population_df) == [
        (
            "202301",
            "S1",
            300.0,
            "A : 70, B : 60, C : 50, D : 40, E : 30, F : 30",
            "lager : 280, stout : 20",
        ),
        ("202301", "S2", 0.0, "", ""),
    ]


def test_overview_has_one_row_per_supplier_even_without_detail_rows(spark):
    def create_supplier_df(extra_schema, *rows):
        return create_df(
            spark,
            f"wr_dt string, sup_rgno string, {extra_schema}",
            [("202301", *row) for row in rows],
        )

    tied_rows = [("S1", "prev", "2;03;b", 1), ("S1", "prev", "1;03;a", 1)]
    overview_df = dropouts.missing_supplier_overview(
        create_supplier_df("prev_amt double", ("S1", 9.0), ("S2", 1.0)),
        create_supplier_df(
            "period string, item_nm string, place int",
            *tied_rows,
            ("S1", "now", "3;03;c", 1),
        ),
        create_supplier_df(
            "byr_nm string, place int",
            ("S1", "Sixth", 6),
            ("S1", "Fifth", 5),
            ("S1", "Top", 1),
        ),
        create_supplier_df(
            "pop_amt double, top_buyers string, top_items string",
            ("S1", 7.0, "Top : 7", "lager : 7"),
        ),
    )
    assert collect_sorted_tuples(overview_df.drop("wr_dt")) == [
        ("S1", 9.0, "03;a, 03;b", "03;c", "Top, Fifth", 7.0, "Top : 7", "lager : 7"),
        ("S2", 1.0, "", "", "", 0.0, "", ""),
    ]


def test_item_drilldown_shows_supplier_switch_to_non_liquor_items(liquor, lines):
    assert collect_sorted_tuples(
        dropouts.drilldown_items(
            dropouts.get_supplier_buyers(liquor, "gone"),
            liquor,
            lines,
            "gone",
            "202301",
        )
    ) == [
        ("bought_now", ON_PREMISE_TEXT, 1, 50.0, 1),
        ("sold_before", ON_PREMISE_TEXT, 4, 195.0, 1),
        ("sold_now", "ice", 1, 100.0, 1),
    ]


def test_supplier_drilldown_reports_status_per_buyer(liquor, lines):
    drilldown_df = dropouts.supplier_drilldown(
        dropouts.get_supplier_buyers(liquor, "gone"), liquor, lines, "gone", "202301"
    )
    assert collect_sorted_tuples(drilldown_df) == [
        ("dry", "raw_only", 50.0, 0.0, None),
        ("lost", "lost", 50.0, 0.0, None),
        ("moved", "moved", 100.0, 50.0, "steady"),
    ]
