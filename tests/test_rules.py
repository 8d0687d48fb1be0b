"""Tests for filter rules, menus and catalogues."""

import pytest

from tapledger.operators import catalogues, rules
from tests.rows import menu, make_product, rule, tagged
from tests.support import create_df, collect_sorted_tuples

# Synthetic manufacturer name that would break out of a quoted SQL literal if left unescaped.
SQL_INJECTION_TEXT = '" OR 1=1 \\'

PRODUCTS = [
    make_product("small", "A", vsl_size=90),
    make_product("large", SQL_INJECTION_TEXT, vsl_size=1000),
    make_product("unknown", None, vsl_size=None),
    make_product("retired", "A", use_yn="N"),
    make_product("soju", "A", group_cd="S"),
]


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, "item_master", PRODUCTS)


def test_filters_select_active_products_in_menu_group(spark, items):
    conditions_by_filter = {
        "among": [("mfg_nm", "in", "A"), ("mfg_nm", "in", SQL_INJECTION_TEXT)],
        "not among": [("mfg_nm", "not in", "A"), ("mfg_nm", "not in", "Z")],
        "quoted": [("mfg_nm", "=", SQL_INJECTION_TEXT)],
        "unequal": [("vsl_size", "<>", "090")],
        "by number": [("vsl_size", ">", "200")],
        "by text": [("item", "<=", "small")],
        "both": [("vsl_size", ">=", "90"), ("vsl_size", "<", "1000")],
        "broken": [("mfg_nm", "=", "A"), ("vsl_size", ">", "1L")],
    }
    rule_rows = [
        rule(name, *condition)
        for name, conditions in conditions_by_filter.items()
        for condition in conditions
    ]
    menus_df = create_df(
        spark,
        "menus",
        [menu(name, name, None) for name in (*conditions_by_filter, "undefined")],
    )
    matches_df = rules.resolve_menu_items(
        menus_df, create_df(spark, "filter_rules", rule_rows * 2), items
    )
    items_by_menu = {}
    for name, item in collect_sorted_tuples(matches_df, "mn_id", "item"):
        items_by_menu.setdefault(name, []).append(item)
    assert items_by_menu == {
        "among": ["large", "small"],
        "not among": ["large"],
        "quoted": ["large"],
        "unequal": ["large"],
        "by number": ["large"],
        "by text": ["large", "small"],
        "both": ["small"],
    }


def test_filter_formatting_returns_predicate_or_most_severe_error(spark, items):
    rule_rows = [
        rule("sound", "vsl_size", "=", "500"),
        rule("sound", "mfg_nm", "in", "A"),
        rule("sound", "mfg_nm", "in", SQL_INJECTION_TEXT),
        rule("column", "services", "like", None),
        rule("operator", "mfg_nm", "IN", "A"),
        rule("operator", "item", "=", None),
        rule("two values", "mfg_nm", "=", "A"),
        rule("two values", "mfg_nm", "=", "B"),
    ]
    assert collect_sorted_tuples(
        rules.format_filter_predicates(
            create_df(spark, "filter_rules", rule_rows * 2), items
        )
    ) == [
        ("column", "column", None),
        ("operator", "operator", None),
        ("sound", None, 'mfg_nm in ("\\" OR 1=1 \\\\", "A") AND vsl_size = "500"'),
        ("two values", "value", None),
    ]


def test_detects_stale_values_and_empty_filters(spark, items):
    rules_df = create_df(
        spark,
        "filter_rules",
        [rule("ALL", "mfg_nm", "in", "A"), rule("ALL", "mfg_nm", "in", "Gone")],
    )
    findings_df = rules.dead_filters(
        create_df(spark, "menus", [menu("M1"), menu("M2")]), rules_df, items
    )
    assert collect_sorted_tuples(findings_df, "fltr_id", "finding", "cnd_val") == [
        ("ALL", "rule", "Gone"),
        ("OWN", "filter", ""),
    ]


def test_uncovered_items_are_listed_with_sales_totals(spark, items):
    rules_df = create_df(spark, "filter_rules", [rule("ALL", "vsl_size", ">", "0")])
    lines_df = create_df(
        spark, "tagged_lines", [tagged("soju"), tagged("soju"), tagged("small")]
    )
    uncovered_df = rules.uncovered_items(
        create_df(spark, "menus", [menu()]), rules_df, items, lines_df
    )
    area_rows = collect_sorted_tuples(
        uncovered_df.filter("service_cd = 'area'"), "item", "line_cnt", "amt"
    )
    assert area_rows == [("soju", 2, 20000.0), ("unknown", 0, 0.0)]


def test_item_catalogue_ranks_by_numeric_id_suffix(spark):
    item_ids = {"a": "BR10", "b": "BR9", "c": "X009", "d": None, "e": "BR" + "1" * 19}
    rows = [
        make_product(name, item_id=item_id, services=["area", None])
        for name, item_id in item_ids.items()
    ]
    item_master_df = create_df(spark, "item_master", rows)
    ranked_rows = collect_sorted_tuples(
        catalogues.item_catalogue(item_master_df), "item", "id_no", "list_no"
    )
    assert ranked_rows == [
        ("a", 10, 5),
        ("b", 9, 3),
        ("c", 9, 3),
        ("d", None, 1),
        ("e", None, 1),
    ]


def test_menu_catalogue_lists_active_menus_with_defined_filters(spark):
    menu_rows = [
        menu("due", crtn_ym="202209"),
        menu("future", crtn_ym="202210"),
        menu("retired", use_yn="N"),
    ]
    menu_rows += [
        menu("trend", service="trend", crtn_ym=None),
        menu("unknown filter", own="GONE"),
    ]
    descriptions = [("ALL", "beer"), ("ALL", "all beer"), ("OWN", None)]
    rule_rows = [
        {**rule(name, "group_cd", "=", "B"), "fltr_desc": description}
        for name, description in descriptions
    ]
    catalogue_df = catalogues.menu_catalogue(
        create_df(spark, "menus", menu_rows),
        create_df(spark, "filter_rules", rule_rows),
        "202209",
    )
    assert collect_sorted_tuples(catalogue_df, "mn_id", "deno_desc", "nume_desc") == [
        ("due", "all beer", None),
        ("trend", "all beer", None),
    ]
