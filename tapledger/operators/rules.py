"""Parse, validate and evaluate menu filters.

A menu is a share metric ordered by a client: a denominator filter and a numerator filter over one
product group. A filter is a conjunction of conditions on product attributes. Filters are stored
and evaluated as data, against the item master only; their values are never interpolated into SQL.
They are applied to invoice lines through a join on the product.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    create_map,
    explode,
    forall,
    format_string,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tapledger.functions.text import quoted, replace_each
from tapledger.operators.masters import filter_active
from tapledger.operators.scaling import union_by_name

SERVICE_GROUP_KEY = ["service_cd", "group_cd"]
FILTER_USAGE_KEY = [*SERVICE_GROUP_KEY, "fltr_id"]
RULE_COLUMNS = ["item_col_cd", "cnd_opr", "cnd_val"]

_SIZE_COLUMN = "vsl_size"
_LIST_OPERATORS = ("in", "not in")
_COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_ERROR_TYPES = ["column", "operator", "value"]


def _get_string_columns(items: DataFrame) -> list[str]:
    return [name for name, dtype in items.dtypes if dtype == "string"]


def _parse_filters(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per filter, with its sorted ``conditions`` and most severe error (``problem``), if any."""
    attribute, op, value = map(col, RULE_COLUMNS)
    is_invalid_value = value.isNull() | (
        (attribute == _SIZE_COLUMN) & ~value.rlike(r"\A[0-9]{1,9}\z")
    )
    conditions = (
        rules.repartition("fltr_id")
        .groupBy("fltr_id", "item_col_cd", "cnd_opr")
        .agg(
            sort_array(collect_set(value)).alias("values"),
            bool_or(is_invalid_value).alias("has_bad_value"),
        )
    )
    error_index = (
        when(~attribute.isin(_SIZE_COLUMN, *_get_string_columns(items)), 0)
        .when(~op.isin(*_LIST_OPERATORS, *_COMPARISONS), 1)
        .when(
            col("has_bad_value") | (~op.isin(*_LIST_OPERATORS) & (size("values") > 1)),
            2,
        )
    )
    return conditions.groupBy("fltr_id").agg(
        get(lit(_ERROR_TYPES), F.min(error_index)).alias("problem"),
        sort_array(collect_list(struct("item_col_cd", "cnd_opr", "values"))).alias(
            "conditions"
        ),
    )


def _get_valid_filters(rules: DataFrame, items: DataFrame) -> DataFrame:
    return _parse_filters(rules, items).filter(col("problem").isNull()).drop("problem")


def _format_condition(condition: Column) -> Column:
    quoted_values = transform(
        condition["values"],
        lambda value: format_string(
            '"%s"', replace_each(value, {"\\": "\\\\", '"': '\\"'})
        ),
    )
    values = array_join(quoted_values, ", ")
    operand = when(
        condition["cnd_opr"].isin(*_LIST_OPERATORS), format_string("(%s)", values)
    ).otherwise(values)
    return concat_ws(" ", condition["item_col_cd"], condition["cnd_opr"], operand)


def format_filter_predicates(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Format each filter as a readable predicate, or report its error type: 'column', 'operator' or 'value'."""
    predicate = when(
        col("problem").isNull(),
        array_join(transform("conditions", _format_condition), " AND "),
    )
    return _parse_filters(rules, items).select(
        "fltr_id", "problem", predicate.alias("predicate")
    )


def _get_candidate_items(items: DataFrame) -> DataFrame:
    """Return one row per active product and service, with string attributes in a map for lookup by conditions."""
    string_columns = _get_string_columns(items)
    return filter_active(items).select(
        explode(array_distinct("services")).alias("service_cd"),
        *("group_cd", "item", _SIZE_COLUMN),
        map_from_arrays(lit(string_columns), array(*map(quoted, string_columns))).alias(
            "attributes"
        ),
    )


def _compare(attribute: Column, op: Column, values: Column) -> Column:
    is_in_values = array_contains(values, attribute)
    result = when(op == "in", is_in_values).when(op == "not in", ~is_in_values)
    for symbol, compare in _COMPARISONS.items():
        result = result.when(op == symbol, compare(attribute, get(values, 0)))
    return result


def _evaluate_condition(condition: Column) -> Column:
    """Check whether a candidate product satisfies the condition. Null attributes never match."""
    attribute_name = condition["item_col_cd"]
    op = condition["cnd_opr"]
    values = condition["values"]
    numeric_match = _compare(col(_SIZE_COLUMN), op, values.try_cast("array<int>"))
    string_match = _compare(try_element_at("attributes", attribute_name), op, values)
    return coalesce(
        when(attribute_name == _SIZE_COLUMN, numeric_match).otherwise(string_match),
        lit(False),
    )


def unpivot_menu_roles(menus: DataFrame) -> DataFrame:
    """Return one row per active menu and role ('deno' or 'nume'), with that role's filter ID."""
    role_filters = create_map(
        lit("deno"), col("fltr_id1"), lit("nume"), col("fltr_id2")
    )
    return (
        filter_active(menus)
        .withColumnRenamed("mn_type_cd", "group_cd")
        .select(
            "mn_id",
            "crtn_ym",
            *SERVICE_GROUP_KEY,
            explode(role_filters).alias("role_cd", "fltr_id"),
        )
        .dropna(subset=FILTER_USAGE_KEY)
    )


def _match_items(
    filter_usages: DataFrame, rules: DataFrame, items: DataFrame
) -> DataFrame:
    candidates = filter_usages.join(_get_valid_filters(rules, items), "fltr_id").join(
        _get_candidate_items(items), SERVICE_GROUP_KEY
    )
    return candidates.filter(forall("conditions", _evaluate_condition)).select(
        *filter_usages.columns, "item"
    )


def resolve_menu_items(
    menus: DataFrame, rules: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the products in each menu's denominator and numerator. Unknown or invalid filters match nothing."""
    return _match_items(unpivot_menu_roles(menus), rules, items).drop("fltr_id")


def uncovered_items(
    menus: DataFrame, rules: DataFrame, items: DataFrame, tagged_lines: DataFrame
) -> DataFrame:
    """Find products of the menu-driven services that no menu selects, with their unreported sales."""
    candidates = _get_candidate_items(items).filter(
        col("service_cd").isin("area", "trend")
    )
    uncovered = candidates.join(
        resolve_menu_items(menus, rules, items), ["service_cd", "item"], "anti"
    )
    sales = tagged_lines.groupBy("item").agg(
        count("*").alias("line_cnt"), F.sum("sup_amt").alias("amt")
    )
    return (
        uncovered.join(sales, "item", "left")
        .select("service_cd", "item", "group_cd", "line_cnt", "amt")
        .fillna(0)
    )


def dead_filters(menus: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """Find filters in use that match no product, and individual rule values in valid filters that match none."""
    filter_usages = unpivot_menu_roles(menus).select(*FILTER_USAGE_KEY).distinct()
    unmatched_filters = filter_usages.join(
        _match_items(filter_usages, rules, items), FILTER_USAGE_KEY, "anti"
    )
    valid_rules = (
        rules.join(_get_valid_filters(rules, items), "fltr_id", "semi")
        .select("fltr_id", *RULE_COLUMNS)
        .distinct()
    )
    single_value_condition = struct(
        "item_col_cd", "cnd_opr", array("cnd_val").alias("values")
    )
    unmatched_rules = (
        filter_usages.join(valid_rules, "fltr_id")
        .join(_get_candidate_items(items), SERVICE_GROUP_KEY, "left")
        .groupBy(*FILTER_USAGE_KEY, *RULE_COLUMNS)
        .agg(bool_or(_evaluate_condition(single_value_condition)).alias("is_met"))
        .filter(~col("is_met"))
    )
    findings = union_by_name(
        unmatched_filters.withColumn("finding", lit("filter")),
        unmatched_rules.withColumn("finding", lit("rule")),
    )
    return findings.select(
        "service_cd",
        col("group_cd").alias("mn_type_cd"),
        "fltr_id",
        "finding",
        *RULE_COLUMNS,
    ).fillna("")
