"""The matrix service: market share and category share of each imported beer brand, by city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, least, lit, when

from tapledger.functions.numbers import percent
from tapledger.functions.text import null_to_empty
from tapledger.operators.masters import get_city_mapping, get_service_items
from tapledger.operators.scaling import prepare_lookup, union_by_name
from tapledger.sources.tables import create_literal_df

TOTAL = "Total"
CITY_MONTH = ["wr_dt", "addr1", "addr2"]
COMBINATION_COLUMNS = ["brand", "category", "tier"]
METRIC_COLUMNS = ["market_vol", "cate_vol", "brand_val", "market_ms", "cate_ms"]

_DIVISION_MEASURES = {"Quantity": "volume", "Amount": "sup_amt"}


def _combination_columns() -> list[Column]:
    columns = [col("brnd_nm"), null_to_empty("mkt_ctgy_nm"), null_to_empty("tier_nm")]
    return [column.alias(name) for name, column in zip(COMBINATION_COLUMNS, columns)]


def city_trade(mart: DataFrame) -> DataFrame:
    """Sum quantity and amount by month, city, brand, category and tier. All matrix metrics derive from this."""
    sums = [
        F.sum(measure).alias(division)
        for division, measure in _DIVISION_MEASURES.items()
    ]
    return mart.groupBy(*CITY_MONTH, *_combination_columns()).agg(*sums)


def _expand_total_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of ``columns`` set to 'Total', as in a cube."""
    for name in columns:
        df = df.withColumn(name, explode(array_distinct(array(name, lit(TOTAL)))))
    return df


def _aggregate_by_city(
    city_sales: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Sum by city, month and ``columns``, including subtotals, and unpivot to one row per ``division``."""
    keys = [*CITY_MONTH, *columns]
    totals = (
        _expand_total_levels(city_sales, columns)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in _DIVISION_MEASURES))
    )
    return totals.unpivot(keys, list(_DIVISION_MEASURES), "division", value_column)


def compute_denominators(city_sales: DataFrame) -> DataFrame:
    """Compute each city's market total (``market_vol``) and category totals (``cate_vol``)."""
    market_total = F.max(when(col("category") == TOTAL, col("cate_vol")))
    market_vol = market_total.over(Window.partitionBy(*CITY_MONTH, "division"))
    return _aggregate_by_city(city_sales, ["category"], "cate_vol").withColumn(
        "market_vol", market_vol
    )


def compute_numerators(city_sales: DataFrame) -> DataFrame:
    """Compute each city's branded sales (``brand_val``) by brand, category and tier, including subtotals."""
    return _aggregate_by_city(
        city_sales.filter(col("brand").isNotNull()), COMBINATION_COLUMNS, "brand_val"
    )


def build_combinations(items: DataFrame) -> DataFrame:
    """Build the brand, category and tier combinations reported for every city, including those without sales."""
    branded_items = (
        get_service_items(items, "matrix")
        .filter(col("brnd_nm").isNotNull())
        .select(*_combination_columns())
    )
    grand_total = create_literal_df(
        items.sparkSession, [[TOTAL] * 3], "brand string, category string, tier string"
    )
    return union_by_name(
        _expand_total_levels(branded_items, ["category", "tier"]), grand_total
    ).distinct()


def matrix_shares(
    denominators: DataFrame,
    numerators: DataFrame,
    items: DataFrame,
    control_lists: DataFrame,
) -> DataFrame:
    """Compute shares from :func:`compute_denominators` and :func:`compute_numerators`, with each city's client branch."""
    keys = [*CITY_MONTH, "division", *COMBINATION_COLUMNS]
    return (
        denominators.join(
            prepare_lookup(get_city_mapping(control_lists, "branch")),
            ["addr1", "addr2"],
            "left",
        )
        .join(prepare_lookup(build_combinations(items)), "category")
        .join(numerators, keys, "left")
        .withColumns(
            {
                "market_ms": percent("brand_val", "market_vol"),
                "cate_ms": percent("brand_val", "cate_vol"),
            }
        )
        .fillna(0, ["brand_val", "market_ms", "cate_ms"])
        .select(*keys, "branch", *METRIC_COLUMNS)
    )


def find_negative_cell_lines(mart: DataFrame, city_sales: DataFrame) -> DataFrame:
    """Find lines whose city or category total is zero or negative after returns, which makes shares meaningless."""
    category_keys = [*CITY_MONTH, "mkt_ctgy_nm"]
    non_positive_cells = (
        city_sales.withColumnRenamed("category", "mkt_ctgy_nm")
        .groupBy(*category_keys)
        .agg(F.sum("Amount").alias("cate_amt"))
        .withColumn(
            "market_amt", F.sum("cate_amt").over(Window.partitionBy(*CITY_MONTH))
        )
        .filter(least("market_amt", "cate_amt") <= 0)
    )
    line_columns = ["iss_id", "item_no", "byr_rgno", "item", "volume", "sup_amt"]
    is_return = (col("sup_amt") < 0).alias("is_return")
    return mart.join(prepare_lookup(non_positive_cells), category_keys).select(
        *category_keys, *line_columns, "market_amt", "cate_amt", is_return
    )
