"""Build catalogues of the products and menus covered by client reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    rank,
    regexp_substr,
    struct,
)

from tapledger.functions.text import quoted
from tapledger.operators.masters import filter_active
from tapledger.operators.rules import format_filter_predicates


def menu_catalogue(menus: DataFrame, rules: DataFrame, month: str) -> DataFrame:
    """Return the menus in effect in ``month``, with their denominator and numerator filter descriptions."""
    descriptions = rules.groupBy("fltr_id").agg(F.min("fltr_desc"))
    is_in_effect = ~col("service_cd").eqNullSafe("area") | (col("crtn_ym") <= month)
    return (
        filter_active(menus)
        .filter(is_in_effect)
        .join(descriptions.toDF("fltr_id1", "deno_desc"), "fltr_id1")
        .join(descriptions.toDF("fltr_id2", "nume_desc"), "fltr_id2")
        .select(
            "mn_id",
            "service_cd",
            "mn_nm",
            "crtn_ym",
            "fltr_id1",
            "deno_desc",
            "fltr_id2",
            "nume_desc",
        )
    )


def item_catalogue(items: DataFrame) -> DataFrame:
    """Return each service's active products, ranked (``list_no``) within their group by numeric id suffix."""
    id_suffix = regexp_substr("item_id", lit(r"(?<![0-9])[0-9]{1,18}\z")).cast("long")
    service_items = filter_active(items).withColumn(
        "service_cd", explode(array_distinct(array_compact("services")))
    )
    list_number = rank().over(
        Window.partitionBy("service_cd", "group_cd").orderBy("id_no")
    )
    return service_items.withColumn("id_no", id_suffix).withColumn(
        "list_no", list_number
    )


def with_predicates(
    catalogue: DataFrame, rules: DataFrame, items: DataFrame
) -> DataFrame:
    """Add the denominator and numerator filter predicates, as text, to a :func:`menu_catalogue`."""
    predicates = format_filter_predicates(rules, items).drop("problem")
    with_denominator = catalogue.join(
        predicates.toDF("fltr_id1", "deno_predicate"), "fltr_id1"
    )
    return with_denominator.join(
        predicates.toDF("fltr_id2", "nume_predicate"), "fltr_id2"
    )


def market_names(code_lists: DataFrame) -> DataFrame:
    """Build a lookup of market code (``mkt_cd``) to name (``mkt_nm``) from the 'market_name' list."""
    entries = code_lists.filter(
        (col("list_cd") == "market_name") & col("val").isNotNull()
    )
    return entries.groupBy(col("code").alias("mkt_cd")).agg(
        F.min("val").alias("mkt_nm")
    )


def with_market_names(markets: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add ``mkt_nm`` from :func:`market_names`, falling back to the code if it has no name."""
    return markets.join(market_names(code_lists), "mkt_cd", "left").withColumn(
        "mkt_nm", coalesce("mkt_nm", "mkt_cd")
    )


def unpivot_sheet(sheet: DataFrame, entry_column: str) -> DataFrame:
    """Unpivot a sheet of strings to one row per cell, with its row's ``entry``, 1-based column number and heading."""
    text_columns = {
        heading: coalesce(quoted(heading), lit("")) for heading in sheet.columns
    }
    cells = [
        struct(
            lit(position).alias("col_no"),
            lit(heading).alias("heading"),
            text.alias("cell"),
        )
        for position, (heading, text) in enumerate(text_columns.items(), start=1)
    ]
    return sheet.select(
        text_columns[entry_column].alias("entry"), inline(array(*cells))
    )
