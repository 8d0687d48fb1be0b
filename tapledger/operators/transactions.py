"""The transaction feed: line-level sales of a single distributor's products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tapledger.codes import BEER, BUYER_MONTH, WHISKY
from tapledger.operators.masters import get_service_items
from tapledger.operators.ranking import with_row_number
from tapledger.operators.scaling import prepare_lookup

# The client's code for on-premise use.
_USE_CODE = "2"
_PRODUCT_COLUMNS = ["item", "item_id", "vsl_size", "use_cd", "kind"]
_MEASURE_COLUMNS = ["cnt", "item_up", "sup_amt", "tax_amt"]
_LINE_ORDER = ["iss_dt", "iss_id", "item_no", "item", *_MEASURE_COLUMNS]


def get_distributor_products(items: DataFrame, distributor: str) -> DataFrame:
    """Return a distributor's beers and whiskies. ``kind`` is 'L' for local whisky and 'N' otherwise."""
    is_whisky = col("group_cd") == WHISKY
    is_eligible = (col("group_cd") == BEER) | (is_whisky & col("item_id").isNotNull())
    kind = when(is_whisky & ~col("prod_cd").eqNullSafe("import"), "L").otherwise("N")
    products = get_service_items(items, "trend").filter(
        is_eligible & (col("dist_nm") == distributor)
    )
    return products.withColumns({"use_cd": lit(_USE_CODE), "kind": kind}).select(
        *_PRODUCT_COLUMNS
    )


def transaction_feed(
    tagged_lines: DataFrame, items: DataFrame, distributor: str
) -> DataFrame:
    """Return the lines for a distributor's products, numbered (``seq``) per month and buyer in date order."""
    products = prepare_lookup(get_distributor_products(items, distributor))
    lines = tagged_lines.join(products, "item", "semi").withColumn(
        "cnt", col("item_qt").cast("long")
    )
    numbered_lines = with_row_number(
        lines.select(*BUYER_MONTH, *_LINE_ORDER), BUYER_MONTH, _LINE_ORDER, "seq"
    )
    return numbered_lines.join(products, "item").select(
        *BUYER_MONTH, "seq", "iss_dt", *_PRODUCT_COLUMNS, *_MEASURE_COLUMNS
    )
