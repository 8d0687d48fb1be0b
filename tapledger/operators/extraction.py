"""Extract the base table from raw invoice lines of all industries: cleaned liquor sales to bars and restaurants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tapledger.codes import ON_PREMISE_CHANNEL, SUPPLIER_MONTH
from tapledger.functions import item_text
from tapledger.operators.masters import get_list_codes
from tapledger.operators.scaling import prepare_lookup, with_columns_no_pushdown

# Output columns of the base table.
_INVOICE_COLUMNS = ["iss_id", "item_no", "wr_dt", "iss_dt"]
_PARTY_COLUMNS = ["sup_rgno", "sup_nm", "sup_addr", "byr_rgno", "byr_nm", "byr_addr"]
_ITEM_COLUMNS = ["item_nm", "clean_nm", "item_sz", "barcode", "type_cd", "channel"]
_MEASURE_COLUMNS = ["item_qt", "item_up", "sup_amt", "tax_amt"]


def with_validation_flags(lines: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and three increasingly strict notation flags to each raw line."""
    item_name = col("item_nm")
    return lines.withColumns(
        {
            "valid": item_text.is_valid_line(),
            "notation": item_name.isNotNull() & item_text.has_notation(item_name),
            "loose": item_text.is_loose_notation(item_name),
            "strict": item_name.isNotNull() & item_text.is_strict_notation(item_name),
        }
    )


def classify_supplier_conformity(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Classify each supplier and month by how well its valid lines conform to the notation.

    The ``verdict`` is 'ratio' if at least half of the lines match loosely, otherwise 'strict' if
    any line matches exactly, otherwise 'rejected'. ``extra_aggs`` are additional aggregates to return.
    """
    counts = (
        with_validation_flags(lines)
        .filter("valid")
        .groupBy(*SUPPLIER_MONTH)
        .agg(
            count("*").alias("line_cnt"),
            F.sum(col("loose").cast("long")).alias("loose_cnt"),
            F.sum(col("strict").cast("long")).alias("strict_cnt"),
            *extra_aggs,
        )
    )
    ratio = col("loose_cnt") / col("line_cnt")
    verdict = (
        when(ratio >= 0.5, "ratio")
        .when(col("strict_cnt") > 0, "strict")
        .otherwise("rejected")
    )
    return counts.withColumns({"ratio": ratio, "verdict": verdict})


def conforming_suppliers(lines: DataFrame) -> DataFrame:
    """Return each month's liquor wholesalers, identified by notation conformity, that have lines to extract."""
    classified = classify_supplier_conformity(
        lines, bool_or("notation").alias("has_lines")
    )
    return classified.filter((col("verdict") != "rejected") & col("has_lines")).select(
        *SUPPLIER_MONTH
    )


def filter_liquor_lines_by_supplier(
    lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the notation lines of the :func:`conforming_suppliers`."""
    supplier_lines = lines.join(prepare_lookup(suppliers), SUPPLIER_MONTH, "semi")
    return supplier_lines.filter(item_text.is_notation_line()).select(*lines.columns)


def filter_liquor_lines_by_exclusion(
    lines: DataFrame, control_lists: DataFrame
) -> DataFrame:
    """Return the notation lines, excluding those of known non-liquor suppliers."""
    supplier_lines = lines.join(
        prepare_lookup(get_list_codes(control_lists, "non_liquor", column="sup_rgno")),
        "sup_rgno",
        "anti",
    )
    return supplier_lines.filter(item_text.is_notation_line()).select(*lines.columns)


def retail_lines(liquor_lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Keep liquor lines whose buyer is known and was not a wholesaler that month, to avoid double counting."""
    was_vendor = col("since_ym").isNull() | (col("since_ym") <= col("wr_dt"))
    is_wholesale = (col("byr_rgno") == col("rgno")) & was_vendor
    lines_with_buyer = liquor_lines.filter(col("byr_rgno").isNotNull())
    return lines_with_buyer.join(
        prepare_lookup(vendors.select("rgno", "since_ym")), is_wholesale, "anti"
    )


def on_premise_lines(retail: DataFrame) -> DataFrame:
    """Add ``channel_class`` and keep the lines sold for on-premise consumption."""
    classified = with_columns_no_pushdown(
        retail, {"channel_class": item_text.channel_class(col("item_nm"))}
    )
    return classified.filter(col("channel_class").startswith("Y"))


def _parse_item_text(rows: DataFrame) -> DataFrame:
    item_name = col("item_nm")
    parsed_columns = {
        "clean_nm": item_text.clean_name(item_text.product_text(item_name)),
        "barcode": item_text.barcode(item_name),
        "type_cd": item_text.liquor_type(item_name),
    }
    return with_columns_no_pushdown(rows, parsed_columns).dropna(subset="clean_nm")


def base_lines(on_premise: DataFrame) -> DataFrame:
    """Parse each line's free text. Lines without a parsable name or size cannot be tagged and are dropped."""
    parsed = _parse_item_text(on_premise)
    with_size = with_columns_no_pushdown(
        parsed, {"item_sz": item_text.size_in_ml(col("item_sz"))}
    ).dropna(subset="item_sz")
    measures = {
        "channel": lit(ON_PREMISE_CHANNEL),
        "item_qt": item_text.signed_quantity(col("item_qt"), col("sup_amt")),
        "item_up": F.abs("item_up"),
    }
    return with_size.withColumns(measures).select(
        *_INVOICE_COLUMNS, *_PARTY_COLUMNS, *_ITEM_COLUMNS, *_MEASURE_COLUMNS
    )


def item_texts(lines: DataFrame) -> DataFrame:
    """Return each distinct item text with its line count and all fields parsed from it."""
    item_name = col("item_nm")
    parsed_columns = {
        "channel_class": item_text.channel_class(item_name),
        "item_text": item_text.product_text(item_name),
        "barcode": item_text.barcode(item_name),
        "type_cd": item_text.liquor_type(item_name),
    }
    line_counts = (
        lines.filter(item_name.isNotNull())
        .groupBy("item_nm")
        .agg(count("*").alias("line_cnt"))
    )
    return line_counts.withColumns(parsed_columns).withColumn(
        "clean_nm", item_text.clean_name(col("item_text"))
    )


def parse_measures(lines: DataFrame) -> DataFrame:
    """Add ``size_ml``, signed ``qty`` and ``unit_price`` to each raw line, keeping the source columns."""
    return lines.withColumns(
        {
            "size_ml": item_text.size_in_ml(col("item_sz")),
            "qty": item_text.signed_quantity(col("item_qt"), col("sup_amt")),
            "unit_price": F.abs("item_up"),
        }
    )
