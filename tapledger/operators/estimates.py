"""Approximate metrics that trade accuracy for speed, computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from tapledger.codes import NATION
from tapledger.operators.masters import filter_active
from tapledger.operators.scaling import prepare_lookup

# 2^14 buckets give a standard error of about 0.8%.
_SKETCH_BITS = 14
_PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def reach_sketches(
    tagged_lines: DataFrame, items: DataFrame, master: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of each brand's ``buyers`` per month and province."""
    brands = filter_active(items).select("item", "brnd_nm").dropna()
    provinces = master.select(col("com_rgno").alias("byr_rgno"), "addr1").dropna()
    brand_buyers = (
        tagged_lines.join(prepare_lookup(brands), "item")
        .select("wr_dt", "brnd_nm", "byr_rgno")
        .distinct()
    )
    return (
        brand_buyers.join(prepare_lookup(provinces), "byr_rgno")
        .groupBy("wr_dt", "brnd_nm", "addr1")
        .agg(hll_sketch_agg(xxhash64("byr_rgno"), _SKETCH_BITS).alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate each brand's distinct buyers per province and nationwide by merging :func:`reach_sketches`.

    Each expression in ``periods`` maps ``wr_dt`` to a period label, or to null for months outside that period.
    """
    return (
        sketches.withColumn("period", explode(array_compact(array(*periods))))
        .withColumn("addr1", explode(array("addr1", lit(NATION))))
        .groupBy("brnd_nm", "addr1", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_cnt"))
    )


def unit_price_bands(tagged_lines: DataFrame) -> DataFrame:
    """Estimate unit price percentiles per product and month. Extreme outliers are mistagged or priced per box."""
    quantiles = percentile_approx(
        "item_up", list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_PRICE_QUANTILES)
    ]
    sales = tagged_lines.filter(col("item").isNotNull() & (col("sup_amt") > 0))
    return sales.groupBy("wr_dt", "item").agg(
        count("*").alias("line_cnt"), *quantile_cols
    )
