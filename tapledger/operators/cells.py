"""Core market share aggregation: sums and distinct company counts per product set and area.

A *basket* is a set of products, such as a menu's denominator; baskets may overlap. A *cell* is the
aggregate for one basket, area and month. There are hundreds of baskets and many area levels, so
the aggregation avoids exploding invoice lines by either:

1. Each product has a bitmask of its baskets. A single pass over the lines computes the sums per
   product and finest-grained area, and the bitwise OR of the masks per company.
2. Exploding the masks produces the cells at the finest area grain.
3. A company belongs to one area per level, so distinct counts are additive across areas, and
   all levels can be rolled up from those cells.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    from_json,
    grouping,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapledger.operators.scaling import prepare_lookup, materialize

_CELL_KEY = ["wr_dt", "group_cd", "area"]
_WORD_BITS = 64
_SET_BITS_BY_BYTE = json.dumps(
    [[bit for bit in range(8) if byte >> bit & 1] for byte in range(256)]
)


@dataclass(frozen=True)
class ShareDefinitions:
    """Lookup tables defining the shares to compute. They scale with shares and products, not with invoice lines."""

    share_keys: list[str]
    roles: DataFrame
    masks: DataFrame
    mask_words: list[str]

    @classmethod
    def of(cls, share_items: DataFrame) -> ShareDefinitions:
        """Assign ids to the distinct baskets of each product group and build each product's bitmask.

        ``share_items`` has one row per share, ``role_cd`` ('deno' or 'nume') and ``item``. Its other
        columns form the share key, which must include the products' ``group_cd``.
        """
        share_keys = [
            name for name in share_items.columns if name not in ("role_cd", "item")
        ]
        roles = materialize(
            share_items.repartition("group_cd")
            .groupBy(*share_keys, "role_cd")
            .agg(sort_array(collect_set("item")).alias("items"))
            .withColumn(
                "basket",
                dense_rank().over(Window.partitionBy("group_cd").orderBy("items")),
            )
        )
        max_basket_row = roles.select("basket").orderBy(desc("basket")).first()
        word_index = floor(col("basket") / _WORD_BITS)
        basket_bit = expr(f"shiftleft(1L, basket % {_WORD_BITS})")
        mask_words = {
            f"word{index}": bit_or(when(word_index == index, basket_bit))
            for index in range(
                (max_basket_row.basket if max_basket_row else 0) // _WORD_BITS + 1
            )
        }
        by_item = roles.select("basket", explode("items").alias("item")).groupBy("item")
        masks = by_item.agg(*(bits.alias(name) for name, bits in mask_words.items()))
        return cls(
            share_keys,
            prepare_lookup(roles.drop("items")),
            prepare_lookup(masks),
            list(mask_words),
        )


def _aggregate_by_mask(
    facts: DataFrame,
    definitions: ShareDefinitions,
    company_column: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute partial aggregates (sums per product, a count of 1 per company), each with the ``mask`` of its baskets."""
    keys = [*_CELL_KEY, "item", company_column]
    grouped = facts.join(definitions.masks, "item").groupingSets(
        [[*_CELL_KEY, "item"], [*_CELL_KEY, company_column]], *keys
    )
    is_product = grouping(company_column) == 1
    return grouped.agg(
        array(*map(bit_or, definitions.mask_words)).alias("mask"),
        *(
            when(is_product, F.sum(source)).alias(name)
            for name, source in measures.items()
        ),
        grouping("item").alias("com"),
    )


def build_basket_cells(
    facts: DataFrame,
    definitions: ShareDefinitions,
    company_column: str,
    measures: Mapping[str, str],
    area_columns: Sequence[str],
) -> DataFrame:
    """Aggregate the measures and distinct company count (``com``) per cell at the finest area grain.

    ``measures`` maps output names to the ``facts`` columns to sum. ``area_columns`` are packed into
    the ``area`` struct and must be constant within a company and month.
    """
    partial_aggs = _aggregate_by_mask(
        facts.withColumn("area", struct(*area_columns)),
        definitions,
        company_column,
        measures,
    )
    set_bits_by_byte = from_json(lit(_SET_BITS_BY_BYTE), "array<array<int>>")
    # Co-locate each area's partial aggregates so that cells combine map-side before the shuffle. Rebalancing
    # on a hash stops Spark from relying on this partitioning, so it can still split a skewed area.
    return (
        partial_aggs.withColumn("locality", xxhash64(*_CELL_KEY))
        .hint("rebalance", "locality")
        .select("*", posexplode("mask").alias("word", "bits"))
        .filter(col("bits").isNotNull())
        .withColumn("shift", explode(sequence(lit(0), lit(_WORD_BITS - 1), lit(8))))
        .withColumn(
            "bit",
            explode(
                set_bits_by_byte[expr("cast(shiftright(bits, shift) & 255 AS int)")]
            ),
        )
        .groupBy(
            *_CELL_KEY,
            (col("word") * _WORD_BITS + col("shift") + col("bit")).alias("basket"),
        )
        .agg(*(F.sum(name).alias(name) for name in (*measures, "com")))
    )


def roll_up(cells: DataFrame, levels: Sequence[Column]) -> DataFrame:
    """Roll cells up to several area levels. Each level expression maps ``area`` to its enclosing area, or to null."""
    keys = [*_CELL_KEY, "basket"]
    return (
        cells.withColumn("area", explode(array(*levels)))
        .filter(col("area").isNotNull())
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in cells.columns if name not in keys))
    )


def pivot_by_role(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot on ``role_cd``, summing into ``<measure>_market`` (denominator) and ``<measure>_own`` (numerator).

    Keys without a denominator are dropped; a missing numerator defaults to 0.
    """
    is_denominator = col("role_cd") == "deno"
    pivoted = df.groupBy(*keys).agg(
        *(
            F.sum(when(is_denominator, col(name))).alias(f"{name}_market")
            for name in measures
        ),
        *(
            F.sum(when(is_denominator, 0).otherwise(col(name))).alias(f"{name}_own")
            for name in measures
        ),
    )
    return pivoted.filter(col(f"{measures[0]}_market").isNotNull())


def compute_share_totals(cells: DataFrame, definitions: ShareDefinitions) -> DataFrame:
    """Return the :func:`pivot_by_role` totals per month, share and area, with the ``area`` struct flattened."""
    measures = [name for name in cells.columns if name not in (*_CELL_KEY, "basket")]
    cells_with_roles = cells.join(definitions.roles, ["group_cd", "basket"])
    return (
        pivot_by_role(
            cells_with_roles, ["wr_dt", *definitions.share_keys, "area"], measures
        )
        .select("*", "area.*")
        .drop("area")
    )
