"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tapledger.operators.masters import get_list_codes
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name

_COMPANY_MONTH = ["wr_dt", "rgno"]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("neighbour")).distinct())


def _random_sort_key(column: str, seed: int) -> Column:
    sort_key = xxhash64(column, lit(seed)) if seed % 2 else lit(0).cast("long")
    return struct(sort_key.alias("order"), col(column).alias("name"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their components, dropping self-loops and duplicates."""
    mapping = prepare_lookup(mapping)
    reversed_edges = (
        edges.join(mapping, "node")
        .select("neighbour", "component")
        .toDF("node", "neighbour")
    )
    return _remove_self_loops(
        reversed_edges.join(mapping, "node")
        .select("neighbour", "component")
        .toDF("node", "neighbour")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another (``neighbour``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum
    of its neighbourhood under a new random ordering. The graph shrinks by a constant factor per
    iteration, so even a long path converges in O(log n) iterations. Alternate iterations, starting with
    the first, use the natural node ordering, which contracts a star centred on its smallest node in one step.
    """
    edges = _remove_self_loops(_symmetrize_edges(edges))
    mappings = []
    for seed in count():
        representative = least(
            F.min(_random_sort_key("neighbour", seed)), _random_sort_key("node", seed)
        )
        mappings.append(
            materialize(
                edges.groupBy("node").agg(representative["name"].alias("component"))
            )
        )
        edges = _contract_edges(edges, mappings[-1])
        if edges.isEmpty():
            break

    labels = mappings[-1]
    for mapping, next_mapping in zip(reversed(mappings[:-1]), reversed(mappings)):
        joined = mapping.join(
            prepare_lookup(labels.toDF("component", "final"), bounded_by=next_mapping),
            "component",
            "left",
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _get_candidate_tiers(edges: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return a candidate tier (seller's tier + 1) for each edge from one of the sellers to a customer."""
    next_tiers = sellers.select(
        "wr_dt", col("rgno").alias("via"), (col("tier") + 1).alias("tier")
    )
    return edges.join(prepare_lookup(next_tiers), ["wr_dt", "via"])


def _select_min_tier(candidates: DataFrame) -> DataFrame:
    min_tiers = candidates.groupBy(*_COMPANY_MONTH).agg(
        F.min(struct("tier", "via")).alias("best")
    )
    return min_tiers.select(*_COMPANY_MONTH, "best.*")


def supply_chain_tiers(liquor_lines: DataFrame, control_lists: DataFrame) -> DataFrame:
    """Compute each company's monthly hop count from a manufacturer's plant (``tier``) and its predecessor (``via``).

    Most companies only buy (``is_end``), so the breadth-first search covers only edges between
    suppliers. The remaining companies are attached in one final join.
    """
    edges = materialize(
        liquor_lines.filter(col("sup_rgno") != col("byr_rgno"))
        .groupBy("wr_dt", col("sup_rgno").alias("via"), col("byr_rgno").alias("rgno"))
        .agg(F.sum("sup_amt").alias("amt"))
        .filter(col("amt") > 0)
        .drop("amt")
    )
    suppliers = materialize(edges.select("wr_dt", col("via").alias("rgno")).distinct())
    supplier_edges = materialize(
        edges.join(prepare_lookup(suppliers), _COMPANY_MONTH, "semi")
    )
    plants = suppliers.join(
        get_list_codes(control_lists, "plant", column="rgno"), "rgno", "semi"
    )
    visited = plants.select(
        *_COMPANY_MONTH, lit(0).alias("tier"), lit(None).cast("string").alias("via")
    )
    for tier in count():
        frontier = visited.filter(col("tier") == tier)
        if frontier.isEmpty():
            break
        visited = materialize(
            _select_min_tier(
                union_by_name(visited, _get_candidate_tiers(supplier_edges, frontier))
            )
        )

    end_buyers = _select_min_tier(
        _get_candidate_tiers(
            edges.join(prepare_lookup(suppliers), _COMPANY_MONTH, "anti"), visited
        )
    )
    return union_by_name(
        visited.withColumn("is_end", lit(False)),
        end_buyers.withColumn("is_end", lit(True)),
    )
