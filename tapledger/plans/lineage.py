"""Dataset lineage, used to detect results that are stale because an input has changed.

Each monthly partition is published with a fingerprint of its upstream versions in the warehouse.
It is *stale* when the recomputed fingerprint differs. Input tables and settings are excluded from
the fingerprint: master data changes frequently, and a closed month must remain stable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from tapledger.codes import PAPER
from tapledger.functions.months import add_months

# The latest version of each published partition for one feed, keyed by (dataset, month).
Versions = Mapping[tuple[str, str], str]


@dataclass(frozen=True)
class Source:
    """A dependency on a dataset partition ``offset`` months from the target month, optionally for one feed only."""

    name: str
    offset: int = 0
    feed: str | None = None

    def months(self, month: str, versions: Versions) -> list[str]:
        return [add_months(month, self.offset)]


class LatestSource(Source):
    """A dependency on the latest published month at or before the offset month."""

    def months(self, month: str, versions: Versions) -> list[str]:
        cutoff = add_months(month, self.offset)
        return sorted(
            ym for name, ym in versions if name == self.name and ym <= cutoff
        )[-1:]


class HistorySource(Source):
    """A dependency on all months up to and including the offset month."""

    def months(self, month: str, versions: Versions) -> list[str]:
        cutoff = add_months(month, self.offset)
        return sorted({cutoff, *(ym for _, ym in versions if ym <= cutoff)})


def _to_sources(*sources: str | Source) -> tuple[Source, ...]:
    return tuple(
        Source(source) if isinstance(source, str) else source for source in sources
    )


def _dictionary_sources(offset: int = 0) -> list[Source]:
    return [
        LatestSource("item_dictionary", offset),
        LatestSource("corrected_dictionary", offset),
    ]


def _sources_at_offsets(offsets: Iterable[int], *names: str) -> list[Source]:
    return [Source(name, offset) for name in names for offset in offsets]


_MASTER_SOURCE = LatestSource("company_master")
_MARTS = ("mart_area", "mart_trend", "mart_matrix")
_LIQUOR_COMPARISON_SOURCES = _sources_at_offsets((0, -1), "liquor_lines")

# Datasets of record are used as published: downstream datasets track their versions, not those of their sources.
RECORD_DATASETS = frozenset(
    "invoice_lines base_lines tagged_lines exclusion_lists vendors company_master "
    "tag_reviews tag_proposals item_dictionary corrected_dictionary".split()
)

SOURCES = {
    "invoice_lines": (),
    "exclusion_review_items": _to_sources("invoice_lines"),
    "new_supplier_samples": _to_sources("invoice_lines", Source("liquor_lines", -1)),
    "exclusion_changes": _to_sources("invoice_lines"),
    "exclusion_lists": _to_sources("exclusion_changes"),
    "liquor_lines": _to_sources(
        "invoice_lines", LatestSource("exclusion_lists", feed=PAPER)
    ),
    "vendors": _to_sources("liquor_lines"),
    "retail_lines": _to_sources("liquor_lines", "vendors"),
    "on_premise_lines": _to_sources("retail_lines"),
    "base_lines": _to_sources("on_premise_lines"),
    "retailer_changes": _to_sources("on_premise_lines"),
    "retailers": _to_sources("retailer_changes"),
    "new_buyers": _to_sources("retailer_changes"),
    "collection_trend": _to_sources(
        *_sources_at_offsets((0, -1, -2, -12, -13, -14), "liquor_lines")
    ),
    "new_suppliers": _to_sources(*_LIQUOR_COMPARISON_SOURCES),
    "missing_suppliers": _to_sources(*_LIQUOR_COMPARISON_SOURCES),
    "missing_supplier_items": _to_sources(*_LIQUOR_COMPARISON_SOURCES),
    "lost_buyers": _to_sources(*_LIQUOR_COMPARISON_SOURCES),
    "lost_buyer_population": _to_sources(
        *_LIQUOR_COMPARISON_SOURCES, Source("base_lines", -1), *_dictionary_sources()
    ),
    "missing_supplier_overview": _to_sources(
        "missing_suppliers",
        "missing_supplier_items",
        "lost_buyers",
        "lost_buyer_population",
    ),
    "supply_chain_tiers": _to_sources("liquor_lines"),
    "address_answers": _to_sources("liquor_lines"),
    "register_matches": _to_sources("base_lines"),
    "company_amounts": _to_sources("base_lines", *_dictionary_sources()),
    "refined_addresses": _to_sources("company_amounts", "address_answers"),
    "company_master": _to_sources(
        "refined_addresses", LatestSource("company_master", -1)
    ),
    "company_city_variant": _to_sources("company_master"),
    "tag_candidates": _to_sources("base_lines", *_dictionary_sources(-1)),
    "tag_proposals": _to_sources("tag_candidates"),
    "review_sheet": _to_sources(
        "base_lines", "tag_proposals", *_dictionary_sources(-1)
    ),
    "review_priorities": _to_sources("review_sheet"),
    "similar_spellings": _to_sources("base_lines", *_dictionary_sources(-1)),
    "barcode_clusters": _to_sources("base_lines", *_dictionary_sources(-1)),
    "tag_doubts": _to_sources(*_dictionary_sources(-1)),
    "returned_sheets": (),
    "sheet_findings": _to_sources("returned_sheets", "base_lines"),
    "tag_reviews": _to_sources("base_lines"),
    "item_dictionary": _to_sources("tag_reviews", *_dictionary_sources(-1)),
    "corrected_dictionary": _to_sources("item_dictionary"),
    "tagged_lines": _to_sources("base_lines", *_dictionary_sources(), _MASTER_SOURCE),
    "correction_sheets": _to_sources("base_lines"),
    "tags_before_correction": _to_sources("correction_sheets"),
    "tag_moves": _to_sources("tags_before_correction", "tagged_lines"),
    "rows_before_restatement": (),
    "restatement_changes": _to_sources("rows_before_restatement", "tagged_lines"),
    "uncovered_items": _to_sources("tagged_lines"),
    "transaction_feed": _to_sources("tagged_lines"),
    "unit_price_bands": _to_sources("tagged_lines"),
    "reach_sketches": _to_sources("tagged_lines", _MASTER_SOURCE),
    "end_buyer_lines": _to_sources("tagged_lines"),
    "mart_area": _to_sources("end_buyer_lines", _MASTER_SOURCE),
    "mart_supplier": _to_sources("end_buyer_lines", _MASTER_SOURCE),
    "mart_trend": _to_sources("tagged_lines", _MASTER_SOURCE),
    "mart_matrix": _to_sources("tagged_lines", _MASTER_SOURCE),
    "share_area": _to_sources("mart_area"),
    "headline_shares": _to_sources("mart_area"),
    "share_brand": _to_sources("mart_area"),
    "region_totals": _to_sources("mart_supplier"),
    "share_supplier_region": _to_sources("region_totals"),
    "market_purchases": _to_sources("mart_area"),
    "cohort": _to_sources("market_purchases"),
    "mart_cohort": _to_sources("cohort"),
    "retailer_ratios": _to_sources("mart_cohort"),
    "retailer_sheet": _to_sources("mart_cohort"),
    "share_trend": _to_sources(*_sources_at_offsets((0, -1), "mart_trend")),
    "trend_combined": _to_sources("share_trend"),
    "trend_history": _to_sources("share_trend"),
    "trend_export": _to_sources("share_trend"),
    "trend_history_areas": _to_sources(HistorySource("trend_history")),
    "trend_web_areas": _to_sources(HistorySource("trend_export")),
    "trend_web_view": _to_sources(HistorySource("trend_export")),
    "matrix_denominators": _to_sources("mart_matrix"),
    "matrix_numerators": _to_sources("mart_matrix"),
    "share_matrix": _to_sources("matrix_denominators", "matrix_numerators"),
    "matrix_negative_lines": _to_sources("mart_matrix"),
    "month_on_month": _to_sources(*_sources_at_offsets((0, -1), *_MARTS)),
    "year_on_year": _to_sources(*_sources_at_offsets((0, -12), *_MARTS)),
    "retention": _to_sources(*_sources_at_offsets((0, -1), *_MARTS)),
    "maker_share_drift": _to_sources(*_sources_at_offsets((0, -1), *_MARTS)),
}


@cache
def upstream_of(name: str) -> frozenset[str]:
    """Return the upstream datasets whose versions make up the fingerprint of ``name``."""
    direct_sources = {source.name for source in SOURCES.get(name, ())}
    return frozenset(
        direct_sources.union(
            *(upstream_of(dataset) for dataset in direct_sources - RECORD_DATASETS)
        )
    )


def _resolve_inputs(
    name: str, feed: str, month: str, versions: Versions
) -> Iterator[tuple[str, str]]:
    for source in SOURCES.get(name, ()):
        if source.feed in (None, feed):
            for source_month in source.months(month, versions):
                yield source.name, source_month
                if source.name not in RECORD_DATASETS:
                    yield from _resolve_inputs(
                        source.name, feed, source_month, versions
                    )


def digest(values: Iterable[str]) -> str:
    """Return a truncated SHA-256 hash of ``values``, ignoring order and duplicates."""
    return hashlib.sha256("\n".join(sorted(set(values))).encode()).hexdigest()[:32]


def stamp(name: str, feed: str, month: str, versions: Versions) -> str:
    """Compute a monthly partition's fingerprint from the ``versions`` of the datasets :func:`upstream_of` it."""
    return digest(
        f"{key} {versions[key]}"
        for key in _resolve_inputs(name, feed, month, versions)
        if key in versions
    )
