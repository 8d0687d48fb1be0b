"""Test that the sampling exponent meets its targets and sampled documents meet their source quotas."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import length

from tapledger.errors import BadArgument
from tapledger.llm.mixing import (
    MixTarget,
    SourceSizeHistogram,
    choose_exponent,
    mix_sources,
    mix_sources_sorted,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)

SIZES = SourceSizeHistogram({9000: 1, 450: 2, 100: 1})
DOCS_BY_SOURCE = {"web": 1500, "books": 300, None: 100, "none": 40}
TARGET = MixTarget(budget=15_000, entropy=1.7, max_epochs=10)


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in DOCS_BY_SOURCE.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * (5 + doc_id % 10), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def mixture(docs):
    return sorted(mix_sources(docs, TARGET).collect(), key=lambda row: row.progress)


def count_tokens_by_source(rows):
    return Counter(
        source for row in rows for source in [row.source] * len(row.text.split())
    )


def test_exponent_meets_target_entropy_unless_constrained_by_max_epochs():
    unconstrained, constrained = (
        choose_exponent(SIZES, 10_000, MixTarget(entropy=1.8, max_epochs=limit))
        for limit in (99, 3)
    )
    raw_weights = [size**unconstrained for size in (9000, 450, 450, 100)]
    assert -sum(
        weight / sum(raw_weights) * math.log2(weight / sum(raw_weights))
        for weight in raw_weights
    ) == pytest.approx(1.8)
    assert 0 < unconstrained < constrained < 1
    assert 10_000 * 100**constrained / (
        9000**constrained + 2 * 450**constrained + 100**constrained
    ) == pytest.approx(300)


def test_unreachable_entropy_clamps_exponent_and_infeasible_budget_raises():
    assert choose_exponent(SIZES, 100, MixTarget(entropy=0.1)) == 1
    assert choose_exponent(SIZES, 100, MixTarget(entropy=5)) == 0
    with pytest.raises(BadArgument, match="cannot fill"):
        choose_exponent(SIZES, 40_001, MixTarget())


def test_each_source_meets_token_quota_within_half_a_document(mixture):
    raw_weights = {
        source: (9.5 * count) ** mixture[0].exponent
        for source, count in DOCS_BY_SOURCE.items()
    }
    weights = {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }
    assert {row.source: row.weight for row in mixture} == pytest.approx(weights)
    assert count_tokens_by_source(mixture) == pytest.approx(
        {source: 15_000 * weights[source] for source in weights}, abs=7.5
    )


def test_samples_without_replacement_within_each_source_epoch(mixture):
    assert len({(row.doc_id, row.epoch) for row in mixture}) == len(mixture)
    for source, count in DOCS_BY_SOURCE.items():
        epochs = [row.epoch for row in mixture if row.source == source]
        assert epochs == [index // count for index in range(len(epochs))]


def test_mixture_prefix_approximates_overall_source_weights(mixture):
    total_counts = count_tokens_by_source(mixture)
    prefix_counts = count_tokens_by_source(mixture[: len(mixture) // 3])
    assert {
        source: 3 * num_tokens for source, num_tokens in prefix_counts.items()
    } == pytest.approx(total_counts, rel=0.15)


def test_order_depends_on_seed_not_partitioning(docs, mixture):
    sorted_rows = mix_sources_sorted(
        with_conflicting_columns(docs.repartition(5)), TARGET
    ).collect()
    assert [row.doc_id for row in sorted_rows] == [row.doc_id for row in mixture]
    assert_extra_columns_preserved(sorted_rows[0])
    reseeded_rows = mix_sources(
        docs, MixTarget(15_000, 1.7, 10, seed=1), length("text") / 5
    ).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in mixture}


def test_samples_edge_case_rows_once_and_skips_source_without_tokens(spark):
    rows = mix_sources(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (1, "", None, "blank")])
        )
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(rows[0], "epoch")


def test_empty_input_returns_no_rows(spark):
    assert mix_sources_sorted(documents(spark, [])).collect() == []
