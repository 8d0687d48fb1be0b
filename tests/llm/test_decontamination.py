"""Test that winnowing finds the same matches as a brute-force n-gram comparison."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import inline, split

from tapledger.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tapledger.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, session_settings, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM = words(30, "item")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_overlap(text, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + 13])].add(item_id)
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(doc_tokens) - length + 1):
            if item_ids := item_ids_by_ngram.get(
                tuple(doc_tokens[start : start + length])
            ):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(doc_tokens), sorted(matched_positions), matched_ids


@pytest.mark.parametrize(("bits", "broadcast_bytes"), [(26, "1000000"), (9, "-1")])
def test_spans_match_brute_force(spark, bits, broadcast_bytes):
    rng = Random(1)
    items = [
        (length, " ".join(words(length, length)))
        for length in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40)
    ]
    items += [
        (50, "no " * 20),
        (51, "no no no É"),
        (52, None),
        (53, "?!"),
        (None, LONG_TEXT[-200:]),
        (2, items[-1][1]),
    ]

    def sample_excerpt():
        tokens = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(len(tokens) + 1)])
        return rng.choice([" ", ", ", "\n-"]).join(
            tokens[start : start + rng.choice([12, 13, 14, 99])]
        )

    rows = EDGE_CASE_ROWS + [
        (
            doc_id,
            " ".join(
                rng.choice(
                    [sample_excerpt(), sample_excerpt().upper(), *words(2, doc_id)]
                )
                for _ in range(6)
            ),
        )
        for doc_id in range(150)
    ]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        docs = with_conflicting_columns(documents(spark, rows))
        rule = ContaminationRule(fingerprint_bits=bits)
        actual = find_contamination(
            docs, create_df(spark, BENCHMARK_SCHEMA, items), rule
        ).collect()
    assert len(actual) == len(rows) and sum(row.contaminated for row in actual) > 50
    for row in actual:
        matched_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (
            row.n_words,
            matched_positions,
            set(row.item_ids),
        ) == brute_force_overlap(row.text, items)
        assert (row.n_hit, row.contaminated) == (
            len(matched_positions),
            bool(matched_positions) and 20 * len(matched_positions) >= row.n_words,
        )
    assert_extra_columns_preserved(actual[0], "n_words")


def test_winnowing_selects_about_one_fifth_of_hashes_and_covers_every_window(spark):
    docs = documents(spark, [(1, " ".join(words(5000, 1)))])
    runs = docs.select(inline(winnow(split("text", " "), 13))).collect()
    assert 0.18 < len(runs) / 5000 < 0.26
    assert [
        window for run in runs for window in range(run.first, run.last + 1)
    ] == list(range(5000 - 12))


def test_drops_only_documents_at_or_above_overlap_threshold(spark):
    token_lists = [ITEM[:13] + words(247, 1), ITEM[:13] + words(248, 1), ITEM[:12]]
    docs = with_conflicting_columns(
        documents(
            spark, [*((1, " ".join(tokens)) for tokens in token_lists), *EDGE_CASE_ROWS]
        )
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(ITEM))])
    )
    assert clean_df.collect() == docs.collect()[1:]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
    assert (
        drop_contaminated(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
