"""Test line filtering rules on examples and quality metrics against a reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from tapledger.llm.quality import LINE_RULES, QualityRules, assess_quality, keep_clean
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

BODY = generate_text(40, "body")
LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Shop > Garden > Tools > Spades.": "navigation",
    "» Read more »": "navigation",
    "Copyright 2020. ALL RIGHTS RESERVED.": "boilerplate",
    "Tous droits RÉSERVÉS.": "boilerplate",
    "a heading without a stop": "punctuation",
    "BUY!! NOW!! or$$$ never.": "punctuation",
    "They went home.": None,
    "Home.": None,
    "He said: “It works.”": None,
    "A sentence ends. A stray word": None,
    "Really?! One pile of marks is fine, as is one | bar.": None,
    "这是一句话。": None,
    f"The essay is about the privacy policy. {generate_text(30, 'essay')}": None,
    "  ": None,
}


def compute_expected_counts(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_rule_removes_only_matching_lines(spark):
    rows = assess_quality(
        documents(spark, [(None, f"{BODY}\n{line}") for line in LINES])
    ).collect()
    for row, (line, expected_rule) in zip(rows, LINES.items(), strict=True):
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == (
            [expected_rule] if expected_rule else []
        ), line
        assert (row.clean_text, row.kept) == (BODY if expected_rule else row.text, True)


def test_rejects_documents_just_beyond_each_threshold(spark):
    sentence = " ".join(f"w{index:02d}" for index in range(20)) + "."
    repeated_phrase = " ".join(words(9, "window"))
    cases = {
        sentence: None,
        sentence[4:]: "too_short",
        f"{sentence}\n{'x' * 61}": None,
        f"{sentence}\n{'x' * 62}": "lost_text",
        f"{repeated_phrase} {generate_text(42, 1)} {repeated_phrase}": None,
        f"{repeated_phrase} {generate_text(41, 1)} {repeated_phrase}": "repetitive",
    }
    rows = assess_quality(documents(spark, list(enumerate(cases)))).collect()
    assert [row.reject_reason for row in rows] == list(cases.values())
    assert [row.base_failed for row in rows] == [False, True, False, False, False, True]


def test_counts_match_reference_including_edge_cases(spark):
    rng = Random(1)
    fragments = [
        "a",
        "a",
        "a",
        "b",
        "#",
        "😀",
        "é",
        "\xa0",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "a b " * 5,
    ]
    rows = EDGE_CASE_ROWS + [
        (index, "".join(rng.choices(fragments, k=index))) for index in range(150)
    ]
    actual = assess_quality(with_conflicting_columns(documents(spark, rows))).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_expected_counts(row.text)
    assert_extra_columns_preserved(actual[0], "n_words", "kept", "clean_text")


def test_cleaning_modifies_only_text_column_of_retained_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, f"Menu\n{BODY}"), *EDGE_CASE_ROWS])
    )
    clean_df = keep_clean(docs, QualityRules(min_words=30, navigation_labels=()))
    assert clean_df.columns == docs.columns
    rows = clean_df.collect()
    assert [row.doc_id for row in rows] == [1, None, 9005, 9005, 9006] and rows[
        0
    ].text == BODY
    assert_extra_columns_preserved(rows[0])


@pytest.mark.parametrize("operator", [assess_quality, keep_clean])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
