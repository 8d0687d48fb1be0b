"""Quality filtering: remove non-prose lines, then reject documents that lose too much text.

All checks run as one column expression per document, so the corpus is scanned once with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tapledger.llm.columns import (
    WORD_PATTERN,
    covered_length,
    ngram_hashes,
    let,
    find_matches,
    merge_spans,
    make_struct,
    span,
    unique_column_name,
    text_or_empty,
    total,
    with_struct_fields,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels. A line that consists only of one of these is removed.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal and technical notices. A short line that contains one is removed.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|›•·]|\s[>/]\s"
_SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*(?:\s|\z)|[。！？।؟]"""
_PUNCTUATION_RUN = r"[!?#*$%&@^~=+]{2,}"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost_percent: int = 50
    max_separators_per_word: float = 0.2
    max_mark_piles_per_word: float = 0.2
    max_notice_words: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def _count_matches(text: Column, pattern: str) -> Column:
    return size(find_matches(text, pattern))


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?iu:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        return _count_matches(line, pattern) > greatest(
            n_words * max_per_word, lit(1.0)
        )

    is_nav_label = line.rlike(
        rf"^[^\pL\pN]*+{_build_phrase_pattern(rules.navigation_labels)}[^\pL\pN.]*\z"
    )
    is_boilerplate = (n_words <= rules.max_notice_words) & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    return (
        when(n_words == 0, None)
        .when(
            is_nav_label
            | exceeds_density(_MENU_SEPARATOR, rules.max_separators_per_word),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END)
            | exceeds_density(_PUNCTUATION_RUN, rules.max_mark_piles_per_word),
            "punctuation",
        )
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return let(
            find_matches(line, WORD_PATTERN),
            lambda words: make_struct(
                text=line,
                words=words,
                failed=_first_failed_rule(line, size(words), rules),
            ),
        )

    return transform(split(text, "\n"), evaluate_line)


def _count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding the first occurrence of each value."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr))).cast("long")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. A hash prefilter skips the sort for most documents."""

    def find_repeated_spans(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return transform(
            F.filter(ngrams, is_duplicate)["start"],
            lambda start: span(start, start + _REPEAT_WINDOW),
        )

    ngrams = transform(
        sequence(lit(1), size(words) - _REPEAT_WINDOW + 1),
        lambda start: make_struct(
            words=concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW)), start=start
        ),
    )
    n_repeated = covered_length(
        merge_spans(let(sort_array(ngrams), find_repeated_spans))
    )
    return when(
        _count_duplicates(ngram_hashes(words, _REPEAT_WINDOW)) > 0, n_repeated
    ).otherwise(0)


def _compute_metrics(text: Column, lines: Column, words: Column) -> Column:
    def count_chars(word_array: Column) -> Column:
        return length(concat_ws("", word_array)).cast("long")

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["failed"] == rule)).cast("long")

    passed_lines = F.filter(lines, lambda line: line["failed"].isNull())
    failed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    return make_struct(
        n_words=size(words).cast("long"),
        word_chars=count_chars(words),
        n_symbols=_count_matches(text, _SYMBOL).cast("long"),
        n_dup_lines=_count_duplicates(
            F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
        ),
        n_repeat_words=_count_words_in_repeated_windows(words),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        lost_chars=total(failed_lines, lambda line: count_chars(line["words"])),
        clean_text=concat_ws("\n", passed_lines["text"]),
    )


def _with_filter_result(metrics: Column, rules: QualityRules) -> Column:
    is_short = metrics["n_words"] < rules.min_words
    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > rules.max_repeated_percent * metrics["n_words"]
    )
    exceeds_max_loss = (
        100 * metrics["lost_chars"] > rules.max_lost_percent * metrics["word_chars"]
    )
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(exceeds_max_loss, "lost_text")
    )
    return (
        metrics.withField("base_failed", is_short | is_repetitive)
        .withField("kept", reason.isNull())
        .withField("reject_reason", reason)
    )


def assessment(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of all the fields that :func:`assess_quality` adds. ``text`` must not be null."""

    def compute_metrics(lines: Column) -> Column:
        return let(
            flatten(lines["words"]), lambda words: _compute_metrics(text, lines, words)
        )

    return let(
        let(_evaluate_lines(text, rules), compute_metrics),
        lambda metrics: _with_filter_result(metrics, rules),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules on each line of ``text``, then on the whole document.

    A line fails on the first matching rule: *navigation* (a bare link label or a separator-delimited
    menu), *boilerplate* (a short legal or technical notice) or *punctuation* (no sentence-ending
    punctuation, or too many punctuation runs). Lines without words are kept as paragraph breaks.

    The added columns are:

    * metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates
      of an earlier line) and ``n_repeat_words`` (words in 8-grams that occur more than once);
    * ``n_<rule>_lines`` for each rule, ``lost_chars`` (the word characters in failed lines), and
      ``clean_text`` (the text with those lines removed);
    * ``base_failed`` (too short or too repetitive), ``kept`` and ``reject_reason``.

    Each row is evaluated independently and gives one output row, so duplicate rows and null ids need no
    special handling. Empty input gives empty output. Null text is treated as empty and rejected as too short.
    Long texts are evaluated in full. Input columns with the same names as added columns are overwritten.
    """
    return with_struct_fields(docs, assessment(text_or_empty(), rules))


def keep_clean(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with ``text`` cleaned and all other columns unchanged."""
    temp_col = unique_column_name(docs, "assessment")
    assessed = with_struct_fields(
        docs, make_struct(**{temp_col: assessment(text_or_empty(), rules)})
    )
    return (
        assessed.filter(col(temp_col)["kept"])
        .withColumn("text", col(temp_col)["clean_text"])
        .drop(temp_col)
    )
