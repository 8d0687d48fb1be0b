"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Identical windows have identical
fingerprints, so no shared span of a window's length is missed. Adjacent windows usually share a
fingerprint, so a document has only about one per five words. Fingerprints that also occur in the
benchmark are expanded to their windows, which are verified by exact match and merged into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    inline_outer,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tapledger.errors import BadArgument
from tapledger.llm.columns import (
    ascii_lower,
    join_as_struct,
    covered_length,
    ngram_hashes,
    let,
    find_matches,
    merge_spans,
    make_struct,
    row_key,
    sliding_reduce,
    span,
    unique_column_name,
    text_or_empty,
)
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    materialize_with_cleanup,
)

# Matches runs of ASCII alphanumerics and non-ASCII characters. The separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover at least ``min_hit_percent`` of its words.

    ``fingerprint_bits`` caps the fingerprint bitmap, the only table that is always broadcast, at
    ``2 ** (bits - 6)`` pairs of longs regardless of benchmark size. Using fewer bits only sends more
    false positives to the exact comparison.
    """

    window: int = 13
    min_hit_percent: int = 5
    fingerprint_bits: int = 26

    def __post_init__(self) -> None:
        if self.window < 1 or not 6 <= self.fingerprint_bits <= 30:
            raise BadArgument(
                "window must be at least 1, and fingerprint_bits from 6 to 30"
            )


def _normalized_words() -> Column:
    return find_matches(ascii_lower(text_or_empty()), _WORD)


def window_fingerprints(words: Column, width: int) -> Column:
    """Return the minimum k-gram hash of each window of ``width`` words, where k is about half the width."""
    k = min(width, max(3, width // 2))
    return sliding_reduce(ngram_hashes(words, k), width - k + 1, least)


def winnow(words: Column, width: int) -> Column:
    """Run-length encode the window fingerprints as ``fingerprint`` with its ``first`` and ``last`` window index."""

    def encode_runs(fingerprints: Column) -> Column:
        def build_runs(run_starts: Column) -> Column:
            def build_run(first: Column, index: Column) -> Column:
                last = coalesce(get(run_starts, index + 1), size(fingerprints)) - 1
                return make_struct(
                    fingerprint=fingerprints[first],
                    first=first,
                    last=last,
                    width=lit(width),
                )

            return transform(run_starts, build_run)

        boundaries = transform(
            fingerprints,
            lambda value, index: when(
                ~value.eqNullSafe(get(fingerprints, index - 1)), index
            ),
        )
        return let(F.filter(boundaries, lambda index: index.isNotNull()), build_runs)

    return let(window_fingerprints(words, width), encode_runs)


def _slice_passage(words: Column, start: Column, length: Column) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, length))


def _item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select("item_id", _normalized_words().alias("words")).filter(
        size("words") > 0
    )
    with_length = items.withColumn("length", least(size("words"), lit(window_size)))
    window_starts = with_length.withColumn(
        "start", explode(sequence(lit(0), size("words") - col("length")))
    )
    passage = _slice_passage(col("words"), col("start"), col("length"))
    return window_starts.select(
        passage.alias("passage"), "length", "item_id"
    ).distinct()


def _group_lengths_by_width(
    windows: DataFrame, window_size: int
) -> dict[int, list[int]]:
    """Map each winnowing width to the benchmark window lengths it covers.

    Items shorter than ``window_size`` need a smaller width to guarantee detection. They are bucketed
    by powers of two and fingerprinted by their prefix, so a few widths cover all lengths.
    """
    lengths_by_width: dict[int, list[int]] = {window_size: [window_size]}
    for (length,) in sorted(
        windows.filter(col("length") < window_size)
        .select("length")
        .distinct()
        .collect()
    ):
        lengths_by_width.setdefault(1 << (length.bit_length() - 1), []).append(length)
    return lengths_by_width


def _bit_address(rule: ContaminationRule) -> dict[str, Column]:
    """Map a fingerprint to its bitmap position: a 64-bit ``bucket`` and a ``bit`` mask within it."""
    return {
        "bucket": shiftright("fingerprint", 6).bitwiseAND(
            (1 << (rule.fingerprint_bits - 6)) - 1
        ),
        "bit": expr("shiftleft(1L, cast(fingerprint & 63 AS int))"),
    }


def _benchmark_fingerprints(
    windows: DataFrame, lengths_by_width: dict[int, list[int]], rule: ContaminationRule
) -> DataFrame:
    words = split("passage", " ")
    fingerprint_exprs = (
        when(col("length").isin(lengths), window_fingerprints(words, width)[0])
        for width, lengths in lengths_by_width.items()
    )
    bit_addresses = windows.select(
        coalesce(*fingerprint_exprs).alias("fingerprint")
    ).withColumns(_bit_address(rule))
    return bit_addresses.groupBy("bucket").agg(bit_or("bit").alias("bits"))


def _candidate_windows(
    docs: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document windows whose fingerprint is in the benchmark bitmap, without shuffling the corpus."""
    lengths_by_width = _group_lengths_by_width(windows, rule.window)
    lengths_map = create_map(
        *(lit(x) for pair in lengths_by_width.items() for x in pair)
    )
    fingerprints = concat(*(winnow(col("words"), width) for width in lengths_by_width))
    # Outer generators stop Spark from adding an empty-array filter, which would recompute the arrays.
    hits = (
        docs.select(row_key().alias("row_key"), _normalized_words().alias("words"))
        .withColumn("fingerprints", fingerprints)
        .select("row_key", "words", inline_outer("fingerprints"))
        .withColumns(_bit_address(rule))
        .join(
            broadcast(_benchmark_fingerprints(windows, lengths_by_width, rule)),
            "bucket",
        )
        .filter(col("bits").bitwiseAND(col("bit")) != 0)
    )
    passage = _slice_passage(col("words"), col("start"), col("length"))
    return (
        hits.withColumn("start", explode(sequence("first", "last")))
        .withColumn("length", explode(lengths_map[col("width")]))
        .filter(col("start") + col("length") <= size("words"))
        .select(
            "row_key",
            size("words").alias("n_words"),
            "start",
            "length",
            passage.alias("passage"),
        )
    )


def _compute_contamination_stats(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row of statistics for each distinct document that contains a benchmark window."""

    def build_stats() -> DataFrame:
        windows = materialize(_item_windows(benchmark, rule.window))
        matches = _candidate_windows(docs, windows, rule).join(
            prepare_lookup(windows), ["passage", "length"]
        )
        matched_spans = collect_set(span(col("start"), col("start") + col("length")))
        item_ids = sort_array(collect_set(struct("item_id")))["item_id"]
        return (
            matches.groupBy("row_key", "n_words")
            .agg(matched_spans.alias("spans"), item_ids.alias("item_ids"))
            .withColumn("spans", merge_spans(col("spans")))
            .withColumn("n_hit", covered_length(col("spans")))
            .withColumn(
                "contaminated",
                100 * col("n_hit")
                >= rule.min_hit_percent * col("n_words").cast("long"),
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_stats)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compare each document's ``text`` with the benchmark items (``item_id``, ``text``).

    Matching ignores ASCII punctuation and case. Each item is split into sliding windows of
    ``rule.window`` words; a shorter item is a single window. Adds the columns ``n_words``, ``spans``
    (matched word ranges, from ``start`` inclusive to ``stop`` exclusive), ``n_hit`` (number of words
    in those spans), ``item_ids`` (sorted ids of the matched items) and ``contaminated``.

    Returns one row per input row, including rows with null or duplicate ids. Long texts are not
    truncated. Null and empty texts have no words: such a document is clean, and such an item matches
    nothing. Items with the same id, including null, count as one. An empty benchmark leaves all
    documents clean, and empty input returns no rows. Existing columns with the same names as the
    added ones are overwritten.
    """
    stats = _compute_contamination_stats(docs, benchmark, rule)
    stats_col = unique_column_name(docs, "found")
    defaults = {
        "spans": array(),
        "n_hit": lit(0),
        "item_ids": array(),
        "contaminated": lit(False),
    }
    output_columns = {
        column: coalesce(col(stats_col)[column], default)
        for column, default in defaults.items()
    }
    with_word_count = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )
    return (
        join_as_struct(with_word_count, row_key(), stats, stats_col)
        .withColumns(output_columns)
        .drop(stats_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    contaminated = (
        _compute_contamination_stats(docs, benchmark, rule)
        .filter("contaminated")
        .select("row_key", "contaminated")
    )
    return join_as_struct(
        docs, row_key(), contaminated, unique_column_name(docs, "found"), "anti"
    )
