"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    split,
)

from tapledger.errors import BadArgument
from tapledger.llm.batches import (
    CHUNK_BYTES,
    EncodedPieces,
    lengths_to_offsets,
    split_into_pieces,
    expand_ranges,
    segment_sums,
    iter_text_chunks,
)
from tapledger.llm.columns import text_or_empty, with_struct_fields
from tapledger.llm.workers import ship_library
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    repartition_by_keys,
    union_by_name,
)
from tapledger.sources.scratch import scratch_scope

UNDETERMINED = "und"

_WHOLE_WORD = 0  # Sentinel n-gram length for whole-word features.
_NON_WORD_PATTERN = r"(?:[^\pL\pM]\pM*)+"
_LANGUAGES_PER_FULL_CHUNK = 16


@dataclass(frozen=True)
class FeatureTable:
    """Log frequencies of words, or of n-grams of one length, relative to the baseline for unseen features.

    Feature i has the entries in ``bounds[i]:bounds[i + 1]``, one per language whose vocabulary contains it.
    """

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, languages: list[str]) -> "FeatureTable":
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
        features = pc.dictionary_encode(
            entries["feature"].combine_chunks().cast(pa.large_string())
        )
        log_frequencies = np.log(entries["frequency"].to_numpy())
        return cls(
            features.dictionary,
            lengths_to_offsets(np.bincount(features.indices.to_numpy())),
            pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
            log_frequencies - log_frequencies.min(initial=0) + 1,
        )

    def mean_gains(
        self, features: pa.Array, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean feature gain per language and word, ignoring features that are in no language's vocabulary."""
        feature_ids = pc.fill_null(pc.index_in(features, self.features), -1).to_numpy()
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        entry_counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entry_indices = expand_ranges(self.bounds[feature_ids], entry_counts)
        sums = np.zeros(shape)
        np.add.at(
            sums,
            (self.languages[entry_indices], np.repeat(word_ids, entry_counts)),
            self.gains[entry_indices],
        )
        return sums / np.bincount(word_ids, minlength=shape[1]).clip(min=1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of training word count, with feature tables for words and each n-gram length."""

    languages: list[str]
    tables: list[FeatureTable]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word per language, backing off to the longest known n-grams for out-of-vocabulary words."""
        scores = self.tables[_WHOLE_WORD].mean_gains(
            words, np.arange(len(words)), (len(self.languages), len(words))
        )
        for length in range(len(self.tables) - 1, 0, -1):
            unscored = np.flatnonzero(~scores.any(axis=0))
            if not len(unscored):
                break
            padded = [f" {word} " for word in words.take(unscored).to_pylist()]
            ngrams = [
                [
                    word[start : start + length]
                    for start in range(len(word) - length + 1)
                ]
                for word in padded
            ]
            ngram_lists = pa.array(ngrams, pa.list_(pa.large_string()))
            word_ids = pc.list_parent_indices(ngram_lists).to_numpy()
            shape = (len(self.languages), len(unscored))
            scores[:, unscored] = self.tables[length].mean_gains(
                ngram_lists.flatten(), word_ids, shape
            )
        return scores

    def predict(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and confidence (``score``) for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            pieces, words = _split_pieces_and_words(texts)
            n_words = segment_sums(np.diff(words.bounds)[pieces.codes], pieces.bounds)
            text_scores = _sum_scores(
                _sum_scores(self.word_scores(words.distinct), words), pieces
            )[:, n_words > 0]
            # Words in a text are highly correlated, so n words count as an effective sample size of sqrt(n).
            odds = np.exp(
                (text_scores - text_scores.max(axis=0)) / np.sqrt(n_words[n_words > 0])
            )
            labels[n_words > 0] = np.array(self.languages, object)[
                text_scores.argmax(axis=0)
            ]
            confidence[n_words > 0] = 1 / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(confidence)],
            ["lang_pred", "score"],
        )


def _sum_scores(scores: np.ndarray, pieces: EncodedPieces) -> np.ndarray:
    parent_indices = pieces.owners
    n_parents = len(pieces.bounds) - 1
    return np.stack(
        [
            np.bincount(parent_indices, language_scores[pieces.codes], n_parents)
            for language_scores in scores
        ]
    )


def _split_pieces_and_words(
    texts: pa.LargeStringArray,
) -> tuple[EncodedPieces, EncodedPieces]:
    """Split the texts into pieces, then tokenize each distinct piece into lowercase words (runs of letters)."""
    pieces = split_into_pieces(texts)
    padded = pc.utf8_replace_slice(pc.utf8_lower(pieces.distinct), 0, 0, " ")
    return pieces, EncodedPieces.of_lists(
        pc.split_pattern_regex(padded, _NON_WORD_PATTERN)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                pieces, words = _split_pieces_and_words(texts)
                counts = np.bincount(
                    words.codes, np.bincount(pieces.codes)[words.owners]
                ).astype(np.int64)
                columns = [
                    pa.repeat(language, len(counts)),
                    words.distinct.cast(pa.string()),
                    pa.array(counts),
                ]
                yield pa.record_batch(columns, ["lang", "feature", "count"])


def _count_ngrams(word_counts: DataFrame, longest_gram: int) -> DataFrame:
    last_start = F.length("padded") - col("length") + 1
    return (
        repartition_by_keys(word_counts, "lang", "feature")
        .withColumn("padded", concat(lit(" "), "feature", lit(" ")))
        .withColumn(
            "length",
            explode(sequence(lit(1), least(lit(longest_gram), F.length("padded")))),
        )
        .withColumn("letters", split("padded", ""))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(
            "lang",
            "length",
            concat_ws("", F.slice("letters", "start", "length")).alias("feature"),
        )
        .agg(F.sum("count").alias("count"))
        .filter(col("feature") != " ")
    )


def _select_top_features(feature_counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top features per language and length, with their relative ``frequency``.

    The cutoff is computed from the few distinct count values, so no task sorts a language's entire
    vocabulary. Tied features that would exceed the limit are all dropped.
    """
    vocab_window = Window.partitionBy("lang", "length")
    cutoffs = (
        feature_counts.groupBy("lang", "length", col("count").alias("level"))
        .agg(count("*").alias("features"), F.sum("count").alias("occurrences"))
        .withColumn("total", F.sum("occurrences").over(vocab_window))
        .withColumn(
            "reached", F.sum("features").over(vocab_window.orderBy(desc("level")))
        )
        .filter(col("reached") <= limit)
        .groupBy("lang", "length", "total")
        .agg(F.min("level").alias("level"))
    )
    top_features = feature_counts.join(
        prepare_lookup(cutoffs), ["lang", "length"]
    ).filter(col("count") >= col("level"))
    return top_features.select(
        "lang", "length", "feature", (col("count") / col("total")).alias("frequency")
    )


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, max_entries: int = 400_000
) -> LanguageModel:
    """Train a model on word and n-gram counts from the full ``text`` of every row that has a ``lang``.

    The model keeps the ``max_entries`` most frequent words, split evenly across languages, and the
    same number of n-grams of each length. This limits the data collected and broadcast. Rows with a
    null language or no letters are ignored, and duplicate rows are counted each time.
    """
    if longest_gram < 1 or max_entries < 1:
        raise BadArgument("longest_gram and max_entries must be at least 1")
    ship_library(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    with scratch_scope(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )
        language_totals = (
            word_counts.groupBy("lang")
            .agg(F.sum("count").alias("words"))
            .orderBy(desc("words"), "lang")
        )
        languages = [row["lang"] for row in language_totals.take(max_entries + 1)]
        if len(languages) > max_entries:
            raise BadArgument(
                f"there are more languages than the model's {max_entries} entries"
            )
        feature_counts = union_by_name(
            word_counts.withColumn("length", lit(_WHOLE_WORD)),
            materialize(_count_ngrams(word_counts, longest_gram)),
        )
        entries = _select_top_features(
            feature_counts, max_entries // max(len(languages), 1)
        ).toArrow()
    tables_by_length = (
        entries.filter(pc.equal(entries["length"], length))
        for length in range(longest_gram + 1)
    )
    return LanguageModel(
        languages, [FeatureTable.of(table, languages) for table in tables_by_length]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    A word in any language's vocabulary is scored by its log frequency in each language. An
    out-of-vocabulary word gets the mean score of its longest known n-grams. The language with the
    highest total is predicted; ties, such as text in an unknown script, resolve to the language with
    the most training words.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model is empty. Returns one row per input row, including duplicates, and empty input returns no
    rows. Existing columns with the same names as the added ones are overwritten.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = (
        CHUNK_BYTES
        * _LANGUAGES_PER_FULL_CHUNK
        // max(len(model.languages), _LANGUAGES_PER_FULL_CHUNK)
    )

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_model.value.predict(chunk)
                    for chunk in iter_text_chunks(texts, chunk_bytes)
                ]
            )

    return with_struct_fields(docs, predict_language(text_or_empty()))
