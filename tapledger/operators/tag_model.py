"""A naive Bayes classifier, trained on the reviewed dictionary, that predicts tags and flags likely auto-tagging errors.

The model has one row per feature, holding its weights for every tag it co-occurred with.
Training is an aggregation and scoring is a join, so the model need not fit on one machine, and a
spelling joins to one row per feature regardless of the number of tags. Weights are integers,
which makes their sums, and therefore the predictions, independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    count,
    exp,
    flatten,
    floor,
    get,
    inline,
    lit,
    log,
    log1p,
    log2,
    map_from_arrays,
    posexplode,
    reduce,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tapledger.codes import ITEM_KEY
from tapledger.functions.text import character_runs
from tapledger.operators.dictionary import reviewed, unreviewed
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    repartition_by_keys,
    with_columns_no_pushdown,
)

# Weight per feature type. A name's n-grams overlap, so each adds little information.
_FEATURE_WEIGHTS = {
    "name": 0.35,
    "size": 2.0,
    "barcode": 1.0,
    "type": 0.5,
    "price": 0.5,
}

# The odds that a feature comes from the spelling's tag rather than the dictionary's background distribution.
_SIGNAL_ODDS = 20.0
_PRICE_BANDS_PER_DOUBLING = 2
_WEIGHT_SCALE = 1000
_ODDS_SCALE = 1e12

# An entry packs the tag index into the high bits and the weight into the low bits, so sorting groups entries by tag.
_WEIGHT_BITS = 32


@dataclass(frozen=True)
class TagModel:
    """``tags`` holds each tag's index (``number``) and ``prior``; ``features`` holds each feature's packed ``entries``."""

    tags: DataFrame
    features: DataFrame


def _extract_features(spellings: DataFrame) -> DataFrame:
    """Explode each spelling into one row per feature (``kind``, ``value``), keeping the input columns."""

    def build_feature(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.cast("string").alias("value"))

    # Digits in a name are mostly stock codes and pack counts, which do not identify the product.
    normalized_name = concat(
        lit("^"), regexp_replace("clean_nm", "[0-9]+", "0"), lit("$")
    )
    ngrams = concat(
        character_runs(normalized_name, 1),
        character_runs(normalized_name, 2),
        character_runs(normalized_name, 3),
    )
    attribute_features = array(
        build_feature("size", col("item_sz")),
        build_feature("barcode", col("barcode")),
        build_feature("type", col("type_cd")),
        build_feature("price", floor(log2("item_up") * _PRICE_BANDS_PER_DOUBLING)),
    )
    features = concat(
        attribute_features,
        transform(ngrams, lambda ngram: build_feature("name", ngram)),
    )
    return spellings.select("*", inline(features)).filter(col("value") != "")


def _pack_entry(tag_index: Column, weight: Column) -> Column:
    return shiftleft(tag_index.cast("long"), _WEIGHT_BITS) + (
        weight * _WEIGHT_SCALE
    ).cast("long")


def _array_sum(values: Column) -> Column:
    return reduce(values, lit(0).cast("long"), lambda acc, x: acc + x)


def train(dictionary: DataFrame) -> TagModel:
    """Fit tag priors and per-tag feature weights on the reviewed dictionary rows."""
    examples = reviewed(dictionary)
    # Collecting tags into one row is safe: they are products, so their count is bounded by the item master.
    tag_counts = (
        examples.groupBy("item")
        .count()
        .agg(sort_array(collect_list(struct("item", "count"))).alias("tags"))
    )
    tags = materialize(
        tag_counts.select(
            _array_sum(col("tags.count")).alias("spellings"),
            posexplode("tags").alias("number", "tag"),
        )
        .select("number", "tag.item", col("tag.count").alias("with_tag"), "spellings")
        .withColumn("prior", _pack_entry(col("number"), log("with_tag")))
    )
    joint_counts = (
        _extract_features(repartition_by_keys(examples, *ITEM_KEY))
        .groupBy("kind", "value", "item")
        .agg(count("*").alias("both"))
    )
    feature_count = F.sum("both").over(Window.partitionBy("kind", "value"))
    lift = (col("both") / col("with_tag")) / (feature_count / col("spellings"))
    importance = map_from_arrays(
        lit(list(_FEATURE_WEIGHTS)), lit(list(_FEATURE_WEIGHTS.values()))
    )[col("kind")]
    features = (
        joint_counts.join(prepare_lookup(tags), "item")
        .withColumn(
            "entry", _pack_entry(col("number"), importance * log1p(_SIGNAL_ODDS * lift))
        )
        .groupBy("kind", "value")
        .agg(collect_list("entry").alias("entries"))
    )
    return TagModel(tags.select("number", "item", "prior"), materialize(features))


def match_features(
    spellings: DataFrame, model: TagModel, *extra_columns: str
) -> DataFrame:
    """Return one row per ``spelling`` and feature, with the model's ``entries`` (null for unseen features)."""
    bucketed = spellings.withColumns(
        {"bucket": xxhash64(*ITEM_KEY), "spelling": struct(*ITEM_KEY, *extra_columns)}
    )
    features = _extract_features(repartition_by_keys(bucketed, "bucket")).select(
        "bucket", "spelling", "kind", "value"
    )
    return features.join(prepare_lookup(model.features), ["kind", "value"], "left")


def _collect_in_tag_order(model: TagModel, column: str) -> Column:
    return model.tags.agg(
        sort_array(collect_list(struct("number", column)))[column]
    ).scalar()


def compute_tag_odds(
    spellings: DataFrame, model: TagModel, *extra_columns: str
) -> DataFrame:
    """Return each spelling's key and ``extra_columns``, with parallel arrays of all ``tags`` and their ``odds``.

    The input must have the key, barcode, type and price columns.
    """
    entries = col("entries")
    end_offsets = col("ends")
    scores = col("scores")

    def get_tag_end_offset(entry: Column, index: Column) -> Column:
        next_tag = shiftright(get(entries, index + 1), _WEIGHT_BITS)
        return when(~shiftright(entry, _WEIGHT_BITS).eqNullSafe(next_tag), index + 1)

    def sum_tag_weights(end: Column, tag_index: Column) -> Column:
        start = zeroifnull(get(end_offsets, tag_index - 1))
        return _array_sum(F.slice(entries, start + 1, end - start)) % (
            1 << _WEIGHT_BITS
        )

    def score_to_odds(score: Column) -> Column:
        return (exp((score - col("best")) / _WEIGHT_SCALE) * _ODDS_SCALE).cast("long")

    scored = (
        match_features(spellings, model, *extra_columns)
        .groupBy("bucket", "spelling")
        .agg(flatten(collect_list("entries")).alias("entries"))
        .select("spelling.*", "entries")
    )
    # Evaluate each step once per spelling, rather than once per array element in the next step.
    for step in (
        {"entries": sort_array(concat(entries, _collect_in_tag_order(model, "prior")))},
        {"ends": array_compact(transform(entries, get_tag_end_offset))},
        {"scores": transform(end_offsets, sum_tag_weights)},
        {"best": array_max(scores)},
        {"odds": transform(scores, score_to_odds)},
    ):
        scored = with_columns_no_pushdown(scored, step)
    return scored.select(
        *ITEM_KEY,
        *extra_columns,
        _collect_in_tag_order(model, "item").alias("tags"),
        "odds",
    )


def _tag_probability(position: Column) -> Column:
    return try_divide(get("odds", position.cast("int") - 1), _array_sum(col("odds")))


def predict_tags(spellings: DataFrame, model: TagModel) -> DataFrame:
    """Predict each spelling's most likely tag (``item``) and its ``confidence``; both are null if the model is empty."""
    position = array_position("odds", array_max("odds"))
    predicted_tag = get("tags", position.cast("int") - 1).alias("item")
    return compute_tag_odds(spellings, model).select(
        *ITEM_KEY, predicted_tag, _tag_probability(position).alias("confidence")
    )


def score_tag_errors(dictionary: DataFrame, model: TagModel) -> DataFrame:
    """Estimate the probability (``doubt``) that each unreviewed dictionary row has the wrong tag."""
    error_prob = 1.0 - zeroifnull(_tag_probability(array_position("tags", col("item"))))
    return compute_tag_odds(unreviewed(dictionary), model, "item").select(
        *ITEM_KEY, "item", error_prob.alias("doubt")
    )
