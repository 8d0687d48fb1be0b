"""Fuzzy matching of new spellings against reviewed ones.

Similarity is the Jaccard index of two names' character bigram sets, and only spellings with the
same item size are compared. Candidate pairs are generated by joining on a *signature*:

1. MinHash LSH bands find an approximate match without comparing all pairs. The match is final if
   it is similar enough that a better one would almost certainly have been found too.
2. For the remaining names, any better match must share one of their rarest bigrams (prefix filtering).
   This search is exact, and the prefix gets shorter as the best similarity so far increases.

Most candidate pairs are pruned with a few bit operations (the bitmap filter of Sandes, Teodoro
and Melo, 2020). Frequent signatures are salted into blocks to spread their comparisons across tasks.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    reduce,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tapledger.codes import ITEM_KEY
from tapledger.functions.text import character_runs
from tapledger.operators.dictionary import reviewed
from tapledger.operators.ranking import first_per_key
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    repartition_by_keys,
    union_by_name,
)

MIN_SIMILARITY = 0.5

_NUM_BANDS = 24
_HASHES_PER_BAND = 5

# Skip the exact search when the probability that LSH missed a better match is at most this value.
_MAX_MISS_PROBABILITY = 0.03

# Smaller than the difference between any two distinct similarity scores.
_EPSILON = 1e-12

# Join on the size as a string: a floating-point join key would cause an extra shuffle.
_SIGNATURE_KEY = ["size_text", "signature"]
_BLOCK_SIZE = 1000
_MASK_WORDS = [f"word{index}" for index in range(4)]
_CODE_POINTS = 0x110000


def _encode_bigram(pair: Column) -> Column:
    return F.ascii(pair).cast("long") * _CODE_POINTS + F.ascii(pair.substr(2, 1))


def _build_mask_word(index: int) -> Column:
    """Build one word of a bitmask in which each bigram in ``pairs`` sets one bit."""
    word_bigrams = F.filter(
        "pairs", lambda bigram: pmod(xxhash64(bigram), len(_MASK_WORDS)) == index
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return reduce(
        word_bigrams,
        zero,
        lambda acc, bigram: acc.bitwiseOR(
            call_function("shiftleft", one, F.hash(bigram))
        ),
    )


def _build_bigram_profiles(spellings: DataFrame) -> DataFrame:
    """Add bigrams (``pairs``), their count (``length``), a bitmask and LSH ``bands``; drop names with no bigrams."""
    bigrams = transform(character_runs(col("clean_nm"), 2), _encode_bigram)
    profile_columns = {
        name: _build_mask_word(index) for index, name in enumerate(_MASK_WORDS)
    }
    profile_columns |= {
        "length": size("pairs"),
        "size_text": (col("item_sz") + 0.0).cast("string"),
        "bands": _lsh_bands(),
    }
    eligible = repartition_by_keys(
        spellings.filter(F.length("clean_nm") > 1), *ITEM_KEY
    )
    return materialize(
        eligible.withColumn("pairs", bigrams).withColumns(profile_columns)
    )


def _with_bigram_frequencies(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Add each query's bigrams with the ``count`` of reference names that contain them, rarest first."""
    frequencies = (
        references.select("item_sz", explode("pairs").alias("pair"))
        .groupBy("item_sz", "pair")
        .count()
    )
    sorted_bigrams = (
        queries.select(*ITEM_KEY, explode("pairs").alias("pair"))
        .join(prepare_lookup(frequencies), ["item_sz", "pair"], "left")
        .fillna({"count": 0})
        .groupBy(*ITEM_KEY)
        .agg(sort_array(collect_list(struct("count", "pair"))).alias("rarities"))
    )
    return queries.join(sorted_bigrams, ITEM_KEY)


def _prefix_filter_bigrams() -> Column:
    """Return the prefix of rarest bigrams that any name with a similarity of at least ``floor`` must overlap."""
    max_missing = col("length") - ceil(col("length") * col("floor"))
    return F.slice("rarities", 1, (max_missing + 1).cast("int"))


def _lsh_bands() -> Column:
    """Compute one signature per LSH band from the name's smallest seeded bigram hashes (bottom-k MinHash)."""

    def hash_band(seed: Column) -> Column:
        sorted_hashes = sort_array(
            transform("pairs", lambda bigram: xxhash64(bigram, seed))
        )
        return xxhash64(F.slice(sorted_hashes, 1, _HASHES_PER_BAND))

    return transform(sequence(lit(1), lit(_NUM_BANDS)), hash_band)


def _has_sufficient_recall() -> Column:
    """Check whether LSH would almost certainly have found a match scoring higher than ``similarity``."""
    overlap = col("similarity") * col("length")
    length = col("length")
    collision_prob = prod(
        try_divide(overlap - i, length - i) for i in range(_HASHES_PER_BAND)
    )
    return coalesce(
        (overlap >= _HASHES_PER_BAND)
        & (F.pow(1 - collision_prob, _NUM_BANDS) <= _MAX_MISS_PROBABILITY),
        lit(False),
    )


def _join_by_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join the probes to the index by signature, salting frequent signatures into blocks to reduce skew."""
    block_counts = index.groupBy(*_SIGNATURE_KEY).agg(
        ceil(count("*") / _BLOCK_SIZE).alias("blocks")
    )
    hot_keys = prepare_lookup(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    index = index.join(hot_keys, _SIGNATURE_KEY, "left").withColumn(
        "block", pmod(xxhash64("match_nm"), num_blocks)
    )
    probes = probes.join(hot_keys, _SIGNATURE_KEY, "left").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    join_keys = [*_SIGNATURE_KEY, "block"]
    return repartition_by_keys(probes, *join_keys).join(
        repartition_by_keys(index.drop("blocks"), *join_keys).hint("merge"), join_keys
    )


def _find_best_matches(
    queries: DataFrame, probes: Column, references: DataFrame, signatures: Column
) -> DataFrame:
    """Join query ``probes`` to reference ``signatures`` and return each query's best match at or above its ``floor``."""
    profile_columns = [
        col(name).alias(f"match_{name}") for name in ("pairs", "length", *_MASK_WORDS)
    ]
    index = references.select(
        "size_text",
        explode(signatures).alias("signature"),
        col("clean_nm").alias("match_nm"),
        "item",
        *profile_columns,
    )
    threshold = col("floor")
    total_length = col("length") + col("match_length")
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col(f"match_{word}"))) for word in _MASK_WORDS
    )
    overlap = size(array_intersect("pairs", "match_pairs"))
    matches = (
        _join_by_signature(queries.withColumn("signature", explode(probes)), index)
        .filter(
            (hamming_distance * (1 + threshold) <= total_length * (1 - threshold))
            & (overlap * (1 + threshold) >= total_length * threshold)
        )
        .select(
            *ITEM_KEY,
            "match_nm",
            "item",
            (overlap / (total_length - overlap)).alias("similarity"),
        )
    )
    return _select_most_similar(matches)


def _select_most_similar(matches: DataFrame) -> DataFrame:
    return first_per_key(matches, ITEM_KEY, [desc("similarity"), "match_nm"])


def similar_spellings(keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each key's most similar reviewed spelling (``match_nm``) and its tag, if it meets ``MIN_SIMILARITY``."""
    references = _build_bigram_profiles(reviewed(dictionary).select(*ITEM_KEY, "item"))
    queries = _build_bigram_profiles(keys.select(*ITEM_KEY)).withColumn(
        "floor", lit(MIN_SIMILARITY)
    )
    lsh_matches = materialize(
        _find_best_matches(queries, col("bands"), references, col("bands"))
    )
    unresolved = (
        queries.join(lsh_matches.select(*ITEM_KEY, "similarity"), ITEM_KEY, "left")
        .filter(~_has_sufficient_recall())
        .withColumn("floor", coalesce(col("similarity") + _EPSILON, "floor"))
    )
    prefix_matches = _find_best_matches(
        _with_bigram_frequencies(unresolved, references),
        _prefix_filter_bigrams()["pair"],
        references,
        col("pairs"),
    )
    return _select_most_similar(union_by_name(lsh_matches, prefix_matches))
