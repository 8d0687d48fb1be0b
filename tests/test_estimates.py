"""Tests for estimates with no SQL equivalent: predicted tags against held-out reviews, others against brute force."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, when

from tapledger.operators import estimates, spellings, tag_model
from tapledger.queries import tagging, verification
from tapledger.queries.sql_text import LIBRARY_SQL_DIR, SqlFiles
from tests.rows import TWO_BEERS, spelling, tagged
from tests.support import create_df, run_sql, session_settings, collect_sorted_tuples


def test_predicted_tags_match_held_out_reviews(spark, data_root):
    rows = tagging.tag_prediction(spark, str(data_root / "sf0.1")).collect()
    assert all(0 <= row.confidence <= 1 for row in rows)
    ranked_results = sorted(
        (row.confidence, row.item == row.true_item) for row in rows if row.true_item
    )
    correct_flags = [is_correct for _, is_correct in ranked_results]
    assert mean(correct_flags) >= 0.9
    assert mean(correct_flags[len(correct_flags) // 2 :]) > mean(correct_flags)


def test_triage_ranks_incorrect_tags_above_correct_tags(spark, data_root):
    rows = tagging.tag_review_triage(spark, str(data_root / "sf0.1")).collect()
    assert all(0 <= row.doubt <= 1 for row in rows)
    incorrect_scores, correct_scores = (
        [row.doubt for row in rows if row.is_wrong is label] for label in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in incorrect_scores for b in correct_scores)
        >= 0.9
    )


def test_predictions_cover_all_spellings_and_are_independent_of_partitioning(spark):
    training_rows = [
        spelling("PALELAGER"),
        spelling("LAGER500"),
        spelling("DARKSTOUT", "stout"),
    ]
    training_rows += [spelling("STOUT", "cider", "안봄")]
    unseen_rows = [
        spelling("LAGERX"),
        spelling("STOUT1", item_up=-5.0),
        spelling("", item_up=0.0),
        spelling("😀" * 3000),
    ]

    def train_and_predict(dictionary_rows):
        model = tag_model.train(create_df(spark, "item_dictionary", dictionary_rows))
        predictions_df = tag_model.predict_tags(
            create_df(spark, "item_dictionary", unseen_rows), model
        )
        return collect_sorted_tuples(predictions_df, "clean_nm", "item", "confidence")

    predictions = train_and_predict(training_rows)
    assert [item for _, item, _ in predictions] == ["lager", "lager", "stout", "lager"]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert train_and_predict(training_rows[::-1]) == predictions
    assert [row[1:] for row in train_and_predict([])] == [(None, None)] * len(
        unseen_rows
    )


def test_feature_join_row_count_is_independent_of_tag_count(spark):
    def join_features(num_tags):
        training_df = create_df(
            spark,
            "item_dictionary",
            [spelling(f"LAGER{index}", f"tag {index}") for index in range(num_tags)],
        )
        return tag_model.match_features(
            create_df(spark, "item_dictionary", [spelling("LAGER")]),
            tag_model.train(training_df),
        )

    assert join_features(2).count() == join_features(200).count() < 25


def similarity(a, b):
    bigrams_a, bigrams_b = (set(zip(name, name[1:])) for name in (a, b))
    return (
        len(bigrams_a & bigrams_b) / len(bigrams_a | bigrams_b)
        if bigrams_a | bigrams_b
        else 0
    )


def test_similar_spellings_approximate_brute_force_search(spark):
    rng = Random(1)
    stems = ["".join(rng.choices("가나다라마바사AB😀", k=12)) for _ in range(12)]

    def generate_keys(count):
        variants = (
            rng.choice(stems)[rng.randrange(4) :] + str(rng.randrange(99))
            for _ in range(count)
        )
        return {
            (name, rng.choice([360.0, 500.0]))
            for name in (*variants, "", "가", "aaaa", "aa")
        }

    known_keys = generate_keys(300)
    perturbed_keys = {
        (name[:-4] + "".join(rng.choices("다라xyz", k=4)), size)
        for name, size in sorted(generate_keys(120))
    }
    new_keys = (generate_keys(120) | perturbed_keys) - known_keys
    best_scores = {
        key: max(
            similarity(key[0], name) for name, size in known_keys if size == key[1]
        )
        for key in new_keys
    }
    dictionary_rows = [
        spelling(name, item_sz=size) for name, size in sorted(known_keys)
    ]
    keys_df = create_df(spark, "clean_nm string, item_sz double", sorted(new_keys))
    matches = spellings.similar_spellings(
        keys_df, create_df(spark, "item_dictionary", dictionary_rows)
    ).collect()

    assert sorted((row.clean_nm, row.item_sz) for row in matches) == sorted(
        key for key in new_keys if best_scores[key] >= 0.5
    )
    assert all(
        0.5 <= row.similarity == similarity(row.clean_nm, row.match_nm)
        for row in matches
    )
    assert all((row.match_nm, row.item_sz) in known_keys for row in matches)
    assert (
        mean(
            row.similarity == best_scores[row.clean_nm, row.item_sz] for row in matches
        )
        >= 0.95
    )
    borderline_matches = [
        row for row in matches if best_scores[row.clean_nm, row.item_sz] < 0.6
    ]
    assert len(borderline_matches) > 20 and all(
        row.similarity == best_scores[row.clean_nm, row.item_sz]
        for row in borderline_matches
    )


def test_reach_estimates_approximate_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.01"
    exact_rows = run_sql(
        SqlFiles(LIBRARY_SQL_DIR).statement("exact_buyer_reach"), data_dir
    ).to_pylist()
    estimated_counts = {
        row[:3]: row.buyer_cnt
        for row in verification.buyer_reach_estimate(spark, str(data_dir)).collect()
    }
    assert len(estimated_counts) == len(exact_rows)
    for *key, count in (row.values() for row in exact_rows):
        assert estimated_counts[tuple(key)] == pytest.approx(count, rel=0.05, abs=2)


def test_sketches_merge_across_months_at_high_cardinality(spark):
    buyer_id = col("id").cast("string")
    companies_df = spark.range(60_000).select(
        buyer_id.alias("com_rgno"), when(col("id") > 9_999, "나래도").alias("addr1")
    )
    january_df, february_df = (
        spark.range(start, start + 40_000).select(
            lit(month).alias("wr_dt"), buyer_id.alias("byr_rgno")
        )
        for month, start in (("202201", 0), ("202202", 20_000))
    )
    lines_df = january_df.union(february_df).withColumn("item", lit("lager"))
    sketches_df = estimates.reach_sketches(
        lines_df, create_df(spark, "item_master", TWO_BEERS), companies_df
    )
    reach_df = estimates.estimate_distinct_buyers(
        sketches_df, col("wr_dt"), lit("both")
    ).filter("addr1 = '전국'")
    expected = {"202201": 30_000, "202202": 40_000, "both": 50_000}
    assert dict(
        collect_sorted_tuples(reach_df, "period", "buyer_cnt")
    ) == pytest.approx(expected, rel=0.03)


def test_price_band_rank_error_is_within_one_percent(spark):
    rng = Random(1)
    prices_by_item = defaultdict(list, single=[7.0])
    for _ in range(30_000):
        prices_by_item[rng.choice(["lager"] * 9 + ["stout"])].append(
            float(rng.choice([900, rng.randrange(5000)]))
        )
    rows = [
        tagged(item, item_up=price)
        for item, prices in prices_by_item.items()
        for price in prices
    ]
    excluded_rows = [
        tagged(None),
        tagged("single", quantity=-1),
        tagged("single", quantity=0),
    ]

    bands = estimates.unit_price_bands(
        create_df(spark, "tagged_lines", rows + excluded_rows).repartition(7)
    ).collect()
    assert {row.item: row.line_cnt for row in bands} == {
        item: len(prices) for item, prices in prices_by_item.items()
    }
    for row in bands:
        sorted_prices = sorted(prices_by_item[row.item])
        for quantile, price in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert price in sorted_prices
            assert bisect_left(sorted_prices, price) <= (quantile + 0.01) * len(
                sorted_prices
            )
            assert bisect_right(sorted_prices, price) >= (quantile - 0.01) * len(
                sorted_prices
            )
