"""Test the Jaccard similarity join and its helpers against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tapledger.llm import jaccard
from tapledger.llm.batches import RaggedArray, lengths_to_offsets
from tapledger.llm.count_tree import (
    RTreeNode,
    candidate_pairs,
    component_roots,
    count_vectors,
    intersection_sizes,
)
from tapledger.llm.shingles import Similarity, blocking_keys
from tapledger.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import session_settings, collect_sorted_tuples

NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, percent=90)


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (row[0], len(shingle_sets[index]), cluster_ids[index], degrees[index])
        for index, row in enumerate(rows)
    )


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = words(
            rng.randrange(3), rng.random()
        )
    return " ".join(edited)


def append_unique_words(tokens, count, doc_id):
    return " ".join([*tokens, *(f"{doc_id}-{index}" for index in range(count))])


def generate_similar_sets(count, seed):
    """Generate clusters of eight sets with varying similarity, each cluster derived from a random base set."""
    rng = np.random.default_rng(seed)
    base_sets = [
        rng.integers(-(2**63), 2**63, rng.integers(5, 400)) for _ in range(count // 8)
    ]
    variants = (
        base_set[rng.random(len(base_set)) > rng.random() / 6]
        for base_set in base_sets
        for _ in range(8)
    )
    return [
        np.unique(np.append(variant, rng.integers(0, 2**63))) for variant in variants
    ]


@pytest.mark.parametrize("percent", [30, 80, 90, 99])
def test_sets_at_similarity_threshold_share_blocking_key(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent)
    for union_size in (*range(2, 260), 5000):
        values = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        for num_left_only in {0, num_differences // 2} if num_differences else ():
            left = values[num_differences - num_left_only :]
            right = values[: union_size - num_left_only]
            assert set(blocking_keys(left, similarity)) & set(
                blocking_keys(right, similarity)
            )


def test_rtree_retains_all_similar_pairs_and_prunes_most_others():
    arrays = generate_similar_sets(400, 1)
    ragged_sets = RaggedArray(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )
    python_sets = list(map(set, arrays))
    points = count_vectors(ragged_sets)
    pairs = np.array(list(combinations(range(400), 2)))
    overlaps = np.array([len(python_sets[a] & python_sets[b]) for a, b in pairs])
    assert intersection_sizes(ragged_sets, pairs).tolist() == overlaps.tolist()

    similar_pairs = {
        frozenset(pair)
        for pair in pairs[
            NEAR_DUPLICATE_SIMILARITY.holds(overlaps, *ragged_sets.sizes[pairs].T)
        ].tolist()
    }
    full_tree, even_tree, odd_tree = (
        RTreeNode.around(points, np.arange(start, 400, step))
        for start, step in ((0, 1), (0, 2), (1, 2))
    )
    candidates = [
        frozenset(pair)
        for pair in candidate_pairs(
            points, full_tree, full_tree, NEAR_DUPLICATE_SIMILARITY
        ).tolist()
    ]
    assert (
        similar_pairs <= set(candidates)
        and len(candidates) == len(set(candidates)) < len(pairs) / 40
    )
    cross_tree_candidates = {
        frozenset(pair)
        for pair in candidate_pairs(
            points, even_tree, odd_tree, NEAR_DUPLICATE_SIMILARITY
        ).tolist()
    }
    assert cross_tree_candidates == {pair for pair in candidates if sum(pair) % 2}


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(1).permutation(np.arange(1, 300))
    assert component_roots(301, np.column_stack([chain[:-1], chain[1:]])).tolist() == [
        0,
        *[1] * 299,
        300,
    ]


@pytest.mark.parametrize(
    ("similarity", "page_sets", "broadcast_bytes"),
    [(NEAR_DUPLICATE_SIMILARITY, 7, "-1"), (Similarity(), 1024, "9999999")],
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, page_sets, broadcast_bytes
):
    monkeypatch.setattr(
        jaccard, "_SAMPLED_PART", 0.2
    )  # Sample enough of this small dataset for some keys to count as frequent.
    rng = Random(1)
    sliding_tokens = words(300, "drift")
    passage = words(60, "passage")
    texts = [
        apply_random_edits(words(200, "crowd"), rng.choice([0, 1, 1, 1, 2, 4, 6]), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(words(size, size), rng.randrange(4), rng)
        for size in range(9, 140, 7)
        for _ in range(4)
    ]
    texts += [
        " ".join(sliding_tokens[start : start + 100]) for start in range(0, 200, 4)
    ]
    texts += [" ".join(passage + words(index % 9, index)) for index in range(40)]
    texts += [
        "a",
        "A",
        "a b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a a a",
        "a a a a",
        LONG_TEXT[300:],
    ]
    rows = EDGE_CASE_ROWS + list(zip(rng.sample(range(1000), len(texts)), texts))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        clusters_df = jaccard.find_similarity_groups(
            with_conflicting_columns(documents(spark, rows)), similarity, page_sets
        )
    assert Counter(collect_sorted_tuples(clusters_df)) == brute_force_clusters(
        rows, similarity
    )


@pytest.fixture
def tiles(monkeypatch):
    """Record the tile count of each join run during a test."""
    tile_counts, original_tiles = [], jaccard._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_counts.append(tiles_df.select("tile").distinct().count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    return tile_counts


def test_prunes_pairs_that_only_share_a_long_passage(spark, tiles):
    texts = [
        append_unique_words(words(120, "passage"), 40, doc_id) for doc_id in range(300)
    ]
    rows = list(enumerate([*texts, f"{texts[7]} again"]))
    clusters_df = jaccard.find_similarity_groups(documents(spark, rows), page_sets=10)
    assert Counter(collect_sorted_tuples(clusters_df)) == brute_force_clusters(
        rows, Similarity()
    )
    assert tiles[0] < 5


def test_keeps_one_row_per_cluster_and_uses_few_tiles_for_dense_cluster(spark, tiles):
    near_duplicates = [
        (doc_id, f"{generate_text(200, 'crowd')} {doc_id}") for doc_id in range(400)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, None),
                (None, near_duplicates[5][1]),
                *near_duplicates,
            ],
        )
    )
    deduplicated = jaccard.drop_near_duplicates(
        docs, NEAR_DUPLICATE_SIMILARITY, page_sets=10
    ).collect()
    expected = Counter([*EDGE_CASE_ROWS, (None, None), near_duplicates[0]]) - Counter(
        [(9005, generate_text(40, "twice"))]
    )
    assert Counter((row.doc_id, row.text) for row in deduplicated) == expected
    assert tiles[0] < 5
    assert_extra_columns_preserved(deduplicated[0])


def test_resolves_cluster_at_threshold_from_shared_shingles(spark, tiles):
    # Each document has 80 shared and 10 unique shingles, so pairwise similarity is 80/100. The last has 11 and misses the threshold.
    rows = [
        (doc_id, append_unique_words(words(84, "core"), 10 + doc_id // 200, doc_id))
        for doc_id in range(201)
    ]
    clusters_df = jaccard.find_similarity_groups(documents(spark, rows), page_sets=10)
    assert sorted(collect_sorted_tuples(clusters_df)) == [
        *((doc_id, 90, 0, 199) for doc_id in range(200)),
        (200, 91, 200, 0),
    ]
    assert tiles[0] <= 21


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []
