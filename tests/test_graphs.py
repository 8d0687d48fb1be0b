"""Tests for graph operators, using a pure Python breadth-first search as the reference."""

from random import Random

from tapledger.operators import graphs, review
from tests.rows import base, entry, make_invoice, spelling
from tests.support import create_df, collect_sorted_tuples


def compute_distances(start_nodes, edges):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in (
            dst for src, dst in edges if src == node and dst not in distances
        ):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(f"chain {index}", f"chain {index + 1}") for index in range(200)]
    edges += [("hub", f"spoke {index}") for index in range(100)]
    edges += [
        (f"node {rng.randrange(100)}", f"node {rng.randrange(100)}") for _ in range(60)
    ]
    undirected_edges = {(a, b) for a, b in edges if a != b} | {
        (b, a) for a, b in edges if a != b
    }

    components_df = graphs.connected_components(
        create_df(spark, "node string, neighbour string", [*edges, ("alone", None)])
    )
    components = [
        set(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg({"node": "collect_list"})
        .collect()
    ]
    assert components_df.count() == len({node for node, _ in undirected_edges})
    assert all(
        nodes == compute_distances([min(nodes)], undirected_edges).keys()
        for nodes in components
    )


def test_spellings_cluster_by_shared_barcode_ignoring_null_and_empty(spark):
    barcodes = [
        ("a", "R1"),
        ("b", "R1"),
        ("b", "R2"),
        ("c", "R2"),
        ("c", None),
        ("d", None),
        ("e", ""),
        ("f", ""),
    ]
    lines_df = create_df(
        spark, "base_lines", [base(name, barcode=code) for name, code in barcodes] * 2
    )
    dictionary_rows = [
        spelling("a", "lager"),
        spelling("b", "cider", "안봄"),
        spelling("c", "stout"),
        spelling("d"),
    ]
    clusters_df = review.barcode_clusters(
        lines_df, create_df(spark, "item_dictionary", dictionary_rows)
    )
    expected_cluster = [(name, "a", 3, 2) for name in "abc"]
    expected_singletons = [("d", "d", 1, 1), ("e", "e", 1, 0), ("f", "f", 1, 0)]
    assert (
        collect_sorted_tuples(clusters_df, "clean_nm", "root_nm", "key_cnt", "tag_cnt")
        == expected_cluster + expected_singletons
    )


def test_supply_chain_tiers_are_shortest_path_distances_from_plants(spark):
    rng = Random(2)
    edges = {
        (f"C{rng.randrange(25):02d}", f"C{rng.randrange(40):02d}") for _ in range(70)
    }
    edges = {(seller, buyer) for seller, buyer in edges if seller != buyer} | {
        ("C00", "C01"),
        ("C01", "C00"),
    }
    net_zero_rows = [
        make_invoice(supplier="C00", buyer="returned all", amount=amount)
        for amount in (5.0, -5.0)
    ]
    excluded_rows = [
        *net_zero_rows,
        make_invoice(supplier="C00", buyer=None),
        make_invoice(supplier="idle", buyer="idle"),
    ]
    sales_rows = [
        make_invoice(supplier=seller, buyer=buyer) for seller, buyer in sorted(edges)
    ]
    tiers = compute_distances(["C00", "C01"], edges)
    sellers = {seller for seller, _ in edges}

    def find_predecessor(company):
        return min(
            (
                seller
                for seller, buyer in edges
                if buyer == company and tiers.get(seller) == tiers[company] - 1
            ),
            default=None,
        )

    plants_df = create_df(
        spark,
        "control_lists",
        [entry("plant", code) for code in ("C00", "C00", "C01", "idle")],
    )
    actual_df = graphs.supply_chain_tiers(
        create_df(spark, "invoice_lines", sales_rows + excluded_rows), plants_df
    )
    assert max(tiers.values()) > 2
    assert collect_sorted_tuples(actual_df, "rgno", "tier", "via", "is_end") == [
        (company, tier, find_predecessor(company), company not in sellers)
        for company, tier in sorted(tiers.items())
    ]
