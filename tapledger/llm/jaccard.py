"""Group near-duplicate documents with an exact Jaccard self-join.

Two documents are *linked* if they meet the similarity threshold.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share a blocking key form a block, or *cell*, identified by its smallest node hash. No link is missed.
   Nodes in oversized cells are re-blocked on their rarest shingles, so a common passage does not pair them.
3. Each cell is sorted by set size and split into *pages*. A *tile* is a pair of pages that passes the size filter.
4. A task joins a tile's pages using R-trees over their count vectors and verifies the candidate pairs.
   It emits one row per linked node, never one per pair.
5. Connected components turn those rows into groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tapledger.errors import BadArgument
from tapledger.llm.batches import RaggedArray, lengths_to_offsets
from tapledger.llm.columns import (
    join_as_struct,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tapledger.llm.count_tree import (
    RTreeNode,
    candidate_pairs,
    component_roots,
    count_vectors,
    intersection_sizes,
)
from tapledger.llm.shingles import Similarity, blocking_keys, shingle_sets
from tapledger.llm.workers import ship_library
from tapledger.llm.working_space import shuffles_released
from tapledger.operators.graphs import connected_components
from tapledger.operators.ranking import first_per_key, with_distributed_row_number
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    materialize_with_cleanup,
    get_shuffle_partitions,
    union_by_name,
)

PAGE_SETS = 512
_PAGE_SHINGLES = 1 << 20
_CORE_SAMPLE_SIZE = 15
_SAMPLED_PART = 1 / 64
_COMMON_KEYS_PER_TASK = 16
_LINKS_SCHEMA = "node binary, neighbour binary, links long"


def _to_arrow_hash_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(hashes) for hashes in arrays]).astype(np.int32), values
    )


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's ``node`` (shingle set digest, null for an empty set), ``n_shingles`` and blocking ``keys``."""

    @arrow_udf("struct<node: binary, n_shingles: long, keys: array<long>>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            nodes, sizes, keys = [], [], []
            for shingles in shingle_sets(texts, similarity.width):
                nodes.append(
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                )
                sizes.append(len(shingles))
                keys.append(blocking_keys(shingles, similarity))
            fields = [
                pa.array(nodes, pa.binary()),
                pa.array(sizes, pa.int64()),
                _to_arrow_hash_lists(keys),
            ]
            yield pa.StructArray.from_arrays(fields, ["node", "n_shingles", "keys"])

    sketches = docs.select(
        row_key().alias("row_key"),
        "doc_id",
        compute_sketch(text_or_empty()).alias("sketch"),
    )
    return sketches.select("row_key", "doc_id", "sketch.*")


def _explode_blocking_keys(sketches: DataFrame) -> DataFrame:
    return sketches.select(xxhash64("node").alias("tag"), "keys").select(
        "tag", explode("keys").alias("key")
    )


def _find_hot_keys(sketches: DataFrame) -> DataFrame:
    """Return a bounded number of hot keys from a sample, each with its smallest sampled node hash as its ``cell``.

    All rows with a hot key are assigned to that cell, so sampling affects load balancing but never the result.
    """
    sampled_keys = _explode_blocking_keys(sketches.sample(_SAMPLED_PART, seed=0))
    key_counts = (
        sampled_keys.groupBy("key")
        .agg(count("*").alias("rows"), F.min("tag").alias("cell"))
        .filter(col("rows") > 1)
    )
    max_hot_keys = _COMMON_KEYS_PER_TASK * get_shuffle_partitions(sketches.sparkSession)
    return materialize(
        key_counts.orderBy(desc("rows"), "key").limit(max_hot_keys)
    ).drop("rows")


def _assign_cells(sketches: DataFrame) -> DataFrame:
    """Return the sorted ``cells`` of each node that shares a blocking key, keyed by the node's hash (``tag``).

    Near-duplicates share most of their keys. Merging all keys with the same smallest tag puts them
    in a few cells instead of one per key. The keys are shuffled once. A hot key's cell is known in
    advance, so its rows are salted across all tasks to avoid skew.
    """
    min_tag, max_tag = (
        agg_fn("tag").over(Window.partitionBy("place")) for agg_fn in (F.min, F.max)
    )
    salted_key = when(col("cell").isNull(), col("key")).otherwise(
        xxhash64("key", spark_partition_id())
    )
    return (
        _explode_blocking_keys(sketches)
        .join(broadcast(_find_hot_keys(sketches)), "key", "left")
        .select("tag", "cell", salted_key.alias("place"))
        .select("tag", coalesce("cell", when(min_tag < max_tag, min_tag)).alias("cell"))
        .dropna(subset="cell")
        .groupBy("tag")
        .agg(sort_array(collect_set("cell")).alias("cells"))
    )


def _shingle_candidates(
    docs: DataFrame, nodes: DataFrame, cells: DataFrame, width: int
) -> DataFrame:
    """Return the nodes that belong to any cell, with their ``shingles``. Only these texts are shingled again."""

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_arrow_hash_lists(list(shingle_sets(texts, width)))

    candidate_nodes = nodes.join(cells, xxhash64("node") == col("tag")).select(
        "row_key", "node", "copies", "cells"
    )
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text")).join(
        prepare_lookup(candidate_nodes), "row_key"
    )
    deduplicated = first_per_key(texts, ["node"], ["row_key"])
    candidates = deduplicated.select(
        "node", "copies", "cells", compute_shingles("text").alias("shingles")
    )
    return candidates.withColumn("size", size("shingles").cast("long"))


def _prefix_filter_keys(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Select each node's rarest shingles as its ``keys``, taking enough that the rest cannot meet the threshold.

    The rarest shingle shared by two linked nodes is therefore a key of both. Shingles unique to one
    node are dropped, as are nodes with too few shared shingles.
    """
    node_shingles = candidates.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ranked = (
        node_shingles.join(prepare_lookup(shared_shingles), "shingle")
        .groupBy("node", "size")
        .agg(rarest_first.alias("keys"))
    )
    overlap_slack = size("keys") - expr(f"(size * {similarity.percent} + 99) DIV 100")
    return ranked.filter(overlap_slack >= 0).withColumn(
        "keys", F.slice("keys", 1, (overlap_slack + 1).cast("int"))
    )


def _split_oversized_cells(
    candidates: DataFrame, similarity: Similarity, page_sets: int
) -> DataFrame:
    """Return one row per node and ``cell``, re-blocking cells larger than a page on rare shingles."""

    def explode_cells(nodes: DataFrame) -> DataFrame:
        return nodes.select("node", "size", explode("cells").alias("cell"))

    memberships = explode_cells(candidates)
    oversized_cells = prepare_lookup(
        memberships.groupBy("cell")
        .count()
        .filter(col("count") > page_sets)
        .select("cell")
    )
    nodes_to_rekey = prepare_lookup(
        memberships.join(oversized_cells, "cell", "semi").select("node").distinct()
    )
    rekeyed = materialize(
        _prefix_filter_keys(candidates.join(nodes_to_rekey, "node", "semi"), similarity)
    )
    reassigned = explode_cells(
        rekeyed.join(_assign_cells(rekeyed), xxhash64("node") == col("tag"))
    )
    return union_by_name(memberships.join(oversized_cells, "cell", "anti"), reassigned)


def _rank_cells_by_size(memberships: DataFrame) -> DataFrame:
    """Rank each node's ``cells`` largest first, so a near-duplicate cluster shares one primary cell (``home``)."""
    cell_sizes = memberships.groupBy("cell").count().filter(col("count") > 1)
    ranked_cell = struct((-col("count")).alias("rank"), col("cell").alias("tag"))
    by_node = memberships.join(prepare_lookup(cell_sizes), "cell").groupBy(
        "node", "size"
    )
    return by_node.agg(sort_array(collect_set(ranked_cell)).alias("cells")).withColumn(
        "home", col("cells")[0]
    )


def _find_cliques(
    candidates: DataFrame, node_cells: DataFrame, similarity: Similarity, page_sets: int
) -> DataFrame:
    """Find the nodes that provably form a clique in each primary cell (``home``) larger than a page.

    Given a core set, the intersection of two sets is at least the core minus what each is missing,
    and their union is at most the core plus what each adds. If neither uses more than half the slack
    the threshold allows, they are linked. Comparing each set with the core therefore resolves a
    near-duplicate cluster in linear time. Any core gives correct results; the shingles found in the
    majority of a small sample work well.
    """
    oversized_cells = (
        node_cells.groupBy("home")
        .count()
        .filter(col("count") > page_sets)
        .select("home")
    )
    cell_members = candidates.join(
        prepare_lookup(
            node_cells.join(prepare_lookup(oversized_cells), "home").select(
                "node", "home"
            )
        ),
        "node",
    )
    cell_window = Window.partitionBy("home")
    cores = (
        cell_members.withColumn("voter", row_number().over(cell_window.orderBy("node")))
        .filter(col("voter") <= _CORE_SAMPLE_SIZE)
        .withColumn("voters", count("*").over(cell_window))
        .select("home", "voters", explode("shingles").alias("shingle"))
        .groupBy("home", "voters", "shingle")
        .count()
        .filter(2 * col("count") > col("voters"))
        .groupBy("home")
        .agg(collect_list("shingle").alias("core"))
    )
    overlap = size(array_intersect("shingles", "core"))
    core_size = size("core").cast("long")
    slack_used = 100 * (core_size - overlap) + similarity.percent * (
        col("size") - overlap
    )
    is_near_core = 2 * slack_used <= (100 - similarity.percent) * core_size
    return (
        cell_members.join(prepare_lookup(cores), "home")
        .filter(is_near_core)
        .select("node", "home", "copies")
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("home").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("all_copies")
    )
    link_count = (col("all_copies") - col("copies")).alias("links")
    return cliques.join(prepare_lookup(totals), "home").select(
        "node", "neighbour", link_count
    )


def _assign_pages(
    node_cells: DataFrame, cliques: DataFrame, page_sets: int
) -> DataFrame:
    """Assign each node a ``page`` in each of its cells, and list the ``settled`` cells whose pairs can be skipped there.

    A pair is compared only in the first cell containing both nodes, and not at all if both are in that
    cell's clique. Nodes are sorted by their first settled cell (``clan``) so whole pages can be pruned.
    """
    clique_flags = cliques.select("node", lit(True).alias("in_clique"))
    cell, primary_cell = col("cell"), col("home")
    resolved_cells = F.filter(
        "cells",
        lambda other_cell: (other_cell < cell)
        | (col("in_clique") & (other_cell == primary_cell)),
    )
    memberships = (
        node_cells.join(clique_flags, "node", "left")
        .withColumn("cell", explode("cells"))
        .select(
            "node",
            "size",
            "cell",
            ceil(log2("size")).alias("scale"),
            resolved_cells.alias("settled"),
        )
        .withColumns(
            {
                "cell": cell["tag"],
                "settled": col("settled.tag"),
                "clan": get("settled.tag", 0),
            }
        )
    )
    page_capacity = least(lit(page_sets), ceil(_PAGE_SHINGLES / F.pow(lit(2), "scale")))
    page = struct(
        "cell", "scale", floor((col("seat") - 1) / page_capacity).alias("number")
    )
    return with_distributed_row_number(
        memberships, ["cell", "scale"], ["clan", "size", "node"], "seat"
    ).withColumn("page", page)


def _tiles(seats: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the page pairs to join from the page assignments (``seats``), with one row per ``tile`` and ``page``."""
    has_single_group = (count("clan") == count("*")) & (F.min("clan") == F.max("clan"))
    size_bounds = [F.min("size").alias("smallest"), F.max("size").alias("largest")]
    # Pages with mixed or null "clan" values get the group key "". Only they are paired within their own group.
    group_key = when(has_single_group, F.min("clan").cast("string")).otherwise("")
    pages = materialize(
        seats.groupBy("cell", "page").agg(group_key.alias("clan"), *size_bounds)
    )
    other_pages = pages.withColumnsRenamed(
        {name: f"other_{name}" for name in pages.columns if name != "cell"}
    )

    groups = pages.select("cell", "clan").distinct()
    other_groups = other_pages.select("cell", "other_clan").distinct()
    group_key = col("clan")
    other_group_key = col("other_clan")
    group_pairs = groups.join(other_groups, "cell").filter(
        (group_key < other_group_key) | (group_key == "")
    )
    max_overlap = least("largest", "other_largest")
    return (
        pages.join(group_pairs, ["cell", "clan"])
        .join(other_pages, ["cell", "other_clan"])
        .filter((group_key != other_group_key) | (col("page") <= col("other_page")))
        .filter(similarity.holds(max_overlap, col("smallest"), col("other_smallest")))
        .select(array_distinct(array("page", "other_page")).alias("tile"))
        .select("tile", posexplode("tile").alias("side", "page"))
    )


def join_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each linked node in a tile with its component root (``neighbour``) and link count (``links``)."""
    tile = tile.sort_by("node")
    sets, resolved_cells = (
        RaggedArray.of_arrow(tile[name].combine_chunks())
        for name in ("shingles", "settled")
    )
    points = count_vectors(sets)
    sides = tile["side"].to_numpy()
    trees = [
        RTreeNode.around(points, np.flatnonzero(sides == side))
        for side in np.unique(sides)
    ]
    pairs = candidate_pairs(points, trees[0], trees[-1], similarity)
    if len(pairs) and len(resolved_cells.values):
        pairs = pairs[intersection_sizes(resolved_cells, pairs) == 0]
    if len(pairs):
        pairs = pairs[
            similarity.holds(intersection_sizes(sets, pairs), *sets.sizes[pairs].T)
        ]

    link_counts = np.zeros(tile.num_rows, np.int64)
    np.add.at(
        link_counts, pairs.ravel(), tile["copies"].to_numpy()[pairs[:, ::-1].ravel()]
    )
    root_nodes = tile["node"].take(component_roots(tile.num_rows, pairs))
    return pa.table(
        {"node": tile["node"], "neighbour": root_nodes, "links": link_counts}
    ).filter(link_counts > 0)


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by ``tile``, assigning each cell's tiles round-robin so that full tiles do not cause skew."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    min_page = array_min("tile")
    max_page = array_max("tile")
    tile_index = (
        shiftright(max_page["number"] * (max_page["number"] + 1), 1)
        + min_page["number"]
    )
    partition_key = (
        F.hash(min_page["cell"], min_page["scale"], max_page["scale"]) + tile_index
    )
    return rows.withColumn(
        "task", pmod(partition_key, lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")


def _find_links(
    candidates: DataFrame, similarity: Similarity, page_sets: int
) -> DataFrame:
    node_cells = materialize(
        _rank_cells_by_size(
            materialize(_split_oversized_cells(candidates, similarity, page_sets))
        )
    )
    cliques = materialize(_find_cliques(candidates, node_cells, similarity, page_sets))
    node_pages = materialize(_assign_pages(node_cells, cliques, page_sets))
    node_tiles = node_pages.join(_tiles(node_pages, similarity), "page").select(
        "node", "tile", "side", "settled"
    )
    tile_rows = _repartition_by_tile(
        node_tiles.join(candidates.select("node", "copies", "shingles"), "node")
    )
    tile_links = tile_rows.groupBy("task", "tile").applyInArrow(
        lambda tile: join_tile(tile, similarity), _LINKS_SCHEMA
    )
    return union_by_name(tile_links, _build_clique_links(cliques))


def _assign_components(
    docs: DataFrame, similarity: Similarity, page_sets: int
) -> DataFrame:
    """Return one narrow row per input row, with ``n_links`` and its group representative's id and key (``first``)."""
    if page_sets < 1:
        raise BadArgument("page_sets must be at least 1")
    ship_library(docs.sparkSession)
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    sketches = materialize(_compute_sketches(docs, similarity))
    by_node = sketches.dropna(subset="node").groupBy("node")
    nodes = materialize(
        by_node.agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    representatives = nodes.select("node", "copies", "first.row_key")
    candidates = materialize(
        _shingle_candidates(
            docs, representatives, _assign_cells(sketches), similarity.width
        )
    )
    links = materialize(_find_links(candidates, similarity, page_sets))

    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(connected_components(links), "node", "left")
        .select(
            "node", "n_links", "first", coalesce("component", "node").alias("component")
        )
    )
    group_representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups = (
        linked_nodes.drop("first")
        .join(prepare_lookup(group_representatives), "component")
        .drop("component")
    )
    return sketches.join(prepare_lookup(groups), "node", "left").select(
        "row_key",
        "doc_id",
        "n_shingles",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", sort_key).alias("first"),
    )


def find_similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), page_sets: int = PAGE_SETS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the component) and ``n_links`` for each row.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. The join is exact, barring
    64-bit shingle hash collisions within a pair of texts. ``page_sets`` limits the work and memory
    of each step in a task and does not affect the result.

    A null or empty text has no shingles or links and forms its own component. Long texts are not
    truncated. Duplicate rows count as copies of each other. Null ids sort last, so a component's id
    is null only if all its rows have null ids. Empty input returns no rows. Columns other than
    ``doc_id`` and ``text`` are ignored, regardless of their names.
    """

    def build_groups() -> DataFrame:
        components = _assign_components(docs, similarity, page_sets)
        return components.select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
        )

    with shuffles_released(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), page_sets: int = PAGE_SETS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each :func:`find_similarity_groups` group.

    Ties are broken by row content, and exactly one row is kept even among identical rows. Rows without
    words belong to no group and are all kept.
    """

    def find_duplicate_keys() -> DataFrame:
        linked_rows = _assign_components(docs, similarity, page_sets).filter(
            col("n_links") > 0
        )
        is_representative = col("row_key") == col("first.row_key")
        key_counts = linked_rows.groupBy(
            "row_key", is_representative.alias("stays")
        ).count()
        return key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")

    # Find the row keys to drop entirely, and the repeated keys that must be deduplicated to one row.
    with shuffles_released(docs.sparkSession):
        duplicate_keys = materialize_with_cleanup(
            docs.sparkSession, find_duplicate_keys
        )
    lookup_col = unique_column_name(docs, "exception")
    row_number_col = unique_column_name(docs, "place")
    unique_rows = join_as_struct(docs, row_key(), duplicate_keys, lookup_col, "anti")
    tied_rows = join_as_struct(
        docs, row_key(), duplicate_keys.filter("stays"), lookup_col, "semi"
    )
    dedup_window = Window.partitionBy(row_key()).orderBy(xxhash64(to_json(struct("*"))))
    return unique_rows.union(
        tied_rows.withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
