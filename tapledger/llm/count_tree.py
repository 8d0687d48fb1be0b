"""Set similarity join of two pages using R-trees over count vectors (based on Zhang, Li, Wang et al., 2017).

Each set is mapped to a count vector by hashing its shingles into groups and counting them per group.
Within a group, two sets cannot share more shingles than the smaller of their counts, so the sum of
the element-wise minima is an upper bound on their overlap. The upper corners of two bounding boxes
give the same kind of bound for all vectors they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np

from tapledger.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
)
from tapledger.llm.shingles import Similarity

_LEAF_POINTS = 32
_FAN_OUT = 4
# The bound only prunes unrelated sets while groups stay small, so the group count scales with set size.
_SHINGLES_PER_GROUP = 16
_MIN_GROUPS, _MAX_GROUPS = 32, 8192


def count_vectors(sets: RaggedArray) -> np.ndarray:
    """Return one count vector for each set of 64-bit hashes."""
    n_groups = int(
        np.clip(sets.sizes.max() // _SHINGLES_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
    )
    flat_indices = sets.owners * n_groups + (sets.values >> 32) % n_groups
    return (
        np.bincount(flat_indices, minlength=len(sets) * n_groups)
        .astype(np.int32)
        .reshape(len(sets), n_groups)
    )


def _diff_from_majority(sets: RaggedArray) -> RaggedArray:
    """Return each set's symmetric difference with the values found in most sets, as zero-based codes."""
    _, codes, value_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_common = 2 * value_counts > len(sets)
    set_ids = sets.owners
    in_majority = is_common[codes]
    is_missing = np.ones((len(sets), np.count_nonzero(is_common)), bool)
    is_missing[set_ids[in_majority], (np.cumsum(is_common) - 1)[codes[in_majority]]] = (
        False
    )
    missing_set_ids, missing_indices = np.nonzero(is_missing)

    set_ids = np.concatenate([set_ids[~in_majority], missing_set_ids])
    codes = np.concatenate(
        [codes[~in_majority], np.flatnonzero(is_common)[missing_indices]]
    )
    return RaggedArray(
        codes[np.argsort(set_ids, kind="stable")],
        lengths_to_offsets(np.bincount(set_ids, minlength=len(sets))),
    )


def _count_shared_codes(sets: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Return intersection sizes for sets of small integers, building each left set's mask once for all its pairs."""
    order = np.argsort(pairs[:, 0], kind="stable")
    overlaps = np.zeros(len(pairs), np.int64)
    in_left_set = np.zeros(sets.values.max(initial=0) + 1, bool)
    for left_id, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(pairs[:, 0])))
    ):
        if start < stop and sets.sizes[left_id]:
            left_codes = sets.values[sets.bounds[left_id] : sets.bounds[left_id + 1]]
            right_ids = pairs[order[start:stop], 1]
            in_left_set[left_codes] = True
            hits = in_left_set[
                sets.values[
                    expand_ranges(sets.bounds[right_ids], sets.sizes[right_ids])
                ]
            ]
            overlaps[order[start:stop]] = segment_sums(
                hits, lengths_to_offsets(sets.sizes[right_ids])
            )
            in_left_set[left_codes] = False
    return overlaps


def intersection_sizes(sets: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Return the exact intersection size for each pair of set indices.

    Near-duplicates share almost all their values, so each set is first delta-encoded against the
    majority. This makes such sets very small and preserves the symmetric difference of any two sets.
    """
    deltas = _diff_from_majority(sets)
    diff_sizes = deltas.sizes[pairs].sum(axis=1) - 2 * _count_shared_codes(
        deltas, pairs
    )
    return (sets.sizes[pairs].sum(axis=1) - diff_sizes) // 2


@dataclass(frozen=True)
class RTreeNode:
    """An R-tree node with its point indices, their upper ``corner``, and their minimum and maximum set sizes."""

    members: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: tuple[RTreeNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray) -> RTreeNode:
        """Bulk-load a tree by splitting the points evenly along the widest axis, treating set size as an extra axis."""
        member_points = points[members]
        sizes, children = member_points.sum(axis=1), ()
        if len(members) > _LEAF_POINTS:
            axes = np.column_stack([sizes, member_points])
            sorted_members = members[
                np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], kind="stable")
            ]
            splits = np.array_split(
                sorted_members, min(_FAN_OUT, -(-len(members) // _LEAF_POINTS))
            )
            children = tuple(cls.around(points, split) for split in splits)
        return cls(
            members,
            member_points.max(axis=0),
            int(sizes.min()),
            int(sizes.max()),
            children,
        )

    def most_overlap(self, other: RTreeNode) -> int:
        return min(
            int(np.minimum(self.corner, other.corner).sum()),
            self.largest,
            other.largest,
        )


def _leaf_pairs(
    left: RTreeNode, right: RTreeNode, similarity: Similarity
) -> Iterator[tuple[RTreeNode, RTreeNode]]:
    if not similarity.holds(left.most_overlap(right), left.smallest, right.smallest):
        return
    if not left.children and not right.children:
        yield left, right
    elif left is right:
        for pair in combinations_with_replacement(left.children, 2):
            yield from _leaf_pairs(*pair, similarity)
    else:
        for pair in product(left.children or [left], right.children or [right]):
            yield from _leaf_pairs(*pair, similarity)


def candidate_pairs(
    points: np.ndarray,
    left_tree: RTreeNode,
    right_tree: RTreeNode,
    similarity: Similarity,
) -> np.ndarray:
    """Return the point pairs, one from each tree, whose overlap bound meets the similarity threshold.

    A self-join returns each pair once.
    """
    sizes = points.sum(axis=1)
    candidates = [np.empty((0, 2), np.intp)]
    for left, right in _leaf_pairs(left_tree, right_tree, similarity):
        overlap_bounds = np.minimum(
            points[left.members, None], points[None, right.members]
        ).sum(axis=2)
        is_candidate = similarity.holds(
            overlap_bounds, sizes[left.members, None], sizes[None, right.members]
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        candidates.append(np.column_stack([left.members[rows], right.members[columns]]))
    return np.concatenate(candidates)


def component_roots(n_points: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest point index in each point's connected component."""
    roots = np.arange(n_points)
    while len(edges := roots[edges][roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
