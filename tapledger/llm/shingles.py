"""Hashed word shingles and blocking keys for a Jaccard similarity join with no false negatives."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapledger.errors import BadArgument
from tapledger.llm.batches import EncodedPieces, splitmix64_mix, iter_text_chunks

# A higher ratio allows more of the sparsest groups to be skipped, but makes every group smaller.
_GROUPS_PER_DIFFERENCE = 1.125


@dataclass(frozen=True)
class Similarity:
    """Match threshold: a Jaccard similarity of at least ``percent`` between two sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise BadArgument("width must be at least 1, and percent from 1 to 100")

    def holds(self, overlap, left_size, right_size):
        """Check whether sets with this overlap and these sizes match. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent

    def most_differences(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between matching sets of at most these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes = splitmix64_mix(
            window_hashes + hashes[offset : offset + n_windows]
        )
    return window_hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    for chunk in iter_text_chunks(texts):
        words = EncodedPieces.of_lists(pc.ascii_split_whitespace(pc.ascii_lower(chunk)))
        distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[words.codes]
        shingles = _rolling_hashes(hashes, width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= width:
                sorted_shingles = np.sort(shingles[start : stop - width + 1])
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            else:
                yield _rolling_hashes(hashes[start:stop], max(stop - start, 1))


def _size_class_limits(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper limits of the size classes covering ``min_size`` through ``max_size``."""
    limit = 0
    while limit < max_size:
        limit = max(limit * 4 // 3, 12)
        if limit >= min_size:
            yield limit


def blocking_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return blocking keys such that any two matching, non-identical sets share at least one key.

    Shingles are hash-partitioned into more groups than the maximum number of differences between
    matching sets, so at least one group is identical in both and its checksum is a shared key. With
    groups sorted by descending size, one of the first ``max_differences + 1`` must be identical. Keeping
    only those skips the nearly empty groups on which unrelated sets would collide. The group count depends
    on the larger set's size class, so keys are generated for every class that could contain a larger match.
    """
    size = len(shingles)
    max_match_size = similarity.largest_partner(len(shingles))
    keys = [shingles[:0]]
    for limit in _size_class_limits(size, max_match_size):
        max_differences = similarity.most_differences(size, min(limit, max_match_size))
        if not max_differences:
            continue
        n_groups = math.ceil(
            _GROUPS_PER_DIFFERENCE * (similarity.most_differences(limit, limit) + 1)
        )
        group_ids = (shingles % np.uint64(n_groups)).astype(np.intp)
        checksums = splitmix64_mix(
            np.arange(n_groups, dtype=np.uint64) + np.uint64(limit << 32)
        )
        np.add.at(checksums, group_ids, shingles)
        groups_by_size_desc = np.argsort(
            -np.bincount(group_ids, minlength=n_groups), kind="stable"
        )
        keys.append(checksums[groups_by_size_desc[: max_differences + 1]])
    return np.concatenate(keys)
