"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tapledger.llm.batches import RaggedArray


class MergeTable:
    """BPE merge rules, built from rows of (left, right, merged) token ids in rank order."""

    def __init__(self, merges: np.ndarray, n_ids: int):
        self._fence = (
            n_ids  # Sentinel id that terminates each row of symbols and never merges.
        )
        self._ranks = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = merges[:, 2]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._fence + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Ranks are unsigned, so -1 (no merge rule) wraps to the maximum value."""
        return (
            self._ranks.get_indexer(self._pair_keys(left, right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Repeatedly merge the leftmost lowest-ranked pair in each word until no merge rule applies.

        Words of equal length are batched as a matrix, longest first. After one merge, a row joins the next batch.
        """
        max_length = int(words.sizes.max(initial=1))
        word_indices, finished = np.empty(0, np.intp), []
        symbols = np.empty((0, max_length + 1), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(words.sizes == length)
            new_rows = np.full((len(new_indices), length + 1), self._fence, np.int32)
            new_rows[:, :-1] = words.values.take(
                words.bounds[new_indices, None] + np.arange(length)
            )
            word_indices = np.concatenate([word_indices, new_indices])
            symbols = np.concatenate([symbols, new_rows])
            ranks = np.concatenate(
                [ranks, self._rank(new_rows, np.roll(new_rows, -1, axis=1))]
            )

            best_columns = ranks.argmin(axis=1)
            best_offsets = np.arange(len(word_indices)) * (length + 1) + best_columns
            min_ranks = ranks.take(best_offsets)
            is_done = min_ranks >= len(self._merged)
            finished.append(
                (word_indices[is_done], RaggedArray.of_rows(symbols[is_done, :-1]))
            )

            keep_mask = np.repeat(~is_done, length + 1)
            keep_mask[best_offsets + 1] = False
            keep_offsets = np.flatnonzero(keep_mask)
            word_indices = word_indices[~is_done]
            symbols = symbols.take(keep_offsets)
            ranks = ranks.take(keep_offsets)
            pos = np.arange(len(word_indices)) * length + best_columns[~is_done]
            symbols[pos] = merged = self._merged.take(min_ranks[~is_done])
            ranks[pos - 1], ranks[pos] = self._rank(
                symbols[pos - 1], merged
            ), self._rank(merged, symbols[pos + 1])
            symbols = symbols.reshape(-1, length)
            ranks = ranks.reshape(-1, length)
        return RaggedArray.gathered(finished)
