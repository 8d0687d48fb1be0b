"""A keyed permutation of arbitrary size that needs no lookup table, so tasks can compute their slices independently."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tapledger.llm.batches import splitmix64_mix

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers from 0 to ``size - 1``.

    A Feistel network permutes a domain with an even bit width, which holds fewer than four times
    ``size`` values. Out-of-range results are re-encrypted until they are in range (cycle-walking).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right ^ round_key) & mask)
        return (right << self._half_bits) | left

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys)

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys[::-1])

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"the permutation is of the numbers from 0 to {self.size - 1}"
            )
        values = permute(values)
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = permute(values[out_of_range])
        return values.astype(np.int64)
