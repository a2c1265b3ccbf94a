"""A keyed permutation of 0 .. n - 1 that any task can evaluate at any index, without a lookup table or a sort."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from gapscope.llm.words import mix64

_N_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network with cycle-walking, over the smallest even bit width that holds ``size`` values.

    Out-of-range results are re-encrypted until they are below ``size``, which takes at most four attempts on average
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Suitable for shuffling, but not
    cryptographically secure.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._step_keys(), lambda high, low: (high, low))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, self._step_keys()[::-1], lambda high, low: (low, high)
        )

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            shake_128(str(self.key).encode()).digest(8 * _N_ROUNDS), "<u8"
        )

    def _walk(
        self, indices: np.ndarray, round_keys: np.ndarray, order_halves: Callable
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left, right = order_halves(
                values[pending] >> half_bits, values[pending] & mask
            )
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            high, low = order_halves(left, right)
            values[pending] = high << half_bits | low
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
