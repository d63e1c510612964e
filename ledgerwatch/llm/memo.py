"""Vectorized memoization for expensive functions of two integers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerwatch.llm.words import splitmix64_mix


class PairCache:
    """Applies a function to arrays of integer pairs, calling it only on cache misses.

    The cache is fixed-size and direct-mapped: a new pair evicts the existing entry in its slot.
    Arguments must be in the range [0, 2**31), and results are 32-bit integers.
    """

    def __init__(self, func: Callable[[int, int], int], slot_bits: int = 20):
        self._function = func
        self._pairs = np.full(1 << slot_bits, -1, np.int64)
        self._results = np.zeros(1 << slot_bits, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        results = self._results[slots]
        misses = np.flatnonzero(self._pairs[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            args = (operand.tolist() for operand in np.divmod(new_keys, 1 << 32))
            computed = np.fromiter(map(self._function, *args), np.int32, len(new_keys))
            results[misses] = computed[inverse]
            slots, first_indices = np.unique(self._slots(new_keys), return_index=True)
            self._pairs[slots], self._results[slots] = (
                new_keys[first_indices],
                computed[first_indices],
            )
        return results

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64_mix(keys.view(np.uint64)).view(np.int64) & (
            len(self._pairs) - 1
        )
