"""Vectorized 64-bit hashing of array slices."""

from functools import lru_cache

import numpy as np

# The golden-ratio increment and the multipliers of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MIN_TABLE_BITS = 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        np.full(1 << bits, base, np.uint64)
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    return np.cumprod(powers), np.cumprod(inverses)


class SliceHasher:
    """Compute the polynomial hash of any slice in constant time using prefix sums.

    Equal slices have equal hashes, regardless of their offset or source array.
    """

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _power_tables(
            max(len(symbols).bit_length(), _MIN_TABLE_BITS)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(symbols, np.uint64(1), out=terms)
        terms *= powers[: len(symbols)]
        np.cumsum(terms, out=terms)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])
