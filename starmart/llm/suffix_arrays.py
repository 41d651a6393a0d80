"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one task's part of a corpus."""

import numpy as np

_WORD_BYTES = 8


def sort_suffixes(
    content: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order, as indices into ``starts``, and the LCP of each sorted suffix with its
    predecessor, capped at ``depth``. This is prefix doubling (Manber and Myers, 1993), except that each
    key packs as many ranks as fit into 64 bits, so a depth of 400 bytes takes about four sorts.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.pad(content, (0, depth + _WORD_BYTES))
    length = min(_WORD_BYTES, depth)
    keys = np.ndarray(len(content), ">u8", padded, strides=1) >> 8 * (
        _WORD_BYTES - length
    )
    ranks_by_length = {1: padded}
    while length < depth:
        ranks = ranks_by_length[length] = _dense_ranks(keys, len(padded))
        rank_bits = int(ranks.max()).bit_length()
        next_length = min(length * (64 // rank_bits), depth)
        keys = np.zeros(len(content), np.uint64)
        for offset in [*range(0, next_length - length, length), next_length - length]:
            keys <<= rank_bits
            keys |= ranks[offset : offset + len(content)]
        length = next_length

    order = np.argsort(keys[starts])
    suffix_array = starts[order]
    lcp = np.full(len(starts), depth)
    mismatches = np.flatnonzero(np.diff(keys[suffix_array]) != 0)
    lcp[0], lcp[mismatches + 1] = 0, _common_prefix_lengths(
        suffix_array[mismatches], suffix_array[mismatches + 1], ranks_by_length
    )
    return order, lcp


def _dense_ranks(keys: np.ndarray, size: int) -> np.ndarray:
    """Return the one-based dense rank of each key, in an array zero-padded to ``size``."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(size, np.uint32)
    ranks[order] = np.cumsum(
        np.append(True, sorted_keys[1:] != sorted_keys[:-1]), dtype=np.uint32
    )
    return ranks


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks_by_length: dict[int, np.ndarray]
) -> np.ndarray:
    """Compute the LCP of each pair of differing suffixes by skipping blocks of equal rank, longest first."""
    lcp = np.zeros(len(left), np.int64)
    for length, ranks in reversed(ranks_by_length.items()):
        matches = np.flatnonzero(ranks[left + lcp] == ranks[right + lcp])
        while len(matches):
            lcp[matches] += length
            matches = matches[
                ranks[left[matches] + lcp[matches]]
                == ranks[right[matches] + lcp[matches]]
            ]
    return lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, or 0 if below ``min_length``.

    Both inputs and the result are in suffix array order. The longest earlier match is with the nearest
    smaller position before or after the suffix in that order (Crochemore and Ilie, 2008).
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    left_lcp = _match_with_previous_smaller(positions, lcp)
    right_lcp = _match_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    return np.maximum(left_lcp, right_lcp)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find each previous smaller position by pointer jumping and return the minimum LCP along the path."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[previous[active]] > positions[active])
        ]
    ):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
    return min_lcp
