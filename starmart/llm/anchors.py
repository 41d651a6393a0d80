"""Partition a corpus's fixed-length windows so that equal windows are co-located, without a row per window.

A window's anchor is its minimizer: the quarter-length substring with the smallest hash (Roberts et
al., 2004). Equal windows have the same anchor, and so do long runs of consecutive windows. Each
run is stored as one segment row, which covers about ``3 / 8 * window`` windows.
"""

import numpy as np
import pyarrow as pa

from starmart.llm.hashing import SliceHasher
from starmart.llm.runtime import (
    SLICE_BYTES,
    lists_by_row,
    find_run_starts,
    make_struct_array,
)
from starmart.llm.texts import byte_symbols

SEGMENTS_TYPE = (
    "array<struct<anchor: bigint, start: int, windows: int, occurrences: int>>"
)
MAX_SEGMENT_WINDOWS = 1 << 12
_POSITION_MASK = np.uint64((1 << 32) - 1)


def segment_texts(texts: pa.Array, window: int) -> pa.ListArray:
    """Group the windows of each binary text into ordered segments, with each window in exactly one.

    A segment covers ``windows`` windows from byte offset ``start``, whose ``anchor`` occurs at ``occurrences``
    distinct positions. A window can have a duplicate only if its anchor occurs at least twice in the corpus.
    """
    content, offsets = byte_symbols(texts)
    chunk_starts = range(0, len(content) - window + 1, SLICE_BYTES)
    chunk_runs = [
        _find_anchor_runs(content, offsets, start, window) for start in chunk_starts
    ] or [[np.zeros(0, np.int64)] * 4]
    rows, starts, sizes, anchors = (
        np.concatenate(column) for column in zip(*chunk_runs)
    )

    # Merge adjacent runs: periodic text produces many short runs with the same anchor.
    first_runs = find_run_starts(rows, anchors)
    relative_starts = starts - np.repeat(
        starts[first_runs], np.diff(first_runs, append=len(rows))
    )
    first_runs = find_run_starts(rows, anchors, relative_starts // MAX_SEGMENT_WINDOWS)
    segments = make_struct_array(
        anchor=anchors[first_runs],
        start=(starts[first_runs] - offsets[rows[first_runs]]).astype(np.int32),
        windows=np.add.reduceat(sizes, first_runs).astype(np.int32),
        occurrences=np.diff(first_runs, append=len(rows)).astype(np.int32),
    )
    return lists_by_row(rows[first_runs], len(texts), segments)


def _find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, chunk_start: int, window: int
) -> list[np.ndarray]:
    """Return the row, start, size and anchor of each run of windows sharing an anchor position in one chunk."""
    chunk = content[chunk_start : chunk_start + SLICE_BYTES + window - 1]
    anchor_length = max(window // 4, 1)
    num_hashes = len(chunk) - anchor_length + 1
    hashes = SliceHasher(chunk)(
        slice(0, num_hashes), slice(anchor_length, anchor_length + num_hashes)
    )
    sort_keys = hashes & ~_POSITION_MASK | np.arange(num_hashes, dtype=np.uint64)
    positions = _sliding_minimum(sort_keys, window - anchor_length + 1) & _POSITION_MASK

    boundaries = np.concatenate([offsets, offsets - window + 1]) - chunk_start
    starts = np.union1d(
        find_run_starts(positions),
        boundaries[(boundaries > 0) & (boundaries < len(positions))],
    )
    rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
    in_bounds = chunk_start + starts + window <= offsets[rows + 1]
    runs = (
        rows,
        chunk_start + starts,
        np.diff(starts, append=len(positions)),
        hashes[positions[starts]].view(np.int64),
    )
    return [column[in_bounds] for column in runs]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
