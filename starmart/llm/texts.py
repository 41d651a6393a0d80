"""Convert batches of texts to flat NumPy arrays of bytes, characters or words."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.hashing import SliceHasher
from starmart.llm.runtime import sizes_to_offsets


class Symbols(NamedTuple):
    """The concatenated symbols of a batch of texts. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each symbol."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def byte_symbols(texts: pa.Array) -> Symbols:
    """Return a zero-copy view of the bytes of a string or binary column, which must not contain nulls."""
    column = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return Symbols(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> Symbols:
    """Return the Unicode code points of a string column, which must not contain nulls."""
    utf32_bytes = str(byte_symbols(texts).values.data, "utf-8").encode("utf-32-le")
    return Symbols(
        np.frombuffer(utf32_bytes, "<u4"),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def every_character() -> np.ndarray:
    """Return every Unicode code point as a one-character string, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


@cache
def _word_character_table() -> np.ndarray:
    return np.strings.isalnum(every_character())


class Tokens:
    """The maximal runs of symbols selected by ``token_mask`` within each text, in input order."""

    def __init__(self, symbols: Symbols, token_mask: np.ndarray):
        is_continuation = np.zeros(len(token_mask) + 1, bool)
        is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
        is_continuation[symbols.offsets] = False
        self.starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
        self.hasher = SliceHasher(symbols.values)
        self.hashes = Symbols(
            self.hasher(self.starts, self.ends),
            np.searchsorted(self.starts, symbols.offsets),
        )


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens."""
    characters = code_points(pc.utf8_lower(texts))
    return Tokens(characters, _word_character_table().take(characters.values))
