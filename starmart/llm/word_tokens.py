"""Tokenization with a ``tokenizers`` file whose tokens never span or include whitespace."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from starmart.llm.runtime import (
    BATCH_BYTES,
    to_valid_text,
    sizes_to_offsets,
    make_text_udf,
)
from starmart.llm.texts import Symbols
from starmart.llm.token_ids import ID_TYPE, PieceCache

_SEPARATOR = "\x01"
_WORDS_PER_CALL = 500
# With this tokenizer, a cache miss costs about 100 times as much as a hit.
_CACHE_BYTES = 48 << 20
_PROBE_TEXT = "One  word, two\nwords\tand 3 more. "


class WordEncoder:
    """Holds a Python worker's lazily loaded tokenizer and its cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(_CACHE_BYTES)

    def ids(self, text: str) -> list[int]:
        """Encode one text directly with the underlying tokenizer, bypassing the cache."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        return self._cache.encode(pc.ascii_split_whitespace(texts), self._encode_words)

    def _encode_words(self, words: Sequence[str]) -> Symbols:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, token_counts = zip(
            *[
                self._encode_together(words[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        return Symbols(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(token_counts))
        )

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning their token ids and the token count of each word.

        Call overhead exceeds the cost of a word, so the words are concatenated with a rare separator after each.
        If the separator's id does not mark the boundaries unambiguously, fall back to one call per word.
        """
        separator_ids = self.ids(_SEPARATOR)
        ids = np.array(
            self.ids("".join(f"{word} {_SEPARATOR} " for word in words)), ID_TYPE
        )
        separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(separator_positions) == len(words):
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        ids_per_word = [self.ids(word) for word in words]
        return np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE), np.fromiter(
            map(len, ids_per_word), np.int64
        )


class WordTokenizer:
    """Tokenizes text columns with a tokenizer file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        probe_encoder = WordEncoder(tokenizer_json)
        if probe_encoder.ids(_PROBE_TEXT) != [
            token for word in _PROBE_TEXT.split() for token in probe_encoder.ids(word)
        ]:
            raise ValueError(f"The tokens of {path} depend on white space.")
        self._encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer_json))

    def batch_encoder(
        self, eos_id: int | None = None
    ) -> Callable[[pa.Array], pa.Array]:
        """Return an executor-side function that encodes each text in a batch as packed ids, appending ``eos_id`` if given."""
        encoder = self._encoder
        suffix = np.array([] if eos_id is None else [eos_id], ID_TYPE).tobytes()
        return lambda texts: pc.binary_join_element_wise(
            encoder.value.encode(texts), suffix, b""
        )

    def encode(self, text: Column | str, eos_id: int | None = None) -> Column:
        """Encode a text column as packed ids without truncation, appending ``eos_id`` if given. Null is treated as empty."""
        return make_text_udf(self.batch_encoder(eos_id), "binary", BATCH_BYTES)(
            to_valid_text(text)
        )
