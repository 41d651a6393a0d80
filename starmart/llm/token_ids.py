"""Packed token id columns, and a cache that avoids re-tokenizing repeated pieces of text.

A document's ids are one binary value of little-endian unsigned 32-bit integers. Spark transfers it
as a block of bytes, and a training loop reads it with ``numpy.frombuffer``.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

from starmart.llm.hashing import SliceHasher
from starmart.llm.runtime import BATCH_BYTES, sizes_to_offsets, make_text_udf
from starmart.llm.texts import Symbols, byte_symbols

ID_TYPE = np.dtype("<u4")


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to an ``array<int>``. Null becomes an empty array."""

    def to_list_array(packed: pa.Array) -> pa.Array:
        values, offsets = unpack(packed)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )

    return make_text_udf(to_list_array, "array<int>", BATCH_BYTES)(ids)


def unpack(packed: pa.Array) -> Symbols:
    """Unpack token ids from a binary array, treating null as empty."""
    data, offsets = byte_symbols(packed.fill_null(b""))
    return Symbols(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)


def pack(ids: Symbols) -> pa.Array:
    """Pack token ids into a binary array. This is the inverse of ``unpack``."""
    return _make_binary_array(
        np.ascontiguousarray(ids.values, ID_TYPE), ids.offsets * ID_TYPE.itemsize
    )


def concatenate_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, offsets = byte_symbols(values)
    return _make_binary_array(data, offsets[group_offsets])


def _make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class PieceCache:
    """Encodes texts that are already split into pieces, calling the tokenizer only on cache misses.

    Pieces are looked up in a sorted hash index and then compared by value, so a collision only causes a miss.
    When the cached pieces and ids exceed ``capacity`` bytes, the least frequently used are evicted
    until the rest fit in half the capacity.
    """

    def __init__(self, capacity: int = 12 << 20):
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)
        self._hashes = np.zeros(0, np.uint64)
        self._places_by_hash = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.ListArray, encode_pieces: Callable[[list[str]], Symbols]
    ) -> pa.Array:
        """Return the packed token ids for each list of pieces."""
        dict_encoded = texts.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._find_or_add(dict_encoded.dictionary, encode_pieces)
        self._uses[cache_indices] += np.bincount(
            dict_encoded.indices, minlength=len(cache_indices)
        )

        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            self._forget_rare_pieces()
        return concatenate_groups(
            ids, sizes_to_offsets(pc.list_value_length(texts).to_numpy())
        )

    def _find_or_add(
        self, pieces: pa.Array, encode_pieces: Callable[[list[str]], Symbols]
    ) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any misses. ``pieces`` must be distinct."""
        data, offsets = byte_symbols(pieces.cast(pa.binary()))
        hashes = SliceHasher(data)(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])

        cache_indices = np.zeros(len(pieces), np.int32)
        is_miss = slots == len(self._hashes)
        candidates = order[~is_miss]
        cache_indices[candidates] = self._places_by_hash[slots[~is_miss]]
        is_miss[~is_miss] = np.asarray(
            pc.not_equal(
                self._pieces.take(cache_indices[candidates]), pieces.take(candidates)
            )
        )

        misses = order[is_miss]
        if len(misses):
            cache_indices[misses], new_pieces = len(self._pieces) + np.arange(
                len(misses)
            ), pieces.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, pack(encode_pieces(new_pieces.to_pylist()))]
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._uses = np.pad(self._uses, (0, len(misses)))
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
            self._places_by_hash = np.insert(
                self._places_by_hash, slots[is_miss], cache_indices[misses]
            )
        return cache_indices

    def _forget_rare_pieces(self) -> None:
        frequency_order = np.argsort(-self._uses)
        entry_bytes = (
            pc.binary_length(self._pieces).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
            + 8
        )
        keep_mask = np.zeros(len(frequency_order), bool)
        keep_mask[frequency_order] = (
            np.cumsum(entry_bytes[frequency_order]) <= self._capacity // 2
        )
        self._pieces, self._ids, self._uses = (
            self._pieces.filter(keep_mask),
            self._ids.filter(keep_mask),
            self._uses[keep_mask] / 2,
        )

        new_indices = np.cumsum(keep_mask, dtype=np.int32) - 1
        hash_mask = keep_mask[self._places_by_hash]
        self._hashes, self._places_by_hash = (
            self._hashes[hash_mask],
            new_indices[self._places_by_hash[hash_mask]],
        )
