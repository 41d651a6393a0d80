"""Byte-level BPE, backed by a SentencePiece model built directly from a ranks file.

Byte-level BPE repeatedly merges the adjacent pair whose concatenation has the lowest rank, leftmost first.
SentencePiece's BPE does the same with the highest score. So a model whose pieces are the tokens,
with one character for each byte and the negative rank as score, gives the same ids.

Letter and digit classes follow the Unicode version of the ``regex`` package. A library with older
Unicode tables splits differently around characters that were added since.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from starmart.llm.runtime import (
    BATCH_BYTES,
    to_valid_text,
    sizes_to_offsets,
    make_text_udf,
)
from starmart.llm.texts import Symbols
from starmart.llm.token_ids import ID_TYPE, PieceCache, concatenate_groups, unpack

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the letter U+0100 + b, so no piece contains whitespace or a control character.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_TO_CHAR)
# Values of the ``SentencePiece.Type`` and ``TrainerSpec.ModelType`` enums in a model file.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def _to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _to_bytes(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "strict", _CHAR_TO_BYTE)[0]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line, skipping any empty token."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    return ranks


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Build a serialised model with the tokens in rank order, followed by the required unknown piece."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every single byte.")

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = [
        encode_piece(_to_piece(token), -float(ranks[token]), _NORMAL)
        for token in sorted(ranks, key=ranks.get)
    ]
    trainer_spec = _encode_protobuf_field(3, _BPE) + _encode_protobuf_field(
        4, len(ranks) + 1
    )
    # Disable fields 3 to 5: add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, _UNKNOWN),
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normaliser_spec),
        ]
    )


class ByteBpeCodec:
    """A codec for Python workers, with a lazily loaded model and a cache of encoded pre-tokens."""

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._pattern = regex.compile(pattern)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _places(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self._processor.unk_id())
        }

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.array(
            [-self._processor.get_score(piece_id) for piece_id in self._places.values()]
        ).astype(ID_TYPE)

    @cached_property
    def _tokens_by_rank(self) -> pa.Array:
        tokens = dict(zip(self._ranks.tolist(), map(_to_bytes, self._places)))
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    def _merge(self, pre_tokens: Sequence[str]) -> Symbols:
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary is encoded as one token, even if no sequence of merges would produce it.
        piece_ids = [
            [self._places[piece]] if piece in self._places else ids
            for piece, ids in zip(pieces, merged)
        ]
        flat_ids = np.fromiter(chain.from_iterable(piece_ids), np.int64)
        return Symbols(
            self._ranks[flat_ids],
            sizes_to_offsets(np.fromiter(map(len, piece_ids), np.int64)),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pre_tokens = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pre_token_arrays = [
            pa.array([matches], pa.list_(pa.string())) for matches in pre_tokens
        ]
        return self._cache.encode(pa.concat_arrays(pre_token_arrays), self._merge)

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = unpack(packed)
        is_in_range = not len(ids) or ids.max() < len(self._tokens_by_rank)
        if not is_in_range or (tokens := self._tokens_by_rank.take(ids)).null_count:
            raise ValueError("An id is not in the vocabulary.")
        return concatenate_groups(tokens, offsets)


class ByteBpe:
    """Column functions for one vocabulary, which is read on the driver and broadcast to the executors."""

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self.model = build_sentencepiece_model(read_ranks(ranks_path))
        self._codec = spark.sparkContext.broadcast(ByteBpeCodec(self.model, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode the whole text as packed ids, with no special tokens. Null or empty text yields no ids."""
        codec = self._codec
        return make_text_udf(
            lambda texts: codec.value.encode(texts), "binary", BATCH_BYTES
        )(to_valid_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null yields no bytes, and an out-of-vocabulary id fails the job."""
        codec = self._codec
        return make_text_udf(
            lambda packed: codec.value.decode(packed), "binary", BATCH_BYTES
        )(ids)
