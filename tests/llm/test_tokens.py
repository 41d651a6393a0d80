"""Tests for tokenizer parity with the reference libraries and lossless token file round trips."""

import zlib
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from starmart.llm import jobs
from starmart.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeCodec,
    read_ranks,
    build_sentencepiece_model,
)
from starmart.llm.rans import FrequencyTable
from starmart.llm.texts import code_points
from starmart.llm.token_files import (
    read_checkpoints,
    read_token_files,
    write_token_files,
)
from starmart.llm.token_ids import PieceCache, resolve_tokenizer_file
from starmart.llm.word_tokens import WordEncoder, WordTokenizer
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    read_document_texts,
)

edge_case_texts = st.lists(
    st.text() | st.text(" \n\t\x01\x1c\x85\xa0'stAéΣ1."), min_size=1, max_size=4
)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def byte_level_tokenizers() -> tuple[ByteBpeCodec, tiktoken.Encoding]:
    ranks = read_ranks(resolve_tokenizer_file(jobs.BYTE_VOCABULARY))
    reference = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpeCodec(build_sentencepiece_model(ranks), SPLIT_PATTERN), reference


@cache
def word_level_tokenizers() -> tuple[WordEncoder, Tokenizer]:
    path = resolve_tokenizer_file(jobs.WORD_VOCABULARY)
    return WordEncoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_byte_bpe_matches_tiktoken_and_round_trips(texts):
    codec, reference = byte_level_tokenizers()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken_for_all_assigned_characters():
    codec, reference = byte_level_tokenizers()
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if category(chr(code_point)) not in ("Cn", "Co", "Cs")
    ]
    # A contraction is split off after a letter, digit or whitespace; otherwise its apostrophe joins the preceding character.
    texts = [f"{character}'s" for character in characters]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != pack_token_ids(reference.encode_ordinary(text))
    ] == []


def test_byte_bpe_supports_rank_gaps_and_tokens_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"xyz": 500}
    codec = ByteBpeCodec(build_sentencepiece_model(ranks), SPLIT_PATTERN)
    assert codec.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        pack_token_ids(ids) for ids in ([300, 97], [500], list(b"xyzz"))
    ]
    for unknown_id in (299, 501):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            codec.decode(pa.array([pack_token_ids([unknown_id])]))
    with pytest.raises(ValueError, match="every single byte"):
        build_sentencepiece_model({b"a": 0})


def test_byte_bpe_job_handles_edge_case_rows(corpus_spark, odd_dir):
    expected = Counter()
    for doc_id, text in read_document_texts(odd_dir):
        ids = byte_level_tokenizers()[1].encode_ordinary(text or "")
        expected[
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        ] += 1
    assert (
        collect_row_counts(jobs.byte_bpe_round_trip(corpus_spark, odd_dir)) == expected
    )


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder, reference = word_level_tokenizers()
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_word_tokenizer_encodes_spark_column(corpus_spark):
    tokenizer = WordTokenizer(
        corpus_spark, resolve_tokenizer_file(jobs.WORD_VOCABULARY)
    )
    ids = collect_row_counts(
        create_documents_df(corpus_spark, [(1, None), (2, "A cat")]).select(
            tokenizer.encode("text")
        )
    )
    assert set(ids) == {
        (b"",),
        (pack_token_ids(word_level_tokenizers()[1].encode("A cat").ids),),
    }


def test_rejects_tokenizer_that_preserves_whitespace(corpus_spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(corpus_spark, resolve_tokenizer_file("byte_bpe_50k.json"))


def test_full_cache_evicts_rare_pieces_without_changing_output():
    cache_misses = Counter()

    def encode_pieces(pieces):
        cache_misses.update(pieces)
        return code_points(pa.array(pieces))

    piece_cache = PieceCache(capacity=400)
    for i in [*range(50), 0]:
        batch = [["the", f"rare{i}", "the"], []]
        encoded = piece_cache.encode(pa.array(batch), encode_pieces)
        assert encoded.to_pylist() == [
            "".join(row).encode("utf-32-le") for row in batch
        ]
    assert (cache_misses["the"], cache_misses["rare0"]) == (1, 2)


def test_cache_handles_hash_collisions(monkeypatch):
    def hash_by_length(starts, ends):
        return (ends - starts).astype(np.uint64)

    monkeypatch.setattr(
        "starmart.llm.token_ids.SliceHasher", lambda content: hash_by_length
    )
    piece_cache = PieceCache(capacity=120)
    for batch in (
        [[]],
        [["one", "two", ""]],
        [["two", "six"], ["one"]],
        [["x" * 200, "ten"]],
        [["six", "", "one"]],
    ):
        encoded = piece_cache.encode(
            pa.array(batch, pa.list_(pa.string())),
            lambda pieces: code_points(pa.array(pieces)),
        )
        assert encoded.to_pylist() == [
            "".join(row).encode("utf-32-le") for row in batch
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 70_000), max_size=30), st.integers(1, 300))
def test_rans_round_trip_is_lossless(ids, num_repeats):
    symbols = np.array(ids * num_repeats, np.uint32)
    table = FrequencyTable.of(symbols)
    decoded = FrequencyTable.from_bytes(table.to_bytes()).decode(
        table.encode(symbols), len(symbols)
    )
    assert np.array_equal(decoded, symbols)


def test_rans_encoded_size_is_close_to_entropy():
    symbols = (np.random.default_rng(0).zipf(1.2, 1 << 19) % 50_000).astype(np.uint32)
    counts = np.unique(symbols, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(symbols))).sum() / 8
    assert (
        entropy_bytes
        < len(FrequencyTable.of(symbols).encode(symbols))
        < 1.03 * entropy_bytes
    )


def test_token_files_round_trip_edge_case_rows_in_id_order(corpus_spark, odd_dir):
    rows = sorted(
        jobs.token_file_round_trip(corpus_spark, odd_dir).collect(),
        key=lambda row: row.start,
    )
    expected = Counter()
    for doc_id, text in read_document_texts(odd_dir):
        ids = [
            *word_level_tokenizers()[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        expected[doc_id, len(ids), zlib.crc32(pack_token_ids(ids))] += 1
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]


def test_reads_latest_write_and_decodes_and_validates_blocks_independently(
    corpus_spark, tmp_path
):
    rows = [
        (doc_id, pack_token_ids(range(doc_id % 40)) if doc_id % 7 else None)
        for doc_id in reversed(range(300))
    ]
    path = str(tmp_path / "with space")
    df = create_local_dataframe(corpus_spark, rows, "doc_id bigint, ids binary")
    write_token_files(df.limit(5), lit(pack_token_ids([9])), path)
    write_token_files(df, col("ids"), path, block_tokens=100, table_tokens=500)
    blocks = read_checkpoints(corpus_spark, path).orderBy("start").collect()
    assert len(blocks) > len({(block.file, block.table_offset) for block in blocks}) > 3

    # Simulate an orphan file left by a lost task, then flip a bit to simulate data corruption.
    Path(path, "data", "tokens-000000-lost.rans").write_bytes(b"FREQ")
    assert collect_row_counts(
        read_token_files(corpus_spark, path), "doc_id", "ids"
    ) == Counter((doc_id, ids or b"") for doc_id, ids in rows)
    file = Path(path, "data", blocks[0].file)
    content = bytearray(file.read_bytes())
    content[blocks[0].offset + blocks[0].size - 1] ^= 1
    file.write_bytes(content)
    uncorrupted_df = read_token_files(corpus_spark, path, blocks=col("start") > 0)
    assert uncorrupted_df.agg(F.min("doc_id"), F.min("start")).first() == (
        blocks[1].first_doc_id,
        blocks[0].n_tokens,
    )
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(corpus_spark, path).collect()
