"""Entropy-coded token id files, stored in document order and splittable for parallel reads.

A folder contains ``data/*.rans`` and the published ``checkpoints`` table. A data file is a sequence of
records, each consisting of a four-byte tag, the payload's size and CRC-32, and the payload:

``FREQ``  A frequency table, computed from and shared by all blocks up to the next table.
``BLCK``  Whole documents: the document count and the CRC-32 of their token ids; each document's id,
          validity flag and length; then the interleaved rANS-encoded token ids. All values are little-endian.

A checkpoint records the location of a block and its frequency table, its document id range and its
token offset, so decoding can start at any block. Readers only open files listed in the checkpoints,
which are published last, so files left by failed or duplicate task attempts are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.rans import FrequencyTable
from starmart.llm.runtime import sizes_to_offsets, chunk_by_size
from starmart.llm.texts import Symbols
from starmart.llm.token_ids import pack, unpack
from starmart.session import get_shuffle_partitions
from starmart.storage.files import to_arrow_uri, create_folder
from starmart.storage.scratch import materialize
from starmart.storage.snapshot import read_result, save_result

_TABLE_TAG, _BLOCK_TAG = b"FREQ", b"BLCK"
_RECORD_HEAD = struct.Struct("<4sQI")
_BLOCK_HEAD = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_CHECKPOINT_INT_FIELDS = (
    "file_no",
    "table_offset",
    "offset",
    "size",
    "first_doc_id",
    "last_doc_id",
    "start",
    "n_tokens",
)
_CHECKPOINT_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_CHECKPOINT_INT_FIELDS, pa.int64())
)


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    content: Column,
    path: str,
    to_ids: Callable[[pa.Array], pa.Array] = lambda token_ids: token_ids,
    block_tokens: int = 1 << 19,
    table_tokens: int = 1 << 22,
) -> None:
    """Write each row's token ids in ascending ``doc_id`` order, replacing any existing corpus at ``path``.

    ``content`` holds the packed token ids, or the input that ``to_ids`` converts to them. A tokenizer
    passed as ``to_ids`` runs once, after the sort, in the writer process. Each block holds about
    ``block_tokens`` tokens, or one longer document. Each frequency table covers about ``table_tokens``
    tokens, which is also how many a task buffers in memory.

    Null token ids are written as an empty document. Rows with a null ``doc_id`` sort first, and rows
    with the same ``doc_id`` are all written consecutively. Empty input produces no data files.
    """
    spark = documents.sparkSession
    create_folder(spark, f"{path}/data")
    sorted_docs = documents.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    rows = sorted_docs.select(col("doc_id").cast("long"), content.alias("content"))
    write_partition = partial(
        _write_file,
        to_arrow_uri(spark, f"{path}/data"),
        to_ids,
        block_tokens,
        table_tokens,
    )
    blocks = materialize(
        rows.mapInArrow(write_partition, from_arrow_schema(_CHECKPOINT_SCHEMA))
    )

    # There is one row per task, so the global window and the broadcast are bounded by the partition count.
    file_totals = blocks.groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
    token_offset = F.sum("in_file").over(Window.orderBy("file_no")) - col("in_file")
    checkpoints = blocks.join(
        broadcast(file_totals.select("file_no", token_offset.alias("before"))),
        "file_no",
    )
    save_result(
        checkpoints.withColumn("start", col("start") + col("before")).drop("before"),
        f"{path}/checkpoints",
    )


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per block with its location, ``first_doc_id``, ``last_doc_id``, ``start`` and ``n_tokens``."""
    return read_result(spark, f"{path}/checkpoints")


def read_token_files(
    spark: SparkSession, path: str, blocks: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, packed token ``ids`` and global token offset (``start``).

    ``blocks`` is an optional checkpoint predicate that selects the blocks to decode. Corrupt data fails the job.
    """
    checkpoints = read_checkpoints(spark, path)
    selected = checkpoints if blocks is None else checkpoints.where(blocks)
    sort_columns = ["file_no", "offset"]
    partitioned = selected.repartitionByRange(
        get_shuffle_partitions(spark), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    read_partition = partial(_read_blocks, to_arrow_uri(spark, f"{path}/data"))
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _rebatch_by_token_count(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``target_tokens``, counting one extra token per document."""
    pending, token_count = [], 0
    for batch in batches:
        pending.append(batch)
        token_count += len(unpack(batch["ids"]).values) + len(batch)
        if token_count >= target_tokens:
            combined = pa.concat_batches(pending)
            pending = []
            token_count = 0
            yield combined
    if token_count:
        yield pa.concat_batches(pending)


def _write_file(
    folder_uri: str,
    to_ids: Callable,
    block_tokens: int,
    table_tokens: int,
    contents: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file unique to this task attempt and yield its checkpoints."""
    batches = (
        pa.record_batch({"doc_id": batch["doc_id"], "ids": to_ids(batch["content"])})
        for batch in contents
    )
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_no = TaskContext.get().partitionId()
    tokens_written = 0
    file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.rans"
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for section in _rebatch_by_token_count(
            chain([first_batch], batches), table_tokens
        ):
            token_ids, offsets = unpack(section["ids"])
            table = FrequencyTable.of(token_ids)
            section_metadata = {
                "file": file_name,
                "file_no": file_no,
                "table_offset": _append_record(file, _TABLE_TAG, table.to_bytes()),
            }
            for chunk in chunk_by_size(np.diff(offsets) + 1, block_tokens):
                offset = _append_record(
                    file, _BLOCK_TAG, _encode_block(section[chunk], table)
                )
                checkpoint = {
                    "offset": offset,
                    "size": file.tell() - offset,
                    "first_doc_id": section["doc_id"][chunk.start].as_py(),
                    "last_doc_id": section["doc_id"][chunk.stop - 1].as_py(),
                    "start": tokens_written + offsets[chunk.start],
                    "n_tokens": offsets[chunk.stop] - offsets[chunk.start],
                }
                yield pa.RecordBatch.from_pylist(
                    [section_metadata | checkpoint], _CHECKPOINT_SCHEMA
                )
            tokens_written += len(token_ids)


def _read_blocks(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)

    @lru_cache(maxsize=1)
    def load_frequency_table(path: str, offset: int) -> FrequencyTable:
        return FrequencyTable.from_bytes(
            _read_record(file_system, path, offset, _TABLE_TAG)
        )

    for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{checkpoint['file']}"
        payload = _read_record(file_system, path, checkpoint["offset"], _BLOCK_TAG)
        doc_ids, token_ids = _decode_block(
            payload, load_frequency_table(path, checkpoint["table_offset"])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": checkpoint["start"] + token_ids.offsets[:-1],
                "ids": pack(token_ids),
            }
        )


def _append_record(file: pa.NativeFile, tag: bytes, payload: bytes) -> int:
    """Append a record to the file and return its byte offset."""
    offset = file.tell()
    file.write(_RECORD_HEAD.pack(tag, len(payload), zlib.crc32(payload)) + payload)
    return offset


def _read_record(
    file_system: FileSystem, path: str, offset: int, expected_tag: bytes
) -> bytes:
    with file_system.open_input_file(path) as file:
        remaining_bytes = file.size() - offset - _RECORD_HEAD.size
        if remaining_bytes >= 0:
            file.seek(offset)
            tag, size, checksum = _RECORD_HEAD.unpack(file.read(_RECORD_HEAD.size))
            if (
                tag == expected_tag
                and size <= remaining_bytes
                and zlib.crc32(payload := file.read(size)) == checksum
            ):
                return payload
    raise CorruptTokenFileError(f"The record at byte {offset} of {path} is damaged.")


def _encode_block(block: pa.RecordBatch, table: FrequencyTable) -> bytes:
    token_ids, offsets = unpack(block["ids"])
    documents = np.empty(len(block), _DOCUMENT_DTYPE)
    documents["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["length"] = np.diff(offsets)
    return (
        _BLOCK_HEAD.pack(len(block), zlib.crc32(token_ids))
        + documents.tobytes()
        + table.encode(token_ids)
    )


def _decode_block(payload: bytes, table: FrequencyTable) -> tuple[pa.Array, Symbols]:
    document_count, checksum = _BLOCK_HEAD.unpack_from(payload)
    documents = np.frombuffer(
        payload, _DOCUMENT_DTYPE, document_count, _BLOCK_HEAD.size
    )
    offsets = sizes_to_offsets(documents["length"])
    token_ids = table.decode(
        payload[_BLOCK_HEAD.size + documents.nbytes :], int(offsets[-1])
    )
    if zlib.crc32(token_ids) != checksum:
        raise CorruptTokenFileError(
            "A block does not decode to the ids that were written."
        )
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]), Symbols(
        token_ids, offsets
    )
