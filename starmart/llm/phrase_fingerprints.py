"""Compression-based similarity fingerprints using Lempel-Ziv Jaccard distance (Raff and Nicholas, 2017).

A Lempel-Ziv parse splits a text into phrases, each the shortest one not seen before. Texts are
compared by the Jaccard similarity of their phrase sets, which is estimated from the smallest
phrase hashes of each text (bottom-k MinHash).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    try_divide,
)

from starmart.llm.hashing import SliceHasher
from starmart.llm.id_ranges import RING_ORDER
from starmart.llm.runtime import (
    SLICE_BYTES,
    to_valid_text,
    lists_by_row,
    sizes_to_offsets,
    find_run_starts,
    chunk_by_size,
    make_text_udf,
)
from starmart.llm.texts import byte_symbols

SIGNATURE_SIZE = 128
_HASH_BITS = 31


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the phrase dictionary of a text's LZ78 parse."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signatures(texts: pa.Array, size: int) -> pa.ListArray:
    dictionaries = pa.array(
        [list(extract_lz78_phrases(text)) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )
    phrase_bytes, offsets = byte_symbols(dictionaries.flatten())
    hashes = (
        SliceHasher(phrase_bytes)(offsets[:-1], offsets[1:]) >> (64 - _HASH_BITS)
    ).astype(np.int64)
    keys = np.sort(
        pc.list_parent_indices(dictionaries).to_numpy() << _HASH_BITS | hashes
    )
    row_indices, hashes = np.divmod(keys[find_run_starts(keys)], 1 << _HASH_BITS)
    is_bottom_k = (
        np.arange(len(row_indices))
        - sizes_to_offsets(np.bincount(row_indices))[row_indices]
        < size
    )
    return lists_by_row(
        row_indices[is_bottom_k], len(texts), hashes[is_bottom_k].astype(np.int32)
    )


def signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the full text's ``size`` smallest phrase hashes, ascending, or an empty array for null or empty text."""
    return make_text_udf(partial(_compute_signatures, size=size), "array<int>")(
        to_valid_text(text)
    )


def signature_to_hex(hashes: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per hash."""
    hex_hashes = transform(hashes, lambda value: lpad(F.hex(value), 8, "0"))
    return lower(array_join(hex_hashes, ""))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity from the ``size`` smallest hashes of the signatures' union; 1 if both are empty."""
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection_size = F.size(array_intersect(bottom_k, array_intersect(left, right)))
    return coalesce(try_divide(intersection_size, F.size(bottom_k)), lit(1.0))


def compare_revisions(ring_df: DataFrame) -> DataFrame:
    """Measure the similarity of ``text`` and ``edited_text`` in rows partitioned by ``partition_as_ring``.

    Replaces both texts with ``fingerprint``, ``edited_fingerprint`` and their similarity,
    ``near_edited``. As a baseline, ``near_next`` is the similarity to the next document's text, or 1
    if there is no other document. Null text is treated as empty. All rows are returned, including duplicates.
    """
    output_columns = {
        "fingerprint": signature_to_hex("own"),
        "edited_fingerprint": signature_to_hex("edited"),
        "near_edited": estimate_jaccard("own", "edited"),
        "near_next": estimate_jaccard("own", "next"),
    }
    excluded_columns = {"text", "edited_text", *RING_ORDER, *output_columns} - {
        "doc_id"
    }
    row_struct = struct(
        *[
            ring_df[f"`{name}`"]
            for name in ring_df.columns
            if name.lower() not in excluded_columns
        ]
    ).alias("row")
    text_columns = [to_valid_text(name).alias(name) for name in ("text", "edited_text")]
    sorted_df = ring_df.sortWithinPartitions(*RING_ORDER).select(
        row_struct, "is_copy", *text_columns
    )
    signature_columns = [
        lit(None).cast("array<int>").alias(name) for name in ("own", "edited", "next")
    ]
    signatures_df = sorted_df.mapInArrow(
        _compute_signatures_with_lead,
        sorted_df.select("row", "is_copy", *signature_columns).schema,
    )
    return signatures_df.filter("NOT is_copy").select(
        "row.*", *[column.alias(name) for name, column in output_columns.items()]
    )


def _compute_signatures_with_lead(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute both signatures for each row, buffering the row until the next row's signature is available."""
    pending_row = None
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            output_batch = batch[chunk].select(["row", "is_copy"])
            for name, texts in (
                ("own", batch["text"]),
                ("edited", batch["edited_text"]),
            ):
                output_batch = output_batch.append_column(
                    name, _compute_signatures(texts[chunk], SIGNATURE_SIZE)
                )
            output_batch = (
                pa.concat_batches([pending_row, output_batch])
                if pending_row
                else output_batch
            )
            yield output_batch[:-1].append_column("next", output_batch["own"][1:])
            pending_row = output_batch[-1:]
    if pending_row:
        yield pending_row.append_column("next", pending_row["own"])
