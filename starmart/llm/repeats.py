"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

The corpus is ordered by ``doc_id`` and byte offset. A window is a ``min_length``-byte substring of
one document. It duplicates an earlier window if its LPF is at least ``min_length``; the LPF array
for the reversed order shows whether it also occurs later.

A suffix array of the whole corpus would be many times the corpus's size, so it is built in parts:

1. Identical texts are deduplicated by digest, and only the first occurrence is processed further.
2. Windows are grouped by anchor (see ``anchors``). An anchor that occurs once has no duplicate
   windows, which filters out most of the corpus before any text is shuffled.
3. Tasks sort the remaining suffixes, a bounded number of complete groups at a time.
4. Oversized groups are salted into several buckets. Windows with no earlier match in their bucket,
   which are distinct within it, are then compared across buckets by digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starmart.llm import anchors
from starmart.llm.bloom import BloomFilter
from starmart.llm.documents import DOCUMENT_KEY_TYPE, document_key, split_by_findings
from starmart.llm.runtime import (
    to_utf8_bytes,
    expand_ranges,
    lists_by_row,
    find_run_starts,
    chunk_by_size,
    make_struct_array,
    make_text_udf,
    rebatch_by_key,
)
from starmart.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from starmart.llm.texts import byte_symbols
from starmart.operators.lookup import Lookup, lookup_join
from starmart.session import get_shuffle_partitions
from starmart.storage.scratch import materialize

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 1 << 19

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SORT_OUTPUT_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, spans {_SPANS_TYPE}, open array<struct<digest: binary, start: int>>"
# Small groups are sorted together in chunks that fit in the CPU cache.
_BYTES_PER_SORT = 1 << 16


def find_duplicate_spans(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return a materialized DataFrame of each ``document`` with duplicate bytes and its sorted, merged ``spans``.

    The spans cover every window that also starts earlier in the corpus, or anywhere else if
    ``keep_first`` is false. Overlapping occurrences count as duplicates. ``bucket_bytes`` is the
    approximate limit on how much text a task sorts at once, and does not affect the result.

    Null text is treated as empty. Null ids sort first, different texts with the same id are ordered by
    hash, and rows with the same id and text count as one document. Other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be positive.")
    texts = documents.select("doc_id", "text").filter(
        octet_length("text") >= min_length
    )
    full_text_spans, segments = _deduplicate_and_segment(texts, min_length, keep_first)
    buckets = _bucket_candidate_segments(texts, segments, min_length, bucket_bytes)
    bucket_results = materialize(
        buckets.mapInArrow(
            partial(_find_spans_in_buckets, min_length, keep_first), _SORT_OUTPUT_SCHEMA
        )
    )
    spans = full_text_spans.union(bucket_results.select("document", inline("spans")))
    return materialize(
        _merge_spans(
            spans.union(
                _find_spans_across_buckets(bucket_results, min_length, keep_first)
            )
        )
    )


def mark_duplicate_spans(
    documents: DataFrame, min_length: int = MIN_REPEAT_BYTES, keep_first: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``)."""
    texts = documents.select("doc_id", "text")
    clean_rows, candidates = split_by_findings(
        texts, find_duplicate_spans(texts, min_length, keep_first)
    )
    content = to_utf8_bytes("row.text")
    empty_spans = array().cast(_SPANS_TYPE)
    spans = coalesce("spans", empty_spans)
    size = octet_length(content).cast("long").alias("n_bytes")
    unchanged = clean_rows.select(
        "row.doc_id", size, empty_spans.alias("spans"), content.alias("kept")
    )
    return unchanged.union(
        candidates.select(
            "row.doc_id", size, spans, _remove_spans(content, spans, as_string=False)
        )
    )


def remove_duplicate_spans(
    documents: DataFrame, min_length: int = MIN_REPEAT_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, preserving all other columns.

    A character is removed if any of its bytes is in a span. Rows whose entire text is removed are dropped.
    """
    clean_rows, candidates = split_by_findings(
        documents, find_duplicate_spans(documents, min_length, keep_first)
    )
    first_span = get("spans", 0)
    is_full_duplicate = (first_span["start"] == 0) & (
        first_span["end"] == octet_length("row.text")
    )
    remaining_text = _remove_spans(
        to_utf8_bytes("row.text"),
        coalesce("spans", array().cast(_SPANS_TYPE)),
        as_string=True,
    )
    updated_row = col("row").withField(
        "text", when(isnull("spans"), col("row.text")).otherwise(remaining_text)
    )
    return (
        clean_rows.select("row")
        .union(
            candidates.filter(~is_full_duplicate.eqNullSafe(True)).select(updated_row)
        )
        .select("row.*")
    )


def _deduplicate_and_segment(
    texts: DataFrame, min_length: int, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the full-text spans of exact duplicates and the segments of each distinct text."""
    segments_col = make_text_udf(
        partial(anchors.segment_texts, window=min_length), anchors.SEGMENTS_TYPE
    )(to_utf8_bytes("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    size = octet_length("text").alias("end")
    segmented = materialize(
        texts.select(document_key(), digest, size, segments_col.alias("segments"))
    )
    originals = segmented.groupBy("digest").agg(
        F.min(struct("document", "segments")).alias("original")
    )
    segments = materialize(
        originals.select("original.document", inline("original.segments"))
    )
    duplicates = _find_duplicates_by_digest(
        segmented.drop("segments"), col("document"), keep_first
    )
    return (
        duplicates.select("document", lit(0).alias("start"), "end").distinct(),
        segments,
    )


def _find_duplicates_by_digest(
    df: DataFrame, position: Column, keep_first: bool
) -> DataFrame:
    """Return rows of materialized ``df`` whose ``digest`` occurs at multiple positions, skipping the first if ``keep_first``."""
    position_bounds = df.groupBy("digest").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicates = lookup_join(
        df,
        materialize(position_bounds.filter("first != last").drop("last")),
        ["digest"],
        "inner",
    )
    return duplicates.filter(position != col("first")) if keep_first else duplicates


def _bucket_candidate_segments(
    texts: DataFrame, segments: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their ``content``, partitioned and sorted by bucket."""
    size = col("windows") + min_length - 1
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            ceil(F.sum(size) / bucket_bytes).alias("buckets"),
        )
        .filter("occurrences > 1")
    )
    salt = pmod(xxhash64("document", "start"), "buckets")
    segment = struct(
        xxhash64("anchor", salt).alias("bucket"),
        (col("buckets") > 1).alias("is_split"),
        "start",
        "windows",
    )
    repeated_anchors = materialize(repeated_anchors.drop("occurrences"))
    bloom_filter = BloomFilter(repeated_anchors, xxhash64("anchor"), words_per_key=0.25)
    prefiltered = bloom_filter.mark(segments, xxhash64("anchor"), "is_likely").filter(
        "is_likely"
    )
    candidates = Lookup(repeated_anchors, ["anchor"]).join(
        prefiltered, "inner", keys_like=segments
    )
    segments_by_doc = materialize(
        candidates.groupBy("document").agg(collect_list(segment).alias("wanted"))
    )

    candidate_docs = split_by_findings(texts, segments_by_doc).suspects.select(
        "document", "wanted", to_utf8_bytes("row.text").alias("content")
    )
    content = substring("content", col("start") + 1, size)
    exploded = candidate_docs.dropDuplicates(["document"]).select(
        "document", inline("wanted"), "content"
    )
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    return (
        exploded.withColumn("content", content)
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )


def _find_spans_in_buckets(
    min_length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        bounds = np.append(find_run_starts(batch["bucket"].to_numpy()), len(batch))
        for chunk in chunk_by_size(
            np.diff(byte_symbols(batch["content"]).offsets[bounds]), _BYTES_PER_SORT
        ):
            yield _find_spans_in_segments(
                batch[bounds[chunk.start] : bounds[chunk.stop]], min_length, keep_first
            )


def _find_spans_in_segments(
    batch: pa.RecordBatch, min_length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return each segment's duplicate ``spans`` and, for split groups, the ``open`` windows to compare across buckets."""
    batch = batch.sort_by(
        [("document", "ascending"), ("start", "ascending")], null_placement="at_start"
    )
    content, offsets = byte_symbols(batch["content"])
    window_counts = batch["windows"].to_numpy()
    row_indices = np.repeat(np.arange(len(batch)), window_counts)
    starts = expand_ranges(batch["start"].to_numpy(), window_counts)
    suffixes = expand_ranges(offsets[:-1], window_counts)

    # Suffixes are listed in corpus order, so a suffix's index serves as its position.
    positions, lcp = sort_suffixes(content, suffixes, min_length)
    has_earlier_match, has_later_match = np.zeros((2, len(suffixes)), bool)
    has_earlier_match[positions] = (
        longest_previous_factors(positions, lcp, min_length) > 0
    )
    if not keep_first:
        has_later_match[positions] = (
            longest_previous_factors(-positions, lcp, min_length) > 0
        )

    duplicates = np.flatnonzero(has_earlier_match | has_later_match)
    run_starts = find_run_starts(
        row_indices[duplicates], duplicates - np.arange(len(duplicates))
    )
    span_starts = starts[duplicates[run_starts]]
    lengths = np.diff(run_starts, append=len(duplicates)) + min_length - 1
    spans = make_struct_array(
        start=span_starts.astype(np.int32), end=(span_starts + lengths).astype(np.int32)
    )

    unresolved = np.flatnonzero(
        ~has_earlier_match
        & batch["is_split"].to_numpy(zero_copy_only=False)[row_indices]
    )
    view = content.data
    digests = [
        xxh3_128_digest(view[start : start + min_length])
        for start in suffixes[unresolved].tolist()
    ]
    unresolved_windows = make_struct_array(
        digest=pa.array(digests, pa.binary()), start=starts[unresolved].astype(np.int32)
    )
    return pa.record_batch(
        {
            "document": batch["document"],
            "spans": lists_by_row(
                row_indices[duplicates[run_starts]], len(batch), spans
            ),
            "open": lists_by_row(
                row_indices[unresolved], len(batch), unresolved_windows
            ),
        }
    )


def _find_spans_across_buckets(
    bucket_results: DataFrame, min_length: int, keep_first: bool
) -> DataFrame:
    """Return the spans of ``open`` windows duplicated in another bucket. Each bucket lists a window at most once."""
    duplicates = _find_duplicates_by_digest(
        bucket_results.select("document", inline("open")),
        struct("document", "start"),
        keep_first,
    )
    return duplicates.select(
        "document", "start", (col("start") + min_length).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("start") > coalesce(previous_max_end, lit(-1)), col("start"))
    runs = spans.withColumn("run", run_start).withColumn(
        "run", F.max("run").over(window_spec)
    )
    merged = runs.groupBy("document", col("run").alias("start")).agg(
        F.max("end").alias("end")
    )
    return merged.groupBy("document").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column, as_string: bool) -> Column:
    """Return the bytes outside ``spans``. If ``as_string``, decode them and drop incomplete characters."""

    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes | str:
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_string
            else b"".join(parts)
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()))
        )

    return make_text_udf(remove_from_batch, "string" if as_string else "binary")(
        content, spans
    )
