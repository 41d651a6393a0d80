"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at a mask's 1 positions and ignores those at
its 0 positions. Matching seeds give candidate alignments between a benchmark item and a document,
which are verified by comparing the surrounding words. Words are lowercased runs of letters and digits.

Documents are scanned once. The scan emits only the few regions whose seeds pass a Bloom filter of the
benchmark seeds. Regions with identical seeds, such as a passage shared by many documents, are aligned once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.bloom import BloomFilter, probe_bloom_filter
from starmart.llm.documents import document_key, split_by_findings
from starmart.llm.hashing import HASH_BASE, mix64
from starmart.llm.runtime import (
    to_valid_text,
    expand_ranges,
    lists_by_row,
    find_run_starts,
    make_struct_array,
    make_text_udf,
)
from starmart.llm.texts import Symbols, tokenize_words
from starmart.operators.lookup import Lookup, lookup_join
from starmart.storage.scratch import materialize

_SEEDS_TYPE = "array<struct<seed: bigint, at: int>>"
_REGION_WORDS = 256
# Caps the Bloom filter at 64 MB, for a false positive rate of about 1 in 5,000 with eight million seeds.
_MAX_FILTER_SIZE_LOG2 = 23


@dataclass(frozen=True)
class OverlapRule:
    """Overlap threshold: at least ``matches`` of ``window`` consecutive aligned words must be equal.

    The default ``masks`` have no false negatives: for any placement of the three mismatches, at least
    one mask avoids them all. Items with fewer than ``matches`` words must match in full. Items shorter
    than every mask are too short to indicate contamination and are skipped.
    """

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = ("1111111", "111010111", "11100100111", "1110010100011")


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per matching alignment between a benchmark ``item_id`` and a ``doc_id``.

    ``matched_words`` counts the matches from the document's ``first_word`` to its ``last_word`` (zero-based),
    and ``item_word`` is the corresponding start position in the item. Null or empty texts never match, null
    ids are preserved, and duplicate documents or items count once. Other columns are ignored.
    """
    return (
        _compute_overlaps(documents, benchmark, rule)
        .select("document.doc_id", "*")
        .drop("document")
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matching ``item_ids`` and ``longest_overlap`` for every row."""
    findings = _aggregate_overlaps(documents, benchmark, rule)
    return lookup_join(
        materialize(documents.select(document_key())), findings, ["document"]
    ).select(
        "document.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("longest_overlap", lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_overlaps``, preserving all input columns."""
    clean_df, candidates_df = split_by_findings(
        documents, _aggregate_overlaps(documents, benchmark, rule)
    )
    return (
        clean_df.select("row")
        .union(candidates_df.filter("longest_overlap IS NULL").select("row"))
        .select("row.*")
    )


def _aggregate_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    longest_overlap = F.max("matched_words").alias("longest_overlap")
    return materialize(
        _compute_overlaps(documents, benchmark, rule)
        .groupBy("document")
        .agg(item_ids, longest_overlap)
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = _index_benchmark_items(benchmark, rule)
    item_seeds = materialize(
        items.select("item", inline("seeds")).withColumnRenamed("at", "item_at")
    )
    regions = _find_candidate_regions(documents, item_seeds, rule)
    aligned_df = lookup_join(
        regions.drop("seeds"),
        _align_regions(regions, items, item_seeds),
        ["pattern"],
        "inner",
    )

    positions = sequence(lit(0), size("words") - 1)
    equal_positions = F.filter(
        positions, lambda pos: get("words", pos) == get("item_words", pos)
    )
    min_matches = least("item_length", lit(rule.matches))
    matched_positions = transform(
        _positions_in_matching_windows(col("equal"), min_matches, rule.window),
        lambda pos: pos + col("origin"),
    )
    verified_df = aligned_df.withColumn("equal", equal_positions).select(
        "document",
        "item",
        (col("shift") - col("origin")).alias("shift"),
        matched_positions.alias("matched"),
    )
    # Deduplicate positions: a long match is verified per region, and the padding of adjacent regions overlaps.
    distinct_positions = array_distinct(flatten(collect_list("matched"))).alias(
        "matched"
    )
    return (
        verified_df.groupBy("document", "item", "shift")
        .agg(distinct_positions)
        .filter(size("matched") > 0)
        .select(
            "document",
            "item.item_id",
            array_min("matched").alias("first_word"),
            array_max("matched").alias("last_word"),
            (array_min("matched") + col("shift")).alias("item_word"),
            size("matched").alias("matched_words"),
        )
    )


def _positions_in_matching_windows(
    positions: Column, min_matches: Column, window: int
) -> Column:
    """Filter sorted positions to those in a window with at least ``min_matches`` of them. May return duplicates."""

    def get_window_matches(position: Column, index: Column) -> Column:
        meets_threshold = get(positions, index + min_matches - 1) - position < window
        return F.slice(
            positions, index + 1, when(meets_threshold, min_matches).otherwise(0)
        )

    return flatten(transform(positions, get_window_matches))


def _index_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct ``item`` with its hashed ``words`` and all its ``seeds``."""

    def extract_words_and_seeds(texts: pa.Array) -> pa.StructArray:
        words = tokenize_words(texts).hashes
        (positions, seeds), row_indices = (
            _extract_seeds(words, rule.masks),
            words.rows(),
        )
        seed_structs = make_struct_array(
            seed=seeds,
            at=(positions - words.offsets[row_indices[positions]]).astype(np.int32),
        )
        hashes = lists_by_row(row_indices, len(texts), words.values.view(np.int64))
        return make_struct_array(
            words=hashes,
            seeds=lists_by_row(row_indices[positions], len(texts), seed_structs),
        )

    words_and_seeds = make_text_udf(
        extract_words_and_seeds, f"struct<words: array<bigint>, seeds: {_SEEDS_TYPE}>"
    )(to_valid_text("text"))
    item_key = struct("item_id", xxhash64("text").alias("variant")).alias("item")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, words_and_seeds.alias("described"))
    )
    return materialize(items.select("item", "described.*"))


def _find_candidate_regions(
    documents: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return regions of ``words``, starting at word offset ``origin``, around ``seeds`` that pass the Bloom filter."""
    bloom = BloomFilter(
        item_seeds, col("seed"), words_per_key=8, max_size_log2=_MAX_FILTER_SIZE_LOG2
    )
    broadcast_bloom = documents.sparkSession.sparkContext.broadcast(bloom.to_numpy())
    region_type = (
        f"array<struct<origin: int, words: array<bigint>, seeds: {_SEEDS_TYPE}>>"
    )
    regions = make_text_udf(
        lambda texts: _extract_regions(texts, rule, broadcast_bloom.value), region_type
    )(to_valid_text("text"))
    try:
        candidates_df = documents.select(document_key(), inline(regions))
        return materialize(candidates_df.withColumn("pattern", xxhash64("seeds")))
    finally:
        broadcast_bloom.destroy()


def _align_regions(
    regions: DataFrame, items: DataFrame, item_seeds: DataFrame
) -> DataFrame:
    """Return the candidate alignments of each seed ``pattern``, with ``item_words`` aligned to its regions' words."""
    patterns = regions.select(
        "pattern", size("words").alias("length"), "seeds"
    ).distinct()
    seed_matches = Lookup(item_seeds, ["seed"]).join(
        patterns.select("pattern", "length", inline("seeds")),
        "inner",
        keys_like=regions.select(inline("seeds")),
    )
    shifts = seed_matches.select(
        "pattern", "length", "item", (col("item_at") - col("at")).alias("shift")
    ).distinct()
    item_words = transform(
        sequence("shift", col("shift") + col("length") - 1),
        lambda pos: get("words", pos),
    )
    aligned_df = lookup_join(
        materialize(shifts), items.select("item", "words"), ["item"], "inner"
    )
    item_length = size("words").alias("item_length")
    return materialize(
        aligned_df.select(
            "pattern", "item", "shift", item_words.alias("item_words"), item_length
        )
    )


def _extract_seeds(
    words: Symbols, masks: tuple[str, ...], bloom: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed positions (ascending) and hashes, skipping seeds that cross a text boundary or fail the Bloom filter."""
    positions_by_mask, seeds_by_mask = [], []
    for mask in masks:
        num_seeds = max(len(words.values) - len(mask) + 1, 0)
        hashes = np.full(num_seeds, int(mask, 2), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hashes *= HASH_BASE
            hashes += words.values[offset : offset + num_seeds]
        seeds = mix64(hashes).view(np.int64)
        positions = (
            np.arange(num_seeds) if bloom is None else probe_bloom_filter(bloom, seeds)
        )
        positions = positions[
            positions + len(mask)
            <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
        ]
        positions_by_mask.append(positions)
        seeds_by_mask.append(seeds[positions])
    positions = np.concatenate(positions_by_mask)
    order = np.argsort(positions, kind="stable")
    return positions[order], np.concatenate(seeds_by_mask)[order]


def _extract_regions(
    texts: pa.Array, rule: OverlapRule, bloom: np.ndarray
) -> pa.ListArray:
    """Group nearby seeds into bounded-length regions padded by one window. Positions outside the text are null."""
    words = tokenize_words(texts).hashes
    positions, seeds = _extract_seeds(words, rule.masks, bloom)
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    run_starts = find_run_starts(
        row_indices, np.cumsum(np.diff(positions, prepend=0) > rule.window)
    )
    run_origins = np.repeat(
        positions[run_starts], np.diff(run_starts, append=len(positions))
    )
    first_seed_indices = find_run_starts(
        run_origins, (positions - run_origins) // _REGION_WORDS
    )
    region_ids = np.arange(len(first_seed_indices))
    seed_counts = np.diff(first_seed_indices, append=len(positions))

    origins = positions[first_seed_indices] - rule.window
    lengths = positions[first_seed_indices + seed_counts - 1] + rule.window - origins
    word_indices = expand_ranges(origins, lengths)
    word_rows = np.repeat(row_indices[first_seed_indices], lengths)
    is_out_of_bounds = (word_indices < words.offsets[word_rows]) | (
        word_indices >= words.offsets[word_rows + 1]
    )
    hashes = pa.array(
        words.values.take(word_indices, mode="clip").view(np.int64),
        mask=is_out_of_bounds,
    )
    seed_structs = make_struct_array(
        seed=seeds, at=(positions - np.repeat(origins, seed_counts)).astype(np.int32)
    )
    regions = make_struct_array(
        origin=(origins - words.offsets[row_indices[first_seed_indices]]).astype(
            np.int32
        ),
        words=lists_by_row(np.repeat(region_ids, lengths), len(region_ids), hashes),
        seeds=lists_by_row(
            np.repeat(region_ids, seed_counts), len(region_ids), seed_structs
        ),
    )
    return lists_by_row(row_indices[first_seed_indices], len(texts), regions)
