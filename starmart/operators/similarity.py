"""Exact best-match search by Jaccard similarity, without an all-pairs comparison."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.operators.lookup import lookup_join
from starmart.storage.scratch import materialize

# A set is short if dropping more than this many words takes its similarity to the original below the threshold.
_MAX_DROPPED_WORDS = 2
# Larger sets would generate too many word-pair signatures, so they use single-word signatures.
_MAX_PAIRED_SIZE = 64

# Either finalize a subset or drop a word that sorts after the last one dropped, so each subset is generated once.
_NEXT_SUBSETS_SQL = """inline(concat(
    array(struct(subset, string(NULL) AS dropped)),
    transform(filter(subset, word -> can_shrink AND word > dropped),
              word -> struct(array_remove(subset, word) AS subset, word AS dropped))))"""


def find_best_matches(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``label`` and ``similarity`` of the most similar entry for each distinct query.

    Both inputs need ``words``, a sorted, deduplicated array. Ties are broken by the lowest label. A query
    is omitted if no entry reaches ``threshold``, which must be between 0 and 1. Empty sets never match.
    """
    size = F.size("words")
    queries = materialize(queries.filter(size > 0).select("words").distinct())
    entries = materialize(
        entries.filter(size > 0).groupBy("words").agg(F.min("label").alias("label"))
    )

    min_long_size = ceil((_MAX_DROPPED_WORDS + 1) / (1 - threshold))
    is_short = size < min_long_size
    can_match_long = size >= ceil(min_long_size * threshold)
    candidates = _match_by_shared_subset(
        queries.filter(is_short), entries.filter(is_short), threshold
    ).unionByName(
        _match_by_rare_words(
            queries.filter(can_match_long), entries.filter(can_match_long), threshold
        )
    )
    overlap = col("shared")
    union_size = size + col("entry_size") - col("shared")
    best_match = F.min(struct((-overlap / union_size).alias("distance"), "label"))
    matches = candidates.filter(
        _meets_threshold(overlap, union_size, threshold)
    ).groupBy("words")
    return matches.agg(
        best_match["label"].alias("label"),
        (-best_match["distance"]).alias("similarity"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _match_by_shared_subset(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match short sets using their intersection as the join key, so common words add no cost.

    Entries with the same size and subset score equally, so only the lowest label is kept.
    """
    entry_groups = _explode_subsets(entries, threshold).groupBy(
        "subset", F.size("words").alias("entry_size")
    )
    joined = _explode_subsets(queries, threshold).join(
        entry_groups.agg(F.min("label").alias("label")), "subset"
    )
    return joined.select(
        "words", "label", "entry_size", F.size("subset").alias("shared")
    )


def _explode_subsets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one row per ``subset`` large enough to be the intersection with a matching set."""
    can_shrink = _meets_threshold(F.size("subset") - 1, F.size("words"), threshold)
    subsets = word_sets.withColumns({"subset": col("words"), "dropped": lit("")})
    for _ in range(_MAX_DROPPED_WORDS):
        subsets = subsets.withColumn("can_shrink", can_shrink).selectExpr(
            *word_sets.columns, _NEXT_SUBSETS_SQL
        )
    return subsets.drop("dropped")


def _match_by_rare_words(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the overlap of long sets that share a signature. Dissimilar pairs are pruned in the join."""
    return _find_candidate_pairs(queries, entries, threshold).selectExpr(
        "words",
        "label",
        "size(entry_words) AS entry_size",
        "size(array_intersect(words, entry_words)) AS shared",
    )


def _find_candidate_pairs(
    queries: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join on signature, keeping pairs that could reach the threshold if it is their rarest shared signature."""
    signatures = materialize(
        _generate_signatures(
            queries.unionByName(entries, allowMissingColumns=True), threshold
        )
    )
    entry_signatures = signatures.filter("label IS NOT NULL").toDF(
        "entry_words", "label", "signature", "entry_room"
    )
    joined = lookup_join(
        signatures.filter("label IS NULL").drop("label"),
        entry_signatures,
        ["signature"],
        "inner",
    )
    max_overlap = least("room", "entry_room")
    return joined.filter(
        _meets_threshold(
            max_overlap,
            F.size("words") + F.size("entry_words") - max_overlap,
            threshold,
        )
    )


def _generate_signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a signature for each word pair that could be the two rarest words shared with a matching set.

    ``room`` is the upper bound on the overlap in that case. Single-word signatures are used for sets
    that could match a set larger than ``_MAX_PAIRED_SIZE``, or match on just one word.
    """
    size = F.size("words")
    min_overlap = col("needed")

    def get_prefix_positions(start: Column, num_matched: int) -> Column:
        return F.filter(
            sequence(lit(0), size - min_overlap + num_matched), lambda pos: pos >= start
        )

    def build_signature(*positions: Column) -> Column:
        words = array(*[get("ranked", pos) for pos in positions])
        return struct(
            xxhash64(words).alias("signature"),
            (len(positions) + size - positions[-1] - 1).alias("room"),
        )

    def build_pair_signatures(first: Column) -> Column:
        return transform(
            get_prefix_positions(first + 1, 1),
            lambda second: build_signature(first, second),
        )

    first_positions = get_prefix_positions(lit(0), 0)
    uses_single_words = (min_overlap == 1) | _meets_threshold(
        size, lit(_MAX_PAIRED_SIZE + 1), threshold
    )
    word_signatures = when(
        uses_single_words, transform(first_positions, lambda pos: build_signature(pos))
    )
    pair_signatures = when(
        size <= _MAX_PAIRED_SIZE,
        flatten(transform(first_positions, build_pair_signatures)),
    )
    occurrences = word_sets.withColumn("word", explode("words"))
    return (
        lookup_join(
            occurrences,
            materialize(occurrences.groupBy("word").count()),
            ["word"],
            "inner",
        )
        .groupBy("words", "label")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("ranked"))
        .withColumn(
            "needed",
            F.ceil(size * threshold.numerator / threshold.denominator).cast("int"),
        )
        .select(
            "words",
            "label",
            inline(flatten(array_compact(array(word_signatures, pair_signatures)))),
        )
    )
