"""Exact co-occurrence counts for frequent item pairs.

``basket_items`` is a materialized DataFrame of distinct ``basket`` and ``item`` rows. Items below
the minimum support are pruned first.

A basket that fits in one chunk has a bounded cost per item. Larger baskets can have quadratic cost,
which is reduced by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item *defers* its
largest baskets, fewer than the minimum support, and no pair is generated from a basket that both
items deferred. A frequent pair is still guaranteed to be generated from another basket, and the
deferred baskets are added to its count afterwards. A basket far larger than the rest generates no pairs.

Pairs far outnumber the input rows and most are infrequent, so they are not shuffled as individual rows.
Items are ranked, and each item's partners in a basket are shuffled as one array of ranks. Its pairs are
then counted and pruned within one task; very frequent items are sharded across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from starmart.operators.lookup import Lookup, join_lookups, lookup_join
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import get_narrowest_integer_type, add_row_numbers
from starmart.operators.ranking import get_top_n_per_group
from starmart.session import estimate_num_partitions
from starmart.storage.scratch import materialize

_MAX_DEFERRED_BASKETS = 32
_ITEMS_PER_TASK = 20_000
_BASKETS_PER_SHARD = 20_000
_ROW_BYTES = 48


def find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Materialize and return the items in at least ``min_support`` baskets, with their count in ``baskets``."""
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    return materialize(counts.filter(col("baskets") >= min_support))


def find_frequent_pairs(
    basket_items: DataFrame,
    frequent_items: DataFrame,
    min_support: int,
    chunk_size: int = 256,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in at least ``min_support`` baskets, with their count in ``baskets``.

    Args:
        basket_items: Materialized, distinct ``basket`` and ``item`` rows.
        frequent_items: The output of ``find_frequent_items`` for ``basket_items``.
        min_support: Minimum number of baskets that must contain a pair.
        chunk_size: Maximum number of items collected from a single basket at once.
    """
    spark = basket_items.sparkSession
    metrics = {
        "entries": F.sum("size"),
        "meetings": expr(f"sum(size * least(size, {chunk_size}) DIV 2)"),
    }
    basket_sizes, metrics = ObservedDataFrame(
        _compute_basket_sizes(basket_items), metrics
    ).materialize()
    entry_count = metrics["entries"] or 0
    estimated_pair_count = metrics["meetings"] or 0
    large_baskets = Lookup(
        basket_sizes.filter(col("size") > chunk_size).select("basket"), ["basket"]
    )
    large_basket_items = _filter_to_frequent_items(
        large_baskets.join(basket_items, "left_semi"), frequent_items
    )
    deferred_baskets = _select_deferred_baskets(
        large_basket_items, min(min_support - 1, _MAX_DEFERRED_BASKETS)
    )
    ranked_items = _rank_items(frequent_items, deferred_baskets)

    entry_lookup = Lookup(
        ranked_items.selectExpr("item", "struct(rank, slack, shards) AS entry"),
        ["item"],
    )
    small_entries = join_lookups(
        large_baskets.join(basket_items, "left_anti"), [entry_lookup]
    ).filter("entry IS NOT NULL")
    large_entries = deferred_baskets.join(
        entry_lookup.join(large_basket_items, "inner"), keys_like=large_basket_items
    )
    large_entries = large_entries.withColumn(
        "is_aside", expr("array_contains(aside, basket) IS TRUE")
    )
    # Set the partition count explicitly: Spark would base it on the input size, before the rows are exploded.
    num_partitions = estimate_num_partitions(
        spark, entry_count, _ITEMS_PER_TASK, entry_count * _ROW_BYTES
    )
    small_pairs = _generate_small_basket_pairs(small_entries, num_partitions)
    large_pairs = _generate_large_basket_pairs(
        large_entries, num_partitions, chunk_size
    )
    num_partitions = estimate_num_partitions(
        spark, entry_count, _ITEMS_PER_TASK, estimated_pair_count * _ROW_BYTES
    )
    candidates = materialize(
        _find_candidate_pairs(
            small_pairs.unionByName(large_pairs), num_partitions, min_support
        )
    )
    pairs = materialize(
        _add_deferred_basket_counts(candidates, ranked_items).filter(
            col("baskets") >= min_support
        )
    )
    return _join_both_items(pairs, ranked_items.select("rank", "item")).selectExpr(
        "least(item, other_item) AS item_a",
        "greatest(item, other_item) AS item_b",
        "baskets",
    )


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _filter_to_frequent_items(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Keep only frequent items, add each basket's ``size`` after filtering, and materialize the result."""
    filtered = materialize(
        lookup_join(basket_items, frequent_items.select("item"), ["item"], "left_semi")
    )
    return materialize(
        lookup_join(filtered, _compute_basket_sizes(filtered), ["basket"], "inner")
    )


def _select_deferred_baskets(
    large_basket_items: DataFrame, max_deferred: int
) -> Lookup:
    """Return a lookup of each item's ``max_deferred`` largest baskets, in the array column ``aside``."""
    largest = get_top_n_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], max_deferred
    )
    return Lookup(
        materialize(largest.groupBy("item").agg(collect_list("basket").alias("aside"))),
        ["item"],
    )


def _rank_items(frequent_items: DataFrame, deferred_baskets: Lookup) -> DataFrame:
    """Rank items by ascending ``slack``, then frequency. Each pair is counted under its lower-ranked item.

    ``slack`` is an item's number of deferred baskets, which bounds how far its pairs can be undercounted.
    """
    item_stats = deferred_baskets.join(frequent_items).selectExpr(
        "*",
        "coalesce(array_size(aside), 0) AS slack",
        f"int(ceil(baskets / {_BASKETS_PER_SHARD})) AS shards",
    )
    ranked_items = add_row_numbers(item_stats, ["slack", "baskets", "item"], "rank")
    return ranked_items.withColumn(
        "rank", col("rank").cast(get_narrowest_integer_type(frequent_items.count()))
    )


def _generate_small_basket_pairs(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Pair each entry with the higher-ranked entries in its basket, so every pair carries the lower slack."""
    return (
        entries.repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .withColumn("ranks", col("entries.rank"))
        .selectExpr("basket", "ranks", "posexplode(entries) AS (index, entry)")
        .filter("index + 1 < size(ranks)")
        .selectExpr(
            "basket", "entry.*", "slice(ranks, index + 2, size(ranks)) AS partners"
        )
    )


def _generate_large_basket_pairs(
    entries: DataFrame, num_partitions: int, chunk_size: int
) -> DataFrame:
    """Generate pairs with a chunked self-join, replicating non-deferred entries to every chunk of their basket."""
    join_keys = ["basket", "chunk"]
    chunk_count = ceil(col("size") / chunk_size)
    all_chunks = explode(sequence(lit(0), chunk_count - 1)).alias("chunk")
    assigned_chunk = pmod(xxhash64("entry"), chunk_count).alias("chunk")
    replicated = entries.filter("NOT is_aside").select(
        "basket", all_chunks, col("entry").alias("visitor")
    )
    chunked = entries.select(
        "basket", assigned_chunk, col("entry").alias("host"), "is_aside"
    )
    return (
        replicated.repartition(num_partitions, *join_keys)
        .join(chunked.repartition(num_partitions, *join_keys), join_keys)
        # Non-deferred entries are on both sides of the join, so avoid counting their pairs twice.
        .filter("is_aside OR visitor < host")
        .selectExpr(
            "basket",
            "least(visitor, host) AS lesser",
            "greatest(visitor, host) AS greater",
        )
        .selectExpr("basket", "lesser.*", "array(greater.rank) AS partners")
    )


def _find_candidate_pairs(
    cooccurrences: DataFrame, num_partitions: int, min_support: int
) -> DataFrame:
    """Return the (``rank``, ``partner``) pairs whose ``baskets`` count plus slack reaches ``min_support``."""
    may_be_frequent = col("baskets") + col("slack") >= min_support
    return (
        cooccurrences.withColumn("shard", pmod(F.hash("basket"), "shards"))
        .drop("basket")
        .repartition(num_partitions, "rank", "shard")
        .withColumn("partner", explode_outer("partners"))
        .groupBy("rank", "shard", "shards", "slack", "partner")
        .agg(count("*").alias("baskets"))
        .filter(may_be_frequent | (col("shards") > 1))
        .groupBy("rank", "slack", "partner")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(may_be_frequent)
        .drop("slack")
    )


def _join_both_items(pairs: DataFrame, values_by_rank: DataFrame) -> DataFrame:
    """Look up the single value column for both items of materialized ``pairs``, prefixing one with ``other_``."""
    lookup = Lookup(values_by_rank, ["rank"])
    swap_exprs = {"rank": col("partner"), "partner": col("rank")}
    value_col = values_by_rank.columns[-1]
    swapped = (
        lookup.join(pairs)
        .withColumnRenamed(value_col, f"other_{value_col}")
        .withColumns(swap_exprs)
    )
    return lookup.join(swapped, keys_like=pairs.withColumns(swap_exprs))


def _add_deferred_basket_counts(
    candidates: DataFrame, ranked_items: DataFrame
) -> DataFrame:
    """Add the baskets deferred by both items to each pair's count."""
    return _join_both_items(
        candidates, ranked_items.filter("slack > 0").select("rank", "aside")
    ).selectExpr(
        "rank",
        "partner",
        "baskets + coalesce(array_size(array_intersect(aside, other_aside)), 0) AS baskets",
    )
