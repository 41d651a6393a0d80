"""Exact mining of frequent itemsets of any size.

Itemsets grow by one item per pass. A *projection* represents the baskets that contain a frequent ``prefix``,
and its ``tail`` lists their later items that could extend it. All counting uses partial
aggregation, whereas Spark's FP-growth would build the tree for all of an item's baskets in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    sort_array,
)

from starmart.operators.lookup import lookup_join
from starmart.operators.pairs import find_frequent_items, find_frequent_pairs
from starmart.storage.scratch import materialize


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets in at least ``min_baskets`` baskets, as sorted ``items`` with a ``baskets`` count.

    ``basket_items`` must be materialized, distinct rows of ``basket`` and ``item``. Only items that
    appear in a frequent pair are collected per basket. If ``min_baskets`` is a fraction s of all baskets,
    there are at most (mean basket size) / s such items, regardless of data volume.
    """
    items = find_frequent_items(basket_items, min_baskets)
    pairs = find_frequent_pairs(basket_items, items, min_baskets)
    levels = [
        items.selectExpr("array(item) AS items", "baskets"),
        materialize(pairs.selectExpr("array(item_a, item_b) AS items", "baskets")),
    ]
    paired_items = levels[-1].select(explode("items").alias("item")).distinct()
    baskets = lookup_join(basket_items, paired_items, ["item"], "left_semi").groupBy(
        "basket"
    )
    baskets = baskets.agg(sort_array(collect_list("item")).alias("tail"))
    projections = _extend_prefixes(
        baskets.selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1 AS baskets")
    )

    while not levels[-1].isEmpty():
        projections = _extend_prefixes(
            materialize(_prune_infrequent(projections, levels[-1]))
        )
        levels.append(
            materialize(
                _count_extensions(projections).filter(col("baskets") >= min_baskets)
            )
        )
    return reduce(DataFrame.unionByName, levels)


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, keeping the items after it as the new tail."""
    exploded = projections.selectExpr("*", "posexplode(tail) AS (index, item)").filter(
        "index < size(tail) - 1"
    )
    return exploded.selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, index + 2, size(tail)) AS tail",
        "baskets",
    )


def _prune_infrequent(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the tail items that form a frequent itemset with the prefix, and merge identical projections."""
    by_prefix = frequent_itemsets.groupBy(
        expr("slice(items, 1, size(items) - 1)").alias("prefix")
    )
    extensions = by_prefix.agg(
        collect_list(element_at("items", -1)).alias("extensions")
    )
    return (
        lookup_join(projections, extensions, ["prefix"], "inner")
        .withColumn("tail", array_intersect("tail", "extensions"))
        .filter("size(tail) > 1")
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_extensions(projections: DataFrame) -> DataFrame:
    """Count the baskets for each candidate itemset formed from a prefix and one of its tail items."""
    exploded = projections.withColumn("item", explode("tail"))
    return exploded.groupBy(expr("array_append(prefix, item)").alias("items")).agg(
        F.sum("baskets").alias("baskets")
    )
