"""Market basket analysis. A basket is the set of products purchased on one invoice."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_divide

from starmart.operators import itemsets
from starmart.operators.graphs import page_rank
from starmart.operators.lookup import Lookup
from starmart.operators.pairs import find_frequent_items, find_frequent_pairs
from starmart.storage.scratch import materialize


def build_basket_items(purchases: DataFrame) -> DataFrame:
    """Materialize the distinct (basket, item) rows that the other functions in this module take as input."""
    return materialize(
        purchases.selectExpr("invoice_no AS basket", "stock_code AS item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def compute_pair_affinity(basket_items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_baskets`` baskets."""
    items = find_frequent_items(basket_items, min_baskets)
    pairs = materialized_pairs = materialize(
        find_frequent_pairs(basket_items, items, min_baskets)
    )
    support_lookup = Lookup(items.withColumnRenamed("baskets", "support"), ["item"])
    for side in ("a", "b"):
        rename_map = {f"item_{side}": "item"}
        pairs = support_lookup.join(
            pairs.withColumnsRenamed(rename_map),
            keys_like=materialized_pairs.withColumnsRenamed(rename_map),
        )
        pairs = pairs.withColumnsRenamed(
            {"item": f"code_{side}", "support": f"baskets_{side}"}
        )
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("baskets", "baskets_a", "baskets_b")
    )
    return pairs.select(
        "code_a",
        "code_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * _count_baskets(basket_items) / (count_a * count_b)).alias("lift"),
    )


def find_frequent_product_sets(
    basket_items: DataFrame,
    min_baskets: int = 25,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find product sets that occur in at least ``min_baskets`` baskets and a ``min_support`` fraction of all baskets."""
    basket_count = _count_baskets(basket_items)
    return itemsets.find_frequent_itemsets(
        basket_items, max(min_baskets, ceil(basket_count * min_support))
    ).select(
        col("items").alias("codes"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def compute_centrality(
    basket_items: DataFrame, min_baskets: int = 5, iterations: int = 20
) -> DataFrame:
    """Compute product PageRank on the graph of frequent pairs, weighting each edge by its basket count."""
    pairs = find_frequent_pairs(
        basket_items, find_frequent_items(basket_items, min_baskets), min_baskets
    )
    return page_rank(materialize(pairs.toDF("a", "b", "weight")), iterations).toDF(
        "stock_code", "neighbours", "score"
    )
