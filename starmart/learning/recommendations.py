"""Recommend products that a customer has not purchased yet.

The model is a set of association rules. Customers are joined only to the rules for products they bought,
so scoring scales with the number of purchases; matrix factorisation would score every customer-product pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from starmart.learning.outcome import ModelResult
from starmart.mining.baskets import build_basket_items, compute_pair_affinity
from starmart.operators.lookup import Lookup, lookup_join
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import get_narrowest_integer_type, add_row_numbers
from starmart.operators.ranking import get_top_n_per_group
from starmart.plans.enrichment import (
    has_product,
    is_purchase,
    filter_registered_customers,
)
from starmart.session import map_concurrently, run_concurrently, estimate_num_partitions
from starmart.storage.scratch import materialize

# An association rule must meet both thresholds to be used.
MIN_CONFIDENCE = 0.05
MIN_LIFT = 3

_PURCHASE_KEYS = ["customer_id", "stock_code"]
_RANKS_PER_BLOCK = 10_000
_VOTERS_PER_TASK = 20_000
_VOTE_BYTES = 48


def recommend_products(
    lines: DataFrame, size: int = 10, held_out_days: int = 90
) -> ModelResult:
    """Recommend ``size`` new products per customer, holding out the last ``held_out_days`` to count hits.

    If the rules yield too few candidates, the list is padded with the most popular products. The
    baseline recommends by popularity alone.
    """
    spark = lines.sparkSession
    purchases = filter_registered_customers(
        lines.filter(is_purchase() & has_product())
    ).select(*_PURCHASE_KEYS, "invoice_no", "fecha")
    purchases, stats = ObservedDataFrame(
        purchases, {"today": F.max("fecha")}
    ).materialize()
    is_held_out = datediff(lit(stats["today"]), "fecha") < held_out_days
    training = purchases.filter(~is_held_out)
    bought = materialize(
        training.groupBy(*_PURCHASE_KEYS).agg(count("*").alias("times"))
    )

    rules, popular = run_concurrently(
        spark,
        lambda: _mine_association_rules(training),
        lambda: _get_popular_unpurchased(bought, size),
    )
    scores = _score_candidates(bought, rules, popular, size)
    recommendations = get_top_n_per_group(
        scores, ["customer_id"], [desc("score"), "stock_code"], size
    )
    recommendations = materialize(
        recommendations.select("customer_id", "rank_no", "stock_code", "score")
    )

    held_out = purchases.filter(is_held_out).select(*_PURCHASE_KEYS).distinct()
    hits = map_concurrently(
        spark,
        lambda df: df.join(held_out, _PURCHASE_KEYS).count(),
        [recommendations, popular],
    )
    return ModelResult(recommendations, dict(zip(("hits", "baseline_hits"), hits)))


def _score_candidates(
    bought: DataFrame, rules: DataFrame, popular: DataFrame, size: int
) -> DataFrame:
    """Score unpurchased products, returning at least each customer's top ``size`` candidates.

    Each purchase adds a weighted vote for its rules' consequents. Popularity adds less than the weakest rule.
    Votes far outnumber purchases, so they are shuffled as arrays of product ids, then exploded, summed and ranked.
    """
    products = add_row_numbers(
        bought.groupBy("stock_code").agg(count("*").alias("buyers")),
        ["stock_code"],
        "product",
    )
    products = products.withColumn(
        "product", col("product").cast(get_narrowest_integer_type(products.count()))
    )
    product_ids = Lookup(products.drop("buyers"), ["stock_code"])
    workload = {
        "voters": F.sum("buyers"),
        "votes": expr("sum(buyers * size(products))"),
    }
    rules_by_product, workload = ObservedDataFrame(
        _group_rules_by_product(products, product_ids, rules), workload
    ).materialize()
    votes = lookup_join(bought, rules_by_product, ["stock_code"], "inner").selectExpr(
        "customer_id", "double(times) AS weight", "support", "products", "shared"
    )
    fallback_votes = product_ids.join(popular, "inner").select(
        "customer_id",
        MIN_CONFIDENCE / (col("popularity") + 1),
        lit(1),
        array("product"),
        array(lit(1)),
    )
    num_partitions = estimate_num_partitions(
        bought.sparkSession,
        workload["voters"] or 0,
        _VOTERS_PER_TASK,
        (workload["votes"] or 0) * _VOTE_BYTES,
    )
    scores = (
        _shard_skewed_customers(votes.union(fallback_votes), bought)
        .repartition(num_partitions, "customer_id", "shard")
        .selectExpr(
            "*", "inline_outer(arrays_zip(products, shared)) AS (product, baskets)"
        )
        .groupBy("customer_id", "shard", "product")
        .agg(
            expr("sum(weight * (baskets / support)) AS score"),
            bool_or(isnull("baskets")).alias("is_bought"),
        )
        .filter("NOT is_bought")
    )
    top_per_shard = materialize(
        get_top_n_per_group(
            scores, ["customer_id", "shard"], [desc("score"), "product"], size
        )
    )
    return lookup_join(top_per_shard, product_ids.table, ["product"], "inner").select(
        *_PURCHASE_KEYS, "score"
    )


def _group_rules_by_product(
    products: DataFrame, product_ids: Lookup, rules: DataFrame
) -> DataFrame:
    """Collect each product's consequents into ``products`` and their co-occurrence counts into ``shared``.

    The product itself is appended without a count, which excludes it for customers who already bought it.
    """
    consequents = rules.selectExpr(
        "stock_code AS source", "suggestion AS stock_code", "baskets", "support"
    )
    grouped = product_ids.join(consequents, "inner").groupBy(
        col("source").alias("stock_code"), "support"
    )
    grouped = grouped.agg(
        sort_array(collect_list(struct("baskets", "product"))).alias("rules")
    )
    return products.join(grouped, "stock_code", "left").selectExpr(
        "stock_code",
        "buyers",
        "support",
        "array_append(coalesce(rules.product, array()), product) AS products",
        "coalesce(rules.baskets, array()) AS shared",
    )


def _shard_skewed_customers(votes: DataFrame, bought: DataFrame) -> DataFrame:
    """Add a ``shard`` column that splits votes by product id for customers too large for one task."""
    shard_counts = bought.groupBy("customer_id").agg(
        ceil(count("*") / _VOTERS_PER_TASK).alias("shards")
    )
    shard_expr = """inline_outer(IF(shards IS NULL,
        array(struct(0L AS shard, products, shared)),
        zip_with(products, shared, (product, baskets) ->
            struct(product % shards AS shard, array(product) AS products, array(baskets) AS shared))))"""
    skewed_customers = Lookup(
        materialize(shard_counts.filter("shards > 1")), ["customer_id"]
    )
    return skewed_customers.join(votes, keys_like=bought).selectExpr(
        "customer_id", "weight", "support", shard_expr
    )


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Mine rules from ``stock_code`` to ``suggestion``. A rule's confidence is ``baskets / support``."""
    both_directions = """inline(array(
        struct(code_a AS stock_code, code_b AS suggestion, baskets, baskets_a AS support),
        struct(code_b AS stock_code, code_a AS suggestion, baskets, baskets_b AS support)))"""
    pairs = compute_pair_affinity(build_basket_items(purchases)).filter(
        col("lift") >= MIN_LIFT
    )
    return materialize(
        pairs.selectExpr(both_directions).filter(
            col("baskets") / col("support") >= MIN_CONFIDENCE
        )
    )


def _get_popular_unpurchased(bought: DataFrame, size: int) -> DataFrame:
    """Return each customer's top ``size`` unpurchased products by number of buyers.

    For a customer with n products these lie within the first n + ``size`` ranks, so only those are checked.
    """
    buyer_counts = bought.groupBy("stock_code").count()
    ranks = add_row_numbers(
        buyer_counts, [desc("count"), "stock_code"], "popularity"
    ).drop("count")
    search_depths = bought.groupBy("customer_id").agg(
        (count("*") + size).alias("depth")
    )
    blocks = search_depths.withColumn(
        "start", expr(f"explode(sequence(1, depth, {_RANKS_PER_BLOCK}))")
    )
    candidates = blocks.repartition("customer_id", "start").selectExpr(
        "customer_id",
        f"explode(sequence(start, least(depth, start + {_RANKS_PER_BLOCK} - 1))) AS popularity",
    )
    unpurchased = lookup_join(candidates, ranks, ["popularity"], "inner").join(
        bought, _PURCHASE_KEYS, "left_anti"
    )
    return materialize(
        get_top_n_per_group(unpurchased, ["customer_id"], ["popularity"], size)
    )
