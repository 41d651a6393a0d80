"""Algorithms on undirected graphs, represented as edge lists with columns ``a`` and ``b``."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starmart.operators.lookup import Lookup, lookup_join
from starmart.operators.metrics import ObservedDataFrame
from starmart.session import estimate_num_partitions
from starmart.storage.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *attribute_cols
    )


def _join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join a materialized node table to both endpoints of each edge, adding its columns as ``a_*`` and ``b_*``."""
    node_lookup = Lookup(nodes, ["node"])
    enriched = edges
    for endpoint in ("a", "b"):
        joined = node_lookup.join(
            enriched.withColumn("node", col(endpoint)),
            keys_like=edges.withColumn("node", col(endpoint)),
        )
        enriched = joined.drop("node").withColumnsRenamed(
            {name: f"{endpoint}_{name}" for name in nodes.columns}
        )
    return enriched


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` with a representative node of its connected ``component``.

    The graph is contracted until no edges remain: each node merges into the minimum of itself and
    its neighbours. Every other pass orders nodes by a new hash, which makes the number of
    passes logarithmic even for a long chain (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_find_min_neighbours(edges, pass_no=len(mappings)))
        edges = _contract_edges(edges, mappings[-1])

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each ``node`` to the node it merges into in this pass, returned as ``component``."""

    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(pass_no), endpoint) if pass_no % 2 else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    min_node = F.min(least(sort_key("a"), sort_key("b")))["node"]
    return materialize(
        _symmetrise_edges(edges)
        .groupBy(col("a").alias("node"))
        .agg(min_node.alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, dropping self-loops and duplicate edges."""
    component_cols = ["a_component", "b_component"]
    relabelled = _join_node_attributes(edges, mapping).select(
        least(*component_cols).alias("a"), greatest(*component_cols).alias("b")
    )
    return materialize(relabelled.filter("a != b").distinct())


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_shard: int = 50_000,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` from materialized edges with a ``weight``.

    The edges are partitioned once and only the scores are shuffled between iterations. The shards form a
    square grid (2D partitioning), where an edge's source determines the row and its destination the column.
    Each node therefore exchanges scores with one row and one column instead of with every shard, and the
    edges of a high-degree node are spread across them.
    """
    directed_edges = _symmetrise_edges(edges)
    nodes = directed_edges.groupBy(col("a").alias("node")).agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes, counts = ObservedDataFrame(
        nodes, {"nodes": count("*"), "arcs": F.sum("degree")}
    ).materialize()
    uniform_score = 1 / max(counts["nodes"], 1)
    grid_size = (
        isqrt(
            estimate_num_partitions(
                edges.sparkSession, counts["arcs"] or 0, edges_per_shard
            )
            - 1
        )
        + 1
    )

    def grid_index(endpoint: str) -> Column:
        return pmod(F.hash(endpoint), lit(grid_size))

    sharded_edges = directed_edges.select(
        "a",
        (grid_index("a") * grid_size + grid_index("b")).alias("shard"),
        col("b").alias("node"),
        "weight",
    )
    sharded_edges = sharded_edges.repartitionById(
        grid_size * grid_size, "shard"
    ).persist()
    try:
        # The planner only knows a cached table's partitioning once the cache is populated.
        sharded_edges.count()
        scores = nodes.withColumn("score", lit(uniform_score))
        row_shards = explode(
            sequence(
                grid_index("a") * grid_size, grid_index("a") * grid_size + grid_size - 1
            )
        ).alias("shard")
        score_per_weight = (col("score") / col("strength")).alias("share")
        next_score = (
            (1 - damping) * uniform_score
            + damping * F.sum(col("share") * col("weight"))
        ).alias("score")
        for iteration in range(1, iterations + 1):
            messages = scores.withColumnRenamed("node", "a").select(
                "a", row_shards, score_per_weight
            )
            # Build the hash join on the scores so the edges are not shuffled, sorted or broadcast.
            contributions = sharded_edges.join(
                messages.repartitionById(grid_size * grid_size, "shard").hint(
                    "shuffle_hash"
                ),
                ["shard", "a"],
            )
            scores = contributions.groupBy("node").agg(
                count("*").alias("degree"),
                F.sum("weight").alias("strength"),
                next_score,
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
        return scores.drop("strength")
    finally:
        sharded_edges.unpersist()
