"""Compare the itemset, graph and similarity operators with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starmart.operators import graphs, itemsets
from starmart.operators.pairs import find_frequent_items, find_frequent_pairs
from starmart.operators.similarity import _find_candidate_pairs, find_best_matches
from starmart.session import create_local_dataframe
from tests.rows import collect_sorted_rows


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_local_dataframe(spark, rows, "basket string, item string")


def count_frequent_itemsets(baskets, sizes, min_baskets) -> dict:
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    return {items: count for items, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_pair_counts_are_exact_with_many_oversized_baskets(spread_spark, min_baskets):
    rng = random.Random(5)
    items = [f"i{i}" for i in range(40)]
    baskets = [
        items,
        *(rng.sample(items, rng.choice([1, 2, 3, 4, 5, 9, 17])) for _ in range(60)),
    ]
    basket_items_df = create_basket_items_df(spread_spark, baskets)
    pairs_df = find_frequent_pairs(
        basket_items_df,
        find_frequent_items(basket_items_df, min_baskets),
        min_baskets,
        chunk_size=4,
    )
    assert {
        (a, b): count for a, b, count in pairs_df.collect()
    } == count_frequent_itemsets(baskets, [2], min_baskets)


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [rng.sample("abcdefgh", rng.randint(1, 5)) for _ in range(60)] + [
        list("bcdeh")
    ] * 5
    actual = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 5
    ).collect()
    assert {tuple(items): count for items, count in actual} == count_frequent_itemsets(
        baskets, range(1, 9), 5
    )


def test_connected_components_converges_on_long_chain(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("hub", f"leaf{i}") for i in range(20)]
    components_df = graphs.connected_components(
        create_local_dataframe(
            spark, chain + star + star + [("x", "x")], "a string, b string"
        )
    )
    sizes = Counter(component for _, component in components_df.collect())
    assert sorted(sizes.values()) == [1, 21, 61]


def test_page_rank_matches_reference_when_hub_is_sharded(spread_spark):
    edges = [("hub", f"n{i}", i + 1) for i in range(9)] + [
        ("n1", "n2", 30),
        ("x", "y", 2),
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    weighted_degree = {
        node: sum(weight for a, _, weight in directed_edges if a == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(3):
        contributions = {
            node: sum(
                scores[a] * weight / weighted_degree[a]
                for a, b, weight in directed_edges
                if b == node
            )
            for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }

    ranks_df = graphs.page_rank(
        create_local_dataframe(spread_spark, edges, "a string, b string, weight int"),
        3,
        edges_per_shard=2,
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(scores)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_best_matches_equal_brute_force_jaccard_search(spark, threshold):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(22)]
    entries = [
        (sorted(rng.sample(words, rng.randint(0, 18))), f"e{i:03}") for i in range(150)
    ]
    queries = {
        tuple(sorted(set(entry) ^ set(rng.sample(words, rng.randint(0, 4)))))
        for entry, _ in entries
    }

    expected = {}
    for query in filter(None, queries):
        neg_similarity, label = min(
            (-Fraction(len({*query} & {*entry}), len({*query, *entry})), label)
            for entry, label in entries
        )
        if -neg_similarity >= threshold:
            expected[query] = (label, float(-neg_similarity))

    matches_df = find_best_matches(
        create_local_dataframe(spark, zip(queries), "words array<string>"),
        create_local_dataframe(spark, entries, "words array<string>, label string"),
        threshold,
    )
    assert {
        tuple(row.words): (row.label, row.similarity) for row in matches_df.collect()
    } == expected


def test_candidate_pruning_is_selective_on_small_vocabulary_and_keeps_large_sets(
    spread_spark,
):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    word_sets = [sorted(rng.sample(words, 12)) for _ in range(2000)]
    queries_df = create_local_dataframe(
        spread_spark,
        zip([*word_sets[:1000], sorted(words[:60])]),
        "words array<string>",
    )
    entries = [
        *zip(word_sets[1000:], map(str, range(1000))),
        (sorted(words[:70]), "long"),
    ]
    candidates_df = _find_candidate_pairs(
        queries_df,
        create_local_dataframe(
            spread_spark, entries, "words array<string>, label string"
        ),
        Fraction(3, 4),
    )
    labels = [row.label for row in candidates_df.select("label").collect()]
    assert "long" in labels and len(labels) < 5000


def test_baskets_are_joined_to_items_only_once(spread_spark, written_plans):
    baskets = [list("abc")] * 3 + [list("abdefgh"), list("acijklm"), list("bz")]
    basket_items_df = create_basket_items_df(spread_spark, baskets)
    pairs_df = find_frequent_pairs(
        basket_items_df, find_frequent_items(basket_items_df, 3), 3, chunk_size=4
    )
    assert {
        (a, b): count for a, b, count in pairs_df.collect()
    } == count_frequent_itemsets(baskets, [2], 3)
    [metrics_plan] = [plan for plan in written_plans if "CollectMetrics" in plan]
    assert "Join" not in metrics_plan
