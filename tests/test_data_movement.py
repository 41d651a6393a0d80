"""Jobs avoid unnecessary data movement without changing their results. All test data is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest

from starmart.functions.fingerprints import row_hash
from starmart.learning import recommendations
from starmart.operators.graphs import page_rank
from starmart.operators.pairs import find_frequent_items, find_frequent_pairs
from starmart.quality.lines import find_duplicate_lines
from starmart.session import create_local_dataframe, estimate_num_partitions
from starmart.sources.tables import CATALOG_SCHEMA
from starmart.storage.snapshot import Snapshot
from starmart.streaming.landing import STAGING_TABLE, stage_arriving_files
from tests.export_files import RECORD, build_csv, create_landing_area
from tests.rows import create_enriched_df, make_line, create_raw_df, collect_sorted_rows
from tests.sessions import create_shuffle_session


def run_streaming_job(spark, data_dir, job, plans):
    """Return a streaming job's result for a purchase, its cancellation and a later sale, asserting that no shuffle is keyed on description."""
    lines = [
        make_line(),
        make_line(invoiceno="C1", quantity="-1"),
        make_line(invoiceno="2", invoicedate="2/5/2024 10:00"),
    ]
    create_raw_df(spark, lines).coalesce(1).write.parquet(
        f"{data_dir}/invoice_lines.parquet"
    )
    create_local_dataframe(spark, [("A1", "MUG", None)], CATALOG_SCHEMA).write.parquet(
        f"{data_dir}/product_catalog.parquet"
    )
    result = job(create_shuffle_session(spark, 2), str(data_dir))
    assert not re.search(r"Exchange hashpartitioning\(.*description", "".join(plans))
    return result


def test_partition_count_scales_with_data_size(spark):
    assert [
        estimate_num_partitions(spark, 10**9, 1000, gigabytes << 30)
        for gigabytes in (0, 1, 10)
    ] == [8, 17, 161]


@pytest.mark.parametrize("voters_per_task", [3, 1000])
def test_candidate_scores_match_brute_force_for_any_purchase_history_size(
    spread_spark, monkeypatch, voters_per_task
):
    monkeypatch.setattr(recommendations, "_VOTERS_PER_TASK", voters_per_task)
    rng, codes = random.Random(1), "ABCDEFGHIJKL"
    purchase_counts = {
        (customer, code): rng.randint(1, 3)
        for customer in range(1, 9)
        for code in rng.sample(codes, customer)
    }
    purchase_counts |= {(9, code): 1 for code in codes}
    rules = [
        (a, b, rng.randint(1, 16), 16)
        for a, b in rng.sample(list(permutations(codes[1:], 2)), 40)
    ]
    scores = Counter(
        {
            (customer, "A"): recommendations.MIN_CONFIDENCE / 2
            for customer in range(1, 10)
        }
    )
    for (customer, code), count in purchase_counts.items():
        scores.update(
            {
                (customer, b): count * pair_count / support
                for a, b, pair_count, support in rules
                if a == code
            }
        )
    expected = sorted(
        (key[0], -score, key[1])
        for key, score in scores.items()
        if key not in purchase_counts
    )

    key_schema = "customer_id bigint, stock_code string"
    candidates_df = recommendations._score_candidates(
        create_local_dataframe(
            spread_spark,
            [(*key, purchase_counts[key]) for key in purchase_counts],
            f"{key_schema}, times bigint",
        ),
        create_local_dataframe(
            spread_spark,
            rules,
            "stock_code string, suggestion string, baskets bigint, support bigint",
        ),
        create_local_dataframe(
            spread_spark,
            [(customer, "A", 1) for customer in range(1, 10)],
            f"{key_schema}, popularity bigint",
        ),
        size=5,
    )
    actual = sorted(
        (customer, -score, code) for customer, code, score in candidates_df.collect()
    )
    for customer in range(1, 10):
        assert [row for row in actual if row[0] == customer][:5] == [
            row for row in expected if row[0] == customer
        ][:5]


LAYOUTS = {
    "files in any order": [
        (None, pos)
        for start in (1000, 3000, 0, 2000)
        for pos in range(start, start + 99)
        if pos % 7
    ],
    "sparse": [(1, pos**3) for pos in range(-200, 200)],
    "partly mixed": [(None, pos) for pos in range(99)]
    + [(1, 3), (1, 9), (1, 5), (1, 9)]
    + [(2, pos) for pos in range(99)],
    "shuffled": [(pos % 3, pos * 7919 % 401) for pos in range(400)],
    "extremes": [
        (1, 0),
        (1, -(2**63)),
        (1, None),
        (1, 2**63 - 1),
        (None, 4),
        (None, None),
    ],
    "empty": [],
}


def test_page_rank_shuffles_scores_to_shard_grid_without_reshuffling_edges(
    spread_spark, written_plans
):
    edges_df = create_local_dataframe(
        spread_spark,
        [(a, b, 1) for a, b in combinations(range(20), 2)],
        "a int, b int, weight int",
    )
    ranks_df = page_rank(edges_df, iterations=1, edges_per_shard=10)
    assert collect_sorted_rows(ranks_df) == [
        (node, 19, pytest.approx(1 / 20)) for node in range(20)
    ]
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", written_plans[-1])) == {
        "node"
    }


def test_streaming_file_listing_uses_fewer_tasks_than_folders(spark, tmp_path):
    sc = spark.sparkContext
    num_folders = spark.sparkContext.defaultParallelism + 40
    root = create_landing_area(
        tmp_path / "landing",
        {f"{i}/a.csv": build_csv(RECORD) for i in range(num_folders)},
    )
    tracker = sc.statusTracker()
    path = str(tmp_path / "tables")
    previous_job_ids = set(tracker.getJobIdsForGroup())
    query = stage_arriving_files(spark, root, path).catch_up()
    job_ids = {
        *tracker.getJobIdsForGroup(),
        *tracker.getJobIdsForGroup(str(query.runId)),
    } - previous_job_ids
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_folders
    assert Snapshot(spark, path).read(STAGING_TABLE).count() == num_folders


def test_pair_counts_are_exact_when_hot_item_is_sharded(spread_spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.pairs._BASKETS_PER_SHARD", 8)
    rng = random.Random(2)
    baskets = [
        ["z", *rng.sample("abcdefghijklmnop", rng.randint(1, 6))] for _ in range(40)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_local_dataframe(
        spread_spark, rows, "basket int, item string"
    )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(
        basket_items_df, find_frequent_items(basket_items_df, 3), 3, chunk_size=5
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


@pytest.mark.parametrize("hash_values", [1, 2**60])
def test_duplicate_detection_is_exact_despite_hash_collisions(
    spread_spark, monkeypatch, hash_values
):
    monkeypatch.setattr(
        "starmart.quality.lines.row_hash",
        lambda columns: row_hash(columns) % hash_values,
    )
    lines = [
        make_line(),
        make_line(stockcode=None),
        make_line(quantity="1.0"),
        make_line(stockcode=None),
        make_line(country="Spain"),
    ]
    duplicates_df = find_duplicate_lines(
        create_enriched_df(spread_spark, lines + [make_line(invoiceno="7")] * 500)
    )
    assert collect_sorted_rows(duplicates_df, "first_pos", "last_pos", "copies") == [
        (1, 3, 2),
        (2, 4, 2),
        (6, 505, 500),
    ]
