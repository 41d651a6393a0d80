"""Compare the relational operators with brute-force results, with hot keys split across partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from starmart.operators.asof import asof_join
from starmart.operators.lookup import Lookup, fits_broadcast
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import add_row_numbers, add_running_aggregates
from starmart.operators.ranking import (
    get_latest_per_key,
    get_latest_state_per_key,
    compute_lower_median,
)
from starmart.session import create_local_dataframe
from tests.rows import collect_sorted_rows

SKEWED_KEYS = ["hot"] * 8 + ["a", "b", "z", None]


def test_rows_are_numbered_without_gaps_across_partitions(spread_spark):
    codes = [str(number) for number in random.Random(1).sample(range(10**6), 500)] + [
        "B",
        "a",
        "é",
        "😀",
        "～",
    ]
    numbered_df = add_row_numbers(
        create_local_dataframe(spread_spark, zip(codes), "code string"),
        ["code"],
        "key",
        after=2**40,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "key", "code") == list(
        enumerate(sorted(codes), 2**40 + 1)
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        add_row_numbers(
            create_local_dataframe(spark, [], "code string"), ["code"], "key"
        ).collect()
        == []
    )


def test_running_aggregates_carry_over_between_partitions(spread_spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None, *range(-5, 900)]))
        for position in range(400)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        values_by_key[key] += [] if value is None else [value]
        expected.append(
            (
                position,
                sum(values_by_key[key]) if values_by_key[key] else None,
                max(values_by_key[key], default=None),
            )
        )

    df = create_local_dataframe(
        spread_spark, rows, "key string, position int, value int"
    )
    result_df = add_running_aggregates(
        df,
        ["key"],
        ["position"],
        {"total": (F.sum, col("value")), "peak": (F.max, col("value"))},
    )
    assert collect_sorted_rows(result_df, "position", "total", "peak") == expected


def test_asof_join_matches_latest_state_at_or_before_each_row(spread_spark):
    rng = random.Random(3)
    times = [None, *range(30)]
    rows = [
        (row_id, rng.choice(SKEWED_KEYS), rng.choice(times)) for row_id in range(300)
    ]
    history = [
        (state_id, rng.choice(SKEWED_KEYS), rng.choice(times)) for state_id in range(25)
    ]

    def get_latest_state_id(key, time):
        candidates = [
            (valid_from, state_id)
            for state_id, state_key, valid_from in history
            if None not in (key, time, valid_from) and state_key == key
        ]
        return max(
            [state for state in candidates if state[0] <= time], default=(None, None)
        )[1]

    joined_df = asof_join(
        create_local_dataframe(spread_spark, rows, "row_id int, key string, time int"),
        create_local_dataframe(
            spread_spark, history, "state_id int, key string, since int"
        ),
        on=["key"],
        time="time",
        history_order=["since", "state_id"],
        name="state",
    )
    assert collect_sorted_rows(joined_df, "row_id", "state.state_id") == [
        (row_id, get_latest_state_id(key, time)) for row_id, key, time in rows
    ]


def test_lower_median_is_exact(spread_spark):
    rng = random.Random(4)
    groups = {
        "hot": [rng.randrange(200) for _ in range(600)],
        "pair": [9, 1],
        "one": [5],
        "same": [7, 7, 7],
    }
    df = create_local_dataframe(
        spread_spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    medians = dict(compute_lower_median(df, ["key"], "value", "median").collect())
    assert medians == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


def test_latest_per_key_preserves_null_in_latest_row(spark):
    df = create_local_dataframe(
        spark,
        [("a", 2, None), ("a", 1, "old"), ("b", 3, "only")],
        "key string, position int, name string",
    )
    assert collect_sorted_rows(
        get_latest_per_key(df, ["key"], ["position"], ["name"])
    ) == [("a", None), ("b", "only")]


@pytest.mark.parametrize("order", [["position"], ["batch", "position"]])
def test_latest_state_per_key_handles_recurring_states(spread_spark, order):
    rng = random.Random(5)
    rows = [
        (rng.choice(SKEWED_KEYS), pos // 50, pos, rng.choice([None, "old", "new"]))
        for pos in range(300)
    ]
    expected = {key: name for key, _, _, name in rows}
    df = create_local_dataframe(
        spread_spark,
        rng.sample(rows, len(rows)),
        "key string, batch int, position int, name string",
    )
    assert (
        dict(get_latest_state_per_key(df, ["key"], order, ["name"]).collect())
        == expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spread_spark, how):
    skewed_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 700)
    skewed_df = spread_spark.range(0, 9000, 1, 8).withColumn("key", skewed_key)
    lookup_df = spread_spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = Lookup(lookup_df, ["key"]).join(skewed_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    if how != "left_anti":
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in joined_df.select(
                        "key", spark_partition_id()
                    ).collect()
                    if key == 7
                }
            )
            > 1
        )


def test_broadcast_size_estimate_uses_uncompressed_string_size(spark):
    keys_df = spark.range(10_000)
    assert fits_broadcast(keys_df)
    assert not fits_broadcast(keys_df.withColumn("text", repeat(lit("x"), 10_000)))


def test_observed_metrics_are_available_for_empty_result(spark):
    empty_df = spark.range(10).filter("id * id < 0").groupBy("id").count()
    observed = ObservedDataFrame(empty_df, {"rows": count("*"), "top": F.max("id")})
    observed.rows.repartition("count").groupBy("count").count().collect()
    assert observed.figures() == {"rows": 0, "top": None}
