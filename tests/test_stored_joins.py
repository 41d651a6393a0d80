"""Tests for joins to tables that exceed the broadcast threshold. All test data is synthetic."""

import pytest

from starmart.operators.lookup import Lookup, fits_broadcast, join_lookups
from starmart.plans.dimensions import CUSTOMER, PRODUCT
from starmart.plans.facts import add_surrogate_keys
from starmart.storage.scratch import materialize
from tests.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def lines(spark):
    """Return skewed lines (90% on five customers and products) in a session that can broadcast about 20 keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    skewed_df = session.range(4000, numPartitions=1).selectExpr(
        "id", "IF(id % 10 = 0, id, id % 5) AS customer_id"
    )
    return materialize(
        skewed_df.selectExpr(
            "*", "string(nullif(customer_id % 1000, 30)) AS stock_code"
        )
    )


def test_hot_key_rows_get_surrogate_keys_without_shuffle(lines):
    ids_df = lines.sparkSession.range(3000)
    dimension_dfs = {
        PRODUCT: ids_df.filter("id < 900").selectExpr(
            "string(id) AS stock_code", "id + 1 AS producto_key"
        ),
        CUSTOMER: ids_df.selectExpr("id AS customer_id", "id + 2 AS cliente_key"),
    }
    actual_df = add_surrogate_keys(lines, dimension_dfs).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    expected_df = lines.join(dimension_dfs[PRODUCT], "stock_code", "left").join(
        dimension_dfs[CUSTOMER], "customer_id", "left"
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    unshuffled_ids = {
        row_id
        for row_id, partition_id in collect_sorted_rows(actual_df, "id", "task")
        if partition_id == 0
    }
    assert (
        {row_id for row_id in range(4000) if row_id % 10}
        <= unshuffled_ids
        < set(range(4000))
    )


def test_broadcast_includes_all_lookup_rows_for_hot_key(lines):
    lookup_df = lines.sparkSession.range(6000).selectExpr(
        "id % 3000 AS customer_id", "id AS value"
    )
    lookup = Lookup(lookup_df, ["customer_id"])
    assert not lookup.is_small and fits_broadcast(lookup.busiest(lines))
    expected_df = lines.join(lookup_df, "customer_id", "left")
    assert collect_sorted_rows(
        join_lookups(lines, [lookup]), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
