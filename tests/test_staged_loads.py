"""Tests that a load is staged and aggregated once, however often it is written. All test data is synthetic."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from starmart.functions.fingerprints import fingerprint
from starmart.operators.lookup import Lookup, fits_broadcast, find_hot_key_hashes
from starmart.operators.ordering import add_row_numbers
from starmart.plans.dimensions import DIMENSIONS, SOURCE_ORDER
from starmart.plans.facts import FACT_COLUMNS, FACT_KEY, FACT_TABLE
from starmart.storage.scratch import materialize
from tests.rows import (
    make_feed_row,
    create_enriched_df,
    create_feed_df,
    make_line,
    create_raw_df,
    collect_sorted_rows,
)

EDGE_CASE_LINES = [
    *[make_line()] * 30,
    *[make_line(stockcode=None, customerid=f"{i}") for i in range(10)],
    *[
        make_line(
            stockcode=f"B{i}", description=None, invoicedate=f"2/{i + 1}/2024 9:0{i}"
        )
        for i in range(10)
    ],
    make_line(
        stockcode="",
        customerid=None,
        country=None,
        quantity=None,
        invoicedate="1582-10-10",
    ),
    make_line(stockcode="UNDATED", customerid="77", invoicedate=None),
]


@pytest.fixture(scope="module")
def narrow_spark(spark):
    """Return a Spark session whose broadcast threshold fits about five keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20")
    return session


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two invoices and a feed that resends one of them with a retried row and an additional line."""
    tables_dir = tmp_path_factory.mktemp("tables")
    feed_rows = [
        make_feed_row(1, 1),
        make_feed_row(1, 1),
        make_feed_row(2, 1, stockcode=None),
    ]
    create_raw_df(spark, [make_line(), make_line(invoiceno="2")]).write.parquet(
        f"{tables_dir}/invoice_lines.parquet"
    )
    create_feed_df(spark, feed_rows).write.parquet(f"{tables_dir}/invoice_feed.parquet")
    return str(tables_dir)


def reference_star_tables(spark, lines: list[dict]) -> dict:
    facts_df = add_row_numbers(create_enriched_df(spark, lines), SOURCE_ORDER, FACT_KEY)
    dimension_dfs = {
        dimension.table: dimension.build(facts_df) for dimension in DIMENSIONS
    }
    for dimension in DIMENSIONS:
        facts_df = facts_df.join(
            dimension_dfs[dimension.table], list(dimension.natural_key), "left"
        )
    return {
        **{name: collect_sorted_rows(df) for name, df in dimension_dfs.items()},
        FACT_TABLE: collect_sorted_rows(facts_df, *FACT_COLUMNS),
    }


def count_staging_passes(plans: list[str]) -> int:
    return sum("rows_staged" in plan for plan in plans)


def test_hot_key_detection_and_broadcast_selection_use_precomputed_counts(narrow_spark):
    lookup_df = narrow_spark.range(1000).selectExpr("id AS key", "id + 1 AS value")
    key_counts_df = materialize(
        lookup_df.selectExpr(
            "nullif(key, 998) AS key", "IF(key >= 998, 50000, 10) AS count"
        )
    )
    empty_df = key_counts_df.limit(0)
    hot_keys_df = key_counts_df.filter(
        xxhash64("key").isin(find_hot_key_hashes(empty_df, ["key"], key_counts_df))
    )
    broadcast_df = Lookup(lookup_df, ["key"], key_counts_df).busiest(empty_df)
    assert {(None,), (999,)} <= set(
        collect_sorted_rows(hot_keys_df, "key")
    ) and hot_keys_df.count() <= 200
    assert (999, 1000) in collect_sorted_rows(broadcast_df) and fits_broadcast(
        broadcast_df
    )
