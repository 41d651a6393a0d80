"""Tests that a refresh and its audit minimize scans of the invoice lines. All test data is synthetic."""

import re
import time
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from starmart.functions.parsing import parse_timestamp
from starmart.plans.dimensions import PRODUCT
from starmart.plans.star import StoredStar
from starmart.session import memoize_step, run_concurrently, create_local_dataframe
from starmart.storage.scratch import materialize

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def create_product_star(spark, fact_keys: list, dimension_keys: list) -> StoredStar:
    facts_df, products_df = (
        create_local_dataframe(spark, [(key,) for key in keys], "producto_key bigint")
        for keys in (fact_keys, dimension_keys)
    )
    return StoredStar(materialize(facts_df), {PRODUCT: products_df})


@pytest.mark.parametrize("day_first", [False, True])
def test_slash_separated_date_parsing_ignores_whitespace_and_zero_padding(
    spark, day_first
):
    time_parts = {"": (), " 8:26": (8, 26), "T18:26:05": (18, 26, 5)}
    date_parts = (2024, 11, 2) if day_first else (2024, 2, 11)
    cases = {
        f"{prefix}{date_str}{time_str}{suffix}": datetime(
            *date_parts, *time_parts[time_str]
        )
        for prefix, date_str, time_str, suffix in product(
            ["", " ", "\t\n"], ["2/11/2024", "02/11/2024"], time_parts, ["", "\r\n"]
        )
    }
    input_df = create_local_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(input_df.select("text", parse_timestamp(col("text"), day_first)).collect())
        == cases
    )


def test_memoized_step_runs_lazily_and_only_once(spark):
    calls = []

    @memoize_step
    def step() -> int:
        calls.append(time.sleep(0.2))
        return len(calls)

    assert not calls
    assert run_concurrently(spark, step, step, step) == [1, 1, 1]
