"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from starmart.plans.enrichment import enrich
from starmart.plans.staging import stage
from starmart.sources import tables

SINGLE_SCAN_JOBS = """
    load_audit table_counts revenue_by_region top_products sales_by_time_band geography_cube calendar_rollup
    daily_revenue_trend landing_column_profile region_attribution_gap product_description_variants cohort_retention
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_staging_parses_dates_once_and_allows_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    lines_df = enrich(stage(tables.invoice_lines(spark, small_dir)))
    plan = plan_of(lines_df.filter("stock_code = 'SHIP'").select("fecha", "hora"))
    assert plan.count("regexp_replace") == 1
    assert "EqualTo(stockcode,SHIP)" in plan
    assert (
        "ReadSchema: struct<invoiceno:string,stockcode:string,invoicedate:string,customerid:string>"
        in plan
    )
    assert "Exchange" not in plan
