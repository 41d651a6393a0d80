"""Tests for report edge cases and invariants that comparisons on typical data would miss."""

import pytest
from starmart.reports import jobs, products
from tests.rows import create_enriched_df, make_line, collect_sorted_rows


def test_abc_class_ends_exactly_at_threshold(spark):
    lines_df = create_enriched_df(
        spark,
        [
            make_line(stockcode=price, unitprice=price)
            for price in ("80", "15", "5", "0")
        ],
    )
    assert collect_sorted_rows(
        products.assign_abc_classes(lines_df), "rank_no", "abc_class"
    ) == [(1, "A"), (2, "B"), (3, "C")]


@pytest.mark.parametrize(
    "bridge", [jobs.price_volume_bridge, jobs.customer_revenue_bridge]
)
def test_bridge_components_sum_to_month_over_month_change(spark, awkward_dir, bridge):
    monthly_rows = collect_sorted_rows(bridge(spark, awkward_dir))
    assert len(monthly_rows) > 24
    for _, prior_amount, *components, amount in monthly_rows:
        assert prior_amount + sum(components) == pytest.approx(
            amount, abs=0.005 * (len(components) + 2)
        )
