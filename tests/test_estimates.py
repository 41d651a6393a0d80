"""Approximate aggregates and samples stay within their documented error bounds."""

from math import sqrt

import pytest

from starmart.definitions import load_definition
from starmart.plans.enrichment import read_lines
from starmart.reports import invoices, jobs
from tests.comparison import connect_duckdb
from tests.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def exact(medium_dir):
    connection = connect_duckdb(medium_dir)
    connection.sql(f"CREATE TABLE lines AS {load_definition('enriched_lines')}")
    return lambda sql: connection.sql(sql).fetchall()


def test_distinct_counts_are_within_five_percent(spark, medium_dir, exact):
    expected_rows = exact(
        """SELECT region, period, count(DISTINCT customer_id), count(DISTINCT invoice_no)
           FROM (SELECT *, unnest([strftime(fecha, '%Y-%m'), strftime(fecha, '%Y'), 'all']) AS period FROM lines)
           WHERE customer_id <> 0 GROUP BY ALL ORDER BY ALL"""
    )
    for estimated, expected in zip(
        collect_sorted_rows(jobs.approx_distinct_customers(spark, medium_dir)),
        expected_rows,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_error_bound(spark, medium_dir, exact):
    groups = exact(
        """SELECT region, year(fecha), list(valor_bruto ORDER BY valor_bruto) FROM lines
           WHERE indicador_cancelacion = 0 AND valor_bruto IS NOT NULL GROUP BY ALL"""
    )
    amounts = {
        (region, year): [float(amount) for amount in values]
        for region, year, values in groups
    }
    quantiles = collect_sorted_rows(jobs.approx_amount_quantiles(spark, medium_dir))
    assert len(quantiles) == 5 * len(amounts)
    for region, year, percentile, group_size, amount in quantiles:
        ranks = [
            rank
            for rank, value in enumerate(amounts[region, year], 1)
            if value == amount
        ]
        assert group_size == len(amounts[region, year])
        assert (
            min(abs(rank - group_size * percentile / 100) for rank in ranks)
            <= group_size / 1000 + 1
        )


def test_frequent_products_are_included_and_rare_products_excluded(
    spark, medium_dir, exact
):
    expected_rows = exact(
        """SELECT year(fecha) AS anio, quarter(fecha) AS trimestre, stock_code, count(*),
                  sum(count(*)) OVER (PARTITION BY anio, trimestre)
           FROM lines WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL GROUP BY 1, 2, 3"""
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.approx_frequent_products(spark, medium_dir))
    }
    for *key, line_count, quarter_line_count in expected_rows:
        if tuple(key) in estimates:
            assert line_count >= 0.003 * quarter_line_count
            assert estimates.pop(tuple(key)) == (
                quarter_line_count,
                pytest.approx(line_count, abs=quarter_line_count / 1000),
            )
        else:
            assert line_count < 0.004 * quarter_line_count
    assert not estimates


def test_sample_contains_complete_invoices_at_stratified_rates(
    spark, medium_dir, exact
):
    sample_df = jobs.invoice_audit_sample(spark, medium_dir)
    sampled_invoices = collect_sorted_rows(
        sample_df.groupBy(
            "invoice_no", "indicador_cancelacion", "sample_weight"
        ).count()
    )
    for flag, rate in ((0, 0.05), (1, 0.25)):
        invoice_sizes = dict(
            exact(
                f"SELECT invoice_no, count(*) FROM lines WHERE indicador_cancelacion = {flag} GROUP BY ALL"
            )
        )
        stratum_sample = [row for row in sampled_invoices if row[1] == flag]
        assert all(
            (weight, line_count) == (1 / rate, invoice_sizes[invoice])
            for invoice, _, weight, line_count in stratum_sample
        )
        assert abs(len(stratum_sample) - len(invoice_sizes) * rate) <= 4 * sqrt(
            len(invoice_sizes) * rate
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    lines_df = read_lines(spark, small_dir)
    sample = collect_sorted_rows(invoices.audit_sample(lines_df), "line_pos")
    assert (
        collect_sorted_rows(
            invoices.audit_sample(lines_df.repartition(3, "stock_code")), "line_pos"
        )
        == sample
    )
    assert (
        collect_sorted_rows(invoices.audit_sample(lines_df, seed=7), "line_pos")
        != sample
    )
