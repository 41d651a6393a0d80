"""Evaluate the models on held-out data using independently computed metrics."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import datediff, desc, lit

from starmart.definitions import load_definition
from starmart.learning import jobs
from starmart.learning.anomalies import score_invoices
from starmart.learning.categories import predict_categories
from starmart.learning.churn import score_churn
from starmart.learning.forecast import forecast_revenue
from starmart.learning.recommendations import recommend_products
from starmart.learning.segments import segment_customers
from starmart.plans.enrichment import read_lines
from starmart.session import create_local_dataframe
from starmart.sources.tables import CATALOG_SCHEMA
from tests.comparison import connect_duckdb
from tests.rows import create_enriched_df, make_line, collect_sorted_rows


@pytest.fixture(scope="module")
def database(medium_dir):
    connection = connect_duckdb(medium_dir)
    connection.sql(f"CREATE TABLE lines AS {load_definition('enriched_lines')}")
    return connection


def within_cluster_sum_of_squares(points, labels) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def roc_auc(scores, labels) -> float:
    return float(np.mean((np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2))


def test_segments_have_lower_wcss_than_any_single_rfm_score(
    spark, medium_dir, database, tmp_path
):
    actual = np.array(
        collect_sorted_rows(jobs.customer_segments(spark, medium_dir, str(tmp_path)))
    )
    rfm_scores = np.array(
        sorted(database.sql(load_definition("customer_rfm_scores")).fetchall())
    )
    np.testing.assert_allclose(actual[:, :4], rfm_scores[:, :4])

    points, segments = np.log1p(actual[:, 1:4].clip(0)), actual[:, 4]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert within_cluster_sum_of_squares(points, segments) < min(
        within_cluster_sum_of_squares(points, rfm_scores[:, i]) for i in (4, 5, 6)
    )
    assert (
        len(
            PipelineModel.load(str(tmp_path / "run-1/model"))
            .stages[-1]
            .clusterCenters()
        )
        == 5
    )


def test_churn_auc_is_comparable_to_recency_baseline_without_data_leakage(
    spark, medium_dir, database, tmp_path
):
    actual = collect_sorted_rows(
        jobs.customer_churn_scores(spark, medium_dir, str(tmp_path))
    )
    sales_clause = "FROM lines WHERE indicador_cancelacion = 0 AND customer_id <> 0"
    [(cutoff,)] = database.sql(f"SELECT max(fecha) - 90 {sales_clause}").fetchall()
    expected = database.sql(
        f"""SELECT customer_id, DATE '{cutoff}' - max(fecha) FILTER (fecha <= '{cutoff}') AS recency,
                   max(fecha) <= '{cutoff}'
            {sales_clause} GROUP BY 1 HAVING recency IS NOT NULL ORDER BY 1"""
    )
    assert [row[:3] for row in actual] == expected.fetchall()

    _, recency, churned, scores = map(np.array, zip(*actual))
    assert roc_auc(scores, churned) >= roc_auc(recency, churned) - 0.05
    metrics = json.loads((tmp_path / "run-1/metrics.json").read_text())
    assert metrics["auc"] == pytest.approx(roc_auc(scores, churned))

    altered_lines_df = read_lines(spark, medium_dir).filter(
        ~datediff("fecha", lit(cutoff)).between(1, 89)
    )
    assert [
        row[3] for row in collect_sorted_rows(score_churn(altered_lines_df).rows)
    ] == pytest.approx(list(scores), abs=1e-6)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, medium_dir, database, tmp_path
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, code, is_held_out in database.sql(
        """SELECT customer_id, stock_code, max(fecha) OVER () - fecha < 90 FROM lines
           WHERE indicador_cancelacion = 0 AND cantidad > 0 AND stock_code IS NOT NULL AND customer_id <> 0"""
    ).fetchall():
        (holdout_purchases if is_held_out else train_purchases)[customer].add(code)
    buyer_counts = Counter(code for codes in train_purchases.values() for code in codes)
    by_popularity = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    for customer, *entry in collect_sorted_rows(
        jobs.product_recommendations(spark, medium_dir, str(tmp_path))
    ):
        recommendations[customer].append(entry)

    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [code for code in by_popularity if code not in purchased]
        ranks, codes, scores = zip(*recommendations.pop(customer))
        assert list(ranks) == list(range(1, len(candidates[:10]) + 1))
        assert len(set(codes) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_purchases[customer] & set(codes))
        baseline_hits += len(holdout_purchases[customer] & set(candidates[:10]))
    assert not recommendations
    assert hits > 1.5 * baseline_hits
    assert json.loads((tmp_path / "run-1/metrics.json").read_text()) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_forecast_learns_weekly_and_yearly_seasonality_without_data_leakage(spark):
    days = [date(2024, 11, 30) - timedelta(offset) for offset in range(600)]
    revenue = {
        day: (day.weekday() + 1) * (3 if day.isocalendar().week in range(45, 49) else 1)
        for day in days
    }
    input_revenue = {day: 1000 if day in days[:28] else revenue[day] for day in days}
    lines_df = create_enriched_df(
        spark,
        [
            make_line(invoicedate=str(day), unitprice=str(input_revenue[day]))
            for day in days
        ],
    )
    forecasts = collect_sorted_rows(
        forecast_revenue(lines_df).rows, "fecha", "actual", "forecast"
    )
    assert [row[:2] for row in forecasts] == [
        (day, 1000) for day in reversed(days[:28])
    ]
    assert [forecast for _, _, forecast in forecasts[1:]] == pytest.approx(
        [revenue[row[0]] for row in forecasts[1:]], rel=0.1
    )


def test_forecast_beats_regional_mean_baseline(spark, medium_dir, tmp_path):
    forecasts = collect_sorted_rows(
        jobs.daily_revenue_forecast(spark, medium_dir, str(tmp_path)),
        "actual",
        "forecast",
    )
    metrics = json.loads((tmp_path / "run-1/metrics.json").read_text())
    assert sum(
        abs(actual - forecast) for actual, forecast in forecasts
    ) == pytest.approx(metrics["forecast_error"])
    assert metrics["forecast_error"] < metrics["baseline_error"]


def test_category_prediction_meets_holdout_accuracy_threshold(spark, medium_dir):
    products = collect_sorted_rows(jobs.product_category_prediction(spark, medium_dir))
    held_out = [product for product in products if product[1] is not None][4::5]
    assert held_out == [product for product in products if product[2] == "test"]
    assert (
        np.mean([category == predicted for _, category, _, predicted in held_out])
        >= 0.7
    )
    assert {product[3] for product in products} <= {
        product[1] for product in products if product[2] == "train"
    }


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(8)

    def make_invoice(invoice_no, customer, codes="ABCD", hour=10, **overrides):
        header = {
            "invoiceno": invoice_no,
            "customerid": customer,
            "invoicedate": f"1/{rng.randint(1, 28)}/2024 {hour}:00",
        }
        return [
            make_line(
                **{
                    "stockcode": code,
                    "quantity": str(rng.randint(4, 6)),
                    **header,
                    **overrides,
                }
            )
            for code in codes
        ]

    normal_invoices = [make_invoice(f"a{i}", "1") for i in range(40)]
    # This hour and quantity are anomalous for customer 1 but normal for customer 2.
    normal_invoices += [
        make_invoice(f"b{i}", "2", hour=3, quantity="40") for i in range(40)
    ]
    anomalies = [
        make_invoice("value", "1", quantity="40"),
        make_invoice("hour", "1", hour=3),
        make_invoice("products", "1", codes="WXYZ"),
        make_invoice("prices", "1", unitprice="250", quantity="0.05"),
        make_invoice("size", "1", codes="ABCD" * 10, quantity="0.5"),
    ]
    scores = (
        score_invoices(create_enriched_df(spark, sum(normal_invoices + anomalies, [])))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == len(normal_invoices + anomalies)
    assert all(row.main_reason == row.invoice_no for row in scores[: len(anomalies)])


def test_every_invoice_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = dict(
        collect_sorted_rows(
            jobs.invoice_anomaly_scores(spark, awkward_dir),
            "invoice_no",
            "anomaly_score",
        )
    )
    assert list(zip(scores)) == collect_sorted_rows(
        read_lines(spark, awkward_dir).select("invoice_no").distinct()
    )
    assert np.isfinite(list(scores.values())).all()


def test_models_handle_minimal_input(spark):
    lines_df = create_enriched_df(
        spark,
        [
            make_line(),
            make_line(customerid="200", stockcode="B2"),
            make_line(invoicedate="5/5/2024"),
        ],
    )
    assert collect_sorted_rows(
        recommend_products(lines_df).rows, "customer_id", "stock_code"
    ) == [(100, "B2"), (200, "A1")]
    assert collect_sorted_rows(
        score_churn(lines_df).rows.filter("churn_score BETWEEN 0 AND 1"), "churned"
    ) == [(False,), (True,)]
    assert collect_sorted_rows(
        segment_customers(lines_df.filter("customer_id = 200")).rows, "segment"
    ) == [(0,)]
    unlabelled_df = create_local_dataframe(spark, [("A1", None, None)], CATALOG_SCHEMA)
    assert collect_sorted_rows(predict_categories(unlabelled_df).rows) == [
        ("A1", None, "unlabelled", None)
    ]
