"""Machine learning jobs over the tables in a data directory.

Each job logs its evaluation metrics and saves them, with its model, to a new ``run-N`` directory under
``output``, or to scratch space if no output is given.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.anomalies import score_invoices
from starmart.learning.categories import predict_categories
from starmart.learning.churn import score_churn
from starmart.learning.forecast import forecast_revenue
from starmart.learning.outcome import ModelResult
from starmart.learning.recommendations import recommend_products
from starmart.learning.segments import segment_customers
from starmart.plans.enrichment import read_lines
from starmart.sources import tables
from starmart.storage import files
from starmart.storage.scratch import new_scratch_path
from starmart.storage.snapshot import save_result

log = logging.getLogger(__name__)


def _report_result(title: str, result: ModelResult, output: str | None) -> DataFrame:
    spark = result.rows.sparkSession
    run_paths = (f"{output}/run-{number}" for number in count(1))
    run_dir = (
        next(path for path in run_paths if not files.exists(spark, path))
        if output
        else new_scratch_path(spark, "model")
    )
    result.save(run_dir)
    log.info("%s, saved in %s: %s", title, run_dir, result.metrics)
    return result.rows


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster registered buyers into five segments by recency, frequency and spend."""
    return _report_result(
        "Customer segments", segment_customers(read_lines(spark, data_dir)), output
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's churn probability for the last 90 days from earlier data, with the actual outcome."""
    return _report_result(
        "Churn scores", score_churn(read_lines(spark, data_dir)), output
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each region's daily revenue for the last four weeks from earlier data, alongside the actuals."""
    return _report_result(
        "Revenue forecast", forecast_revenue(read_lines(spark, data_dir)), output
    )


def product_category_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a category for every catalog entry from its description."""
    return _report_result(
        "Category predictions",
        predict_categories(tables.product_catalog(spark, data_dir)),
        output,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's top ten recommendations among the products they have not purchased."""
    return save_result(
        _report_result(
            "Recommendations", recommend_products(read_lines(spark, data_dir)), output
        ),
        output,
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's size, value, prices, hour and products are for its customer."""
    return score_invoices(read_lines(spark, data_dir))
