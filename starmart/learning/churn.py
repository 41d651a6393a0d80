"""Predict churn: the probability that a customer makes no purchase in the coming months."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from starmart.learning.outcome import ModelResult
from starmart.operators.metrics import ObservedDataFrame
from starmart.plans.enrichment import is_sale, filter_registered_customers
from starmart.storage.scratch import materialize

FEATURES = (
    "log_recency",
    "log_tenure",
    "log_active_days",
    "log_recent_days",
    "log_spend",
)


def score_churn(lines: DataFrame, horizon_days: int = 90) -> ModelResult:
    """Score customers as of one horizon before the last sale, and evaluate against actual churn.

    The logistic regression is trained on features from one horizon before that cutoff, so its labels
    do not leak later data. If the history is too short for that, the score falls back to recency alone.
    The ``method`` metric records which was used.
    """
    daily_sales = filter_registered_customers(lines.filter(is_sale())).groupBy(
        "customer_id", "fecha"
    )
    daily_sales = daily_sales.agg(F.sum("valor_bruto").cast("double").alias("amount"))
    daily_sales, stats = ObservedDataFrame(
        daily_sales, {"today": F.max("fecha")}
    ).materialize()
    cutoff = date_sub(lit(stats["today"]), horizon_days)
    history = daily_sales.filter(col("fecha") <= cutoff)
    training = materialize(
        _build_customer_features(history, date_sub(cutoff, horizon_days), horizon_days)
    )
    customers = _build_customer_features(daily_sales, cutoff, horizon_days)

    if training.isEmpty():
        model = None
        score = col("recency_days") / (col("recency_days") + horizon_days)
    else:
        regression = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=30, tol=1e-4
        )
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="features"),
                regression,
            ]
        )
        model = pipeline.fit(
            training.withColumn("label", col("churned").cast("double"))
        )
        score = _churn_probability(model.stages[-1])
    scores = customers.select(
        "customer_id", "recency_days", "churned", score.alias("churn_score")
    )
    scores, metrics = ObservedDataFrame(
        scores, {"customers": count("*"), "churned": count_if("churned")}
    ).materialize()
    metrics["method"] = (
        "recency formula, for want of history"
        if model is None
        else "logistic regression"
    )
    if 0 < metrics["churned"] < metrics["customers"]:
        metrics["auc"] = _area_under_roc(scores, "churn_score")
        metrics["recency_auc"] = _area_under_roc(scores, "recency_days")
    return ModelResult(scores, metrics, model)


def _build_customer_features(
    daily_sales: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Build features as of the cutoff for customers seen by then, with the ``churned`` label from later sales."""
    age = when(col("fecha") <= cutoff, datediff(cutoff, "fecha"))
    spend = F.sum(when(age.isNotNull(), col("amount")))
    measures = (
        F.min(age),
        F.max(age),
        count(age),
        count_if(age < horizon_days),
        greatest(spend, lit(0)),
    )
    customers = daily_sales.groupBy("customer_id").agg(
        F.min(age).alias("recency_days"),
        (F.max("fecha") <= cutoff).alias("churned"),
        *[log1p(measure).alias(name) for name, measure in zip(FEATURES, measures)],
    )
    return customers.filter(col("recency_days").isNotNull())


def _churn_probability(model: LogisticRegressionModel) -> Column:
    """Return the fitted regression as a column expression, which avoids assembling a feature vector per row."""
    terms = [
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _area_under_roc(scores: DataFrame, score_col: str) -> float:
    scores_and_labels = scores.selectExpr(
        f"double({score_col}) AS rawPrediction", "double(churned) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)
