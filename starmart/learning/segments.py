"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.learning.outcome import ModelResult
from starmart.reports.customers import compute_rfm_measures

# Log-transform the measures so that a few very large customers do not each get their own cluster.
_LOG_TRANSFORM_SQL = """
SELECT *, log1p(recency_days) AS log_recency, log1p(frequency) AS log_frequency,
       log1p(greatest(monetary, 0)) AS log_monetary
FROM __THIS__
"""
_FEATURE_COLUMNS = ("log_recency", "log_frequency", "log_monetary")


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 42
) -> ModelResult:
    """Cluster registered buyers with k-means on their standardised RFM measures.

    The model includes the scaler and the centroids, so it can assign new customers later. No model
    is fitted if all buyers have identical features.
    """
    buyers = compute_rfm_measures(lines)
    log_transformer = SQLTransformer(statement=_LOG_TRANSFORM_SQL)
    if (
        len(
            log_transformer.transform(buyers)
            .select(*_FEATURE_COLUMNS)
            .distinct()
            .take(2)
        )
        < 2
    ):
        return ModelResult(
            buyers.withColumn("segment", lit(0)), {"sizes": [buyers.count()]}
        )
    stages = [
        log_transformer,
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(buyers)
    summary = model.stages[-1].summary
    metrics = {
        "sizes": list(summary.clusterSizes),
        "squared_distance": summary.trainingCost,
    }
    return ModelResult(
        model.transform(buyers).select(*buyers.columns, "segment"), metrics, model
    )
