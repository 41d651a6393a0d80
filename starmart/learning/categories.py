"""Predict catalog categories from product descriptions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from starmart.functions.text import normalise
from starmart.learning.outcome import ModelResult
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import add_row_numbers

_HOLDOUT_INTERVAL = 5
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Feature hashing bounds the model size regardless of the catalog size.
_NUM_FEATURES = 1 << 16


def predict_categories(catalog: DataFrame) -> ModelResult:
    """Predict a category for every product, holding out every fifth labelled one (by stock code) for testing.

    Naive Bayes trains in a single pass. IDF gives rare words more weight, since colours and materials
    occur in every category.
    """
    is_labelled = col("category").isNotNull()
    labelled = add_row_numbers(catalog.filter(is_labelled), ["stockcode"], "number")
    is_test = col("number") % _HOLDOUT_INTERVAL == 0
    products = labelled.unionByName(
        catalog.filter(~is_labelled), allowMissingColumns=True
    ).select(
        "stockcode",
        "category",
        when(~is_labelled, "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split_name"),
        normalise(coalesce("description", lit(""))).alias("text"),
    )

    if labelled.isEmpty():
        model = None
        products = products.withColumn("predicted", lit(None).cast("string"))
    else:
        model = _fit_classifier(products.filter(col("split_name") == "train"))
        products = model.transform(products)
    is_correct = when(
        col("split_name") == "test",
        (col("predicted") == col("category")).cast("double"),
    )
    predictions = products.select("stockcode", "category", "split_name", "predicted")
    observed = ObservedDataFrame(
        predictions, {"test_rows": count(is_correct), "test_accuracy": avg(is_correct)}
    )
    return ModelResult(*observed.materialize(), model)


def _fit_classifier(training: DataFrame) -> PipelineModel:
    """Fit a pipeline that maps ``text`` to the ``predicted`` category."""
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=_WORD_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="presence",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        IDF(inputCol="presence", outputCol="features", minDocFreq=1),
        NaiveBayes(smoothing=0.5),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training))
