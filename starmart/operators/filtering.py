"""Filter helpers that work around optimizer limitations in predicate pushdown."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id


def filter_on_computed(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)``, evaluating the expression behind ``column`` only once per row.

    The optimizer pushes a filter below a projection by inlining the projected expression, so
    a parse would run again for every reference. A one-element ``explode`` blocks pushdown for
    this column only; other filters and column pruning still reach the scan.
    """
    return df.withColumn(column, explode(array(column))).filter(condition)


def get_min_max_literals(
    df: DataFrame, min_col: Column | str, max_col: Column | str
) -> tuple[Column, Column]:
    """Return the minimum of ``min_col`` and the maximum of ``max_col`` as literals.

    Unlike a join, a filter with literal bounds lets a scan of another table skip whole row groups.
    """
    bounds = df.agg(F.min(min_col).alias("low"), F.max(max_col).alias("high"))
    # Collect as strings to avoid time zone conversion of timestamps in Python.
    bound_strings = bounds.selectExpr("string(low)", "string(high)").first()
    low, high = (
        lit(text).cast(field.dataType)
        for text, field in zip(bound_strings, bounds.schema)
    )
    return low, high


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 32) -> Column:
    """Build a predicate with literal bounds that matches every value of ``column``, including null.

    The values are covered by up to ``max_ranges`` ranges, so a few outliers do not widen the whole filter.
    """
    by_partition = (
        df.select(column)
        .repartitionByRange(max_ranges, column)
        .groupBy(spark_partition_id())
    )
    bounds = by_partition.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).collect()
    value = col(column)
    data_type = df.schema[column].dataType
    predicates = [
        value.between(lit(low).cast(data_type), lit(high).cast(data_type))
        for _, low, high in bounds
    ]
    return reduce(or_, predicates, value.isNull())
