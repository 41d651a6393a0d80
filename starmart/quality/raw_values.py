"""Profiling and validation of the landing table's raw strings, before staging drops or nulls any of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    length,
    lit,
    split,
    struct,
    when,
)

from starmart.functions.text import is_blank
from starmart.operators.filtering import filter_on_computed
from starmart.plans.staging import (
    NUMBER_TYPES,
    cast_source_column,
    require_source_columns,
)
from starmart.sources.tables import TEXT_COLUMNS


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each text column in one scan: missing values, cardinality, maximum length and most frequent value."""
    values = require_source_columns(raw).unpivot(
        [], list(TEXT_COLUMNS), "column_name", "value"
    )
    frequencies = values.groupBy("column_name", "value").agg(
        count("*").alias("frequency")
    )
    value = col("value")
    frequency = col("frequency")
    most_frequent = F.min(when(value.isNotNull(), struct(-frequency, value, frequency)))
    profile = frequencies.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        F.sum(when(is_blank(value), frequency)).alias("blank_count"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["frequency"].alias("top_count"),
    )
    all_columns = raw.sparkSession.range(1).select(
        explode(lit(list(TEXT_COLUMNS))).alias("column_name")
    )
    count_columns = ["row_count", "null_count", "blank_count", "distinct_values"]
    return all_columns.join(profile, "column_name", "left").fillna(0, count_columns)


def _is_rejected(column_name: str) -> Column:
    is_null_after_cast = cast_source_column(column_name).isNull()
    return (
        is_null_after_cast
        if column_name == "invoicedate"
        else is_null_after_cast & col(column_name).isNotNull()
    )


def get_quarantined_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows with a missing date or a value staging cannot cast, adding a ``rejected_columns`` array."""
    rejected_names = [
        when(_is_rejected(name), name) for name in ("invoicedate", *NUMBER_TYPES)
    ]
    flagged = require_source_columns(raw).withColumn(
        "rejected_columns", concat_ws(" ", *rejected_names)
    )
    quarantined = filter_on_computed(
        flagged, "rejected_columns", col("rejected_columns") != ""
    )
    return quarantined.withColumn("rejected_columns", split("rejected_columns", " "))


def explode_rejected_values(quarantined: DataFrame) -> DataFrame:
    """Explode quarantined rows into one row per rejected value."""
    raw_values = create_map(
        *[part for name in ("invoicedate", *NUMBER_TYPES) for part in (lit(name), name)]
    )
    raw_value = raw_values[col("column_name")]
    return quarantined.withColumn("column_name", explode("rejected_columns")).select(
        "line_pos",
        "column_name",
        "invoiceno",
        raw_value.alias("raw_value"),
        when(raw_value.isNull(), "missing").otherwise("invalid").alias("reason"),
        array_contains("rejected_columns", "invoicedate").alias("row_dropped"),
    )
