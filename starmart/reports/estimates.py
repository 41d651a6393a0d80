"""Approximate aggregations using sketches, whose size is independent of the number of lines."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    quarter,
    substring,
    xxhash64,
    year,
)

from starmart.operators.filtering import filter_on_computed
from starmart.plans.enrichment import has_product, is_sale, filter_registered_customers

# 2**14 registers: a standard error of 0.8% for at most 16 KB per sketch.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the count error is less than 0.035% of all lines.
_MAX_TRACKED_PRODUCTS = 10_000

_DISTINCT_COUNT_COLUMNS = {"customers": "customer_id", "invoices": "invoice_no"}


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of registered customers and their invoices, per day and region."""
    # Hash first so that empty invoice numbers are counted; the sketch skips empty strings.
    hashed = filter_registered_customers(lines).withColumns(
        {name: xxhash64(column) for name, column in _DISTINCT_COUNT_COLUMNS.items()}
    )
    sketches = [
        hll_sketch_agg(name, _HLL_LOG_REGISTERS).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return hashed.groupBy("fecha", "region").agg(*sketches)


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per region for each month, each year and all time."""
    day = col("fecha").cast("string")
    periods = array(
        substring(day, 1, len("yyyy-MM")), substring(day, 1, len("yyyy")), lit("all")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(*estimates)
    )


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of sales line amounts per region and year, without interpolation."""
    sales = filter_on_computed(
        lines.filter(is_sale()), "valor_bruto", col("valor_bruto").isNotNull()
    )
    amounts = percentile_approx(
        "valor_bruto", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    groups = sales.groupBy("region", year("fecha").alias("anio")).agg(
        count("*").alias("line_count"),
        lit(list(percentiles)).alias("pct"),
        amounts.cast("array<double>").alias("amount"),
    )
    quantiles = groups.select(
        "region", "anio", "line_count", inline(arrays_zip("pct", "amount"))
    )
    return quantiles.select("region", "anio", "pct", "line_count", "amount")


def estimate_frequent_products(
    lines: DataFrame, min_share: float = 0.0035
) -> DataFrame:
    """Estimate which products make up at least ``min_share`` of a quarter's sales lines, using a frequent-items sketch."""
    # Request twice as many products as can actually reach the share, to allow for overestimated counts.
    max_candidates = lit(2 * ceil(1 / min_share))
    candidates = call_function(
        "approx_top_k", col("stock_code"), max_candidates, lit(_MAX_TRACKED_PRODUCTS)
    )
    return (
        lines.filter(is_sale() & has_product())
        .groupBy(year("fecha").alias("anio"), quarter("fecha").alias("trimestre"))
        .agg(count("*").alias("quarter_lines"), candidates.alias("candidates"))
        .select(
            "anio",
            "trimestre",
            "quarter_lines",
            inline("candidates").alias("stock_code", "estimated_lines"),
        )
        .filter(col("estimated_lines") >= col("quarter_lines") * min_share)
        .select("anio", "trimestre", "stock_code", "quarter_lines", "estimated_lines")
    )
