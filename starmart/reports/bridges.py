"""Month-over-month revenue bridges, excluding cancellations.

Each bridge splits the change into components that sum to it, apart from rounding. Lines are aggregated
by dimension member and month first, so window size is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit, struct, when

from starmart.functions.calendar import month_start
from starmart.functions.money import TOTAL_DECIMAL_TYPE, coalesce_zero, to_report_amount
from starmart.plans.enrichment import (
    has_product,
    is_purchase,
    is_sale,
    filter_registered_customers,
)


def _align_with_prior_month(monthly: DataFrame, key_column: str) -> DataFrame:
    """Return each key's metrics as ``now`` and ``prior`` structs, for every month in which either exists."""
    metrics = struct(*monthly.drop(key_column, "month_start").columns)
    exploded = monthly.withColumn("ahead", explode(lit([0, 1])))
    return exploded.groupBy(
        key_column, add_months("month_start", col("ahead")).alias("month_start")
    ).agg(
        *[
            F.max(when(col("ahead") == offset, metrics)).alias(name)
            for offset, name in enumerate(["now", "prior"])
        ]
    )


def _aggregate_bridge(
    month_pairs: DataFrame, components: dict[str, Column]
) -> DataFrame:
    """Sum prior revenue, components and current revenue by month, dropping the incomplete month after the last sale."""
    columns = {
        "prior_amount": col("prior.amount"),
        **components,
        "amount": col("now.amount"),
    }
    totals = [
        to_report_amount(coalesce_zero(F.sum(column))).alias(name)
        for name, column in columns.items()
    ]
    monthly = month_pairs.groupBy("month_start").agg(*totals)
    is_in_range = col("month_start") < F.max("month_start").over(Window.partitionBy())
    return monthly.withColumn("is_over", is_in_range).filter("is_over").drop("is_over")


def build_price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Split the monthly change in product revenue into volume, price, and added or dropped products.

    The volume effect is a product's change in units times its prior-month average price. The rest of its
    revenue change is the price effect.
    """
    monthly = lines.filter(
        is_purchase() & has_product() & col("precio_unitario").isNotNull()
    )
    monthly = monthly.groupBy("stock_code", month_start("fecha").alias("month_start"))
    monthly = monthly.agg(
        F.sum("valor_bruto").alias("amount"),
        F.sum("cantidad").cast("double").alias("units"),
    )
    volume_effect = expr(
        "double(prior.amount) * (now.units - prior.units) / prior.units"
    ).cast(TOTAL_DECIMAL_TYPE)
    components = {
        "volume_effect": volume_effect,
        "price_effect": expr("now.amount - prior.amount").cast(TOTAL_DECIMAL_TYPE)
        - volume_effect,
        "added_products": expr("IF(prior IS NULL, now.amount, 0)"),
        "dropped_products": expr("IF(now IS NULL, -prior.amount, 0)"),
    }
    return _aggregate_bridge(_align_with_prior_month(monthly, "stock_code"), components)


def build_customer_bridge(lines: DataFrame) -> DataFrame:
    """Split the monthly revenue change across new, returning, growing, shrinking and inactive registered customers."""
    monthly = filter_registered_customers(lines.filter(is_sale())).groupBy(
        "customer_id", month_start("fecha").alias("month_start")
    )
    is_first_month = col("month_start") == F.min("month_start").over(
        Window.partitionBy("customer_id")
    )
    monthly = monthly.agg(
        coalesce_zero(F.sum("valor_bruto")).alias("amount")
    ).withColumn("is_first", is_first_month)
    components = {
        "new_customers": expr("IF(now.is_first, now.amount, 0)"),
        "returning_customers": expr(
            "IF(prior IS NULL AND NOT now.is_first, now.amount, 0)"
        ),
        "growing_customers": expr("greatest(now.amount - prior.amount, 0)"),
        "shrinking_customers": expr("least(now.amount - prior.amount, 0)"),
        "pausing_customers": expr("IF(now IS NULL, -prior.amount, 0)"),
    }
    return _aggregate_bridge(
        _align_with_prior_month(monthly, "customer_id"), components
    )
