"""Product-level reports built from enriched lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, min_by, struct, when

from starmart.functions.money import (
    coalesce_zero,
    safe_divide,
    to_report_amount,
    round_money,
)
from starmart.operators.ordering import add_running_aggregates
from starmart.plans.enrichment import (
    has_product,
    is_purchase,
    is_sale,
    filter_priced_sales,
)
from starmart.storage.scratch import materialize


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue share: A up to ``a_percent``, B up to ``b_percent``, then C.

    Only products with positive revenue are ranked. A product that crosses a threshold stays in the higher class.
    """
    revenue = col("revenue")
    products = lines.filter(is_sale() & has_product()).groupBy("stock_code")
    products = materialize(
        products.agg(round_money(F.sum("valor_bruto")).alias("revenue")).filter(
            revenue > 0
        )
    )
    total_revenue = lit(products.agg(F.sum(revenue)).first()[0])
    ranked = add_running_aggregates(
        products,
        [],
        [revenue.desc(), "stock_code"],
        {"rank_no": (F.sum, lit(1)), "so_far": (F.sum, revenue)},
    )
    scaled_prior_revenue = (col("so_far") - revenue) * 100
    abc_class = (
        when(scaled_prior_revenue < total_revenue * a_percent, "A")
        .when(scaled_prior_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        revenue.cast("double"),
        "rank_no",
        safe_divide(col("so_far"), total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_cancellation_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's cancellation rate, along with units sold and cancelled units, lines and amount."""
    is_cancelled = ~is_sale()
    units = col("cantidad")
    return (
        lines.filter(has_product())
        .groupBy("stock_code")
        .agg(
            coalesce_zero(F.sum(when(is_purchase(), units)))
            .cast("double")
            .alias("units_sold"),
            coalesce_zero(F.sum(when(is_cancelled, F.abs(units))))
            .cast("double")
            .alias("units_cancelled"),
            count_if(is_cancelled).alias("cancelled_lines"),
            to_report_amount(
                coalesce_zero(F.sum(when(is_cancelled, col("valor_bruto"))))
            ).alias("cancelled_amount"),
        )
        .withColumn(
            "cancellation_rate", safe_divide(col("units_cancelled"), col("units_sold"))
        )
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build each product's price periods: consecutive selling days with the same most frequent price.

    The windows run over one row per product and day, so even a best-seller's partition is bounded by the date range.
    """
    price_counts = (
        filter_priced_sales(lines)
        .groupBy("stock_code", "fecha", "precio_unitario")
        .count()
    )
    daily_prices = price_counts.groupBy("stock_code", "fecha").agg(
        F.max(struct("count", "precio_unitario"))["precio_unitario"].alias("price")
    )
    product_window = Window.partitionBy("stock_code").orderBy("fecha")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    return (
        daily_prices.withColumn("price_before", lag("price").over(product_window))
        .withColumn("period", count_if(price_changed).over(product_window))
        .groupBy("stock_code", "period")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("selling_days"),
            F.max("price").alias("price"),
            min_by("price_before", "fecha").alias("previous_price"),
        )
        .drop("period")
    )
