"""Revenue reports by calendar period.

Lines are pre-aggregated by day or month, so each window holds at most one row per day and
region, regardless of the input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    get,
    grouping,
    lag,
    lead,
    sequence,
    when,
    year,
)

from starmart.functions.calendar import date_attributes
from starmart.functions.money import coalesce_zero, safe_divide, to_report_amount
from starmart.plans.enrichment import is_sale
from starmart.plans.star import Star

DATE_HIERARCHY = ("anio", "trimestre", "mes", "semana", "dia")


def build_calendar_rollup(star: Star) -> DataFrame:
    """Roll up lines, invoices and revenue at each date hierarchy ``depth``, from 0 (grand total) to 5 (day).

    An invoice can span several days. At each depth it is counted only on its first day in the
    period, which makes invoice counts additive and avoids six distinct counts over all invoices.
    """
    depths = range(len(DATE_HIERARCHY) + 1)
    current_date_attrs = date_attributes(col("fecha"))
    previous_date_attrs = date_attributes(col("day_before"))

    def is_first_in_period(depth: int) -> Column:
        is_first = col("day_before").isNull()
        for level in DATE_HIERARCHY[:depth]:
            is_first |= current_date_attrs[level] != previous_date_attrs[level]
        return is_first

    daily_totals = (
        star.totals("fecha", "invoice_no", "indicador_cancelacion")
        .withColumn(
            "day_before",
            lag("fecha").over(Window.partitionBy("invoice_no").orderBy("fecha")),
        )
        .groupBy("fecha")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(when(is_sale(), col("amount"))).alias("gross_amount"),
            F.sum(when(~is_sale(), col("amount"))).alias("cancelled_amount"),
            F.sum("amount").alias("net_amount"),
            *[
                count_if(is_first_in_period(depth)).alias(f"invoices_{depth}")
                for depth in depths
            ],
        )
        .withColumns(current_date_attrs)
    )
    depth = sum(1 - grouping(level) for level in DATE_HIERARCHY).cast("int")
    amount_columns = ("gross_amount", "cancelled_amount", "net_amount")
    period_totals = daily_totals.rollup(*DATE_HIERARCHY).agg(
        depth.alias("depth"),
        F.sum("line_count").alias("line_count"),
        get(array(*[F.sum(f"invoices_{index}") for index in depths]), depth).alias(
            "invoices"
        ),
        *[
            to_report_amount(coalesce_zero(F.sum(name))).alias(name)
            for name in amount_columns
        ],
    )
    return period_totals.select(
        "depth", *DATE_HIERARCHY, "line_count", "invoices", *amount_columns
    )


def compute_daily_trend(star: Star) -> DataFrame:
    """Compute gap-filled daily revenue per customer region, with rolling 7-day and year-to-date totals."""
    day = col("fecha")
    global_window = Window.partitionBy()
    region_window = Window.partitionBy("region").orderBy(day)
    # Fill date gaps by expanding each trading day up to the next one. A region's first also covers earlier dates.
    range_start = when(
        lag(day).over(region_window).isNull(), F.min(day).over(global_window)
    ).otherwise(day)
    range_end = coalesce(
        date_sub(lead(day).over(region_window), 1), F.max(day).over(global_window)
    )
    is_trading_day = day == col("trading_day")
    daily_series = (
        star.totals("region", "fecha")
        .withColumns({"trading_day": day, "covered": sequence(range_start, range_end)})
        .withColumn("fecha", explode("covered"))
        .select(
            "region",
            day,
            *[
                coalesce_zero(when(is_trading_day, col(name))).alias(name)
                for name in ("line_count", "amount")
            ],
        )
    )
    rolling_7d_window = region_window.rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy("region", year(day)).orderBy(day)
    return daily_series.withColumns(
        {
            "amount": to_report_amount("amount"),
            "amount_7d": to_report_amount(F.sum("amount").over(rolling_7d_window)),
            "amount_ytd": to_report_amount(F.sum("amount").over(ytd_window)),
        }
    )


def compute_monthly_growth(star: Star) -> DataFrame:
    """Compare each customer region's monthly revenue month over month and year over year."""
    month_window = Window.partitionBy("region").orderBy(col("anio") * 12 + col("mes"))

    def lag_amount(months: int) -> Column:
        return F.max("amount").over(month_window.rangeBetween(-months, -months))

    return (
        star.totals("region", "anio", "mes")
        .select("region", "anio", "mes", to_report_amount("amount").alias("amount"))
        .withColumns(
            {"prior_month_amount": lag_amount(1), "prior_year_amount": lag_amount(12)}
        )
        .withColumns(
            {
                "month_ratio": safe_divide(col("amount"), col("prior_month_amount")),
                "year_ratio": safe_divide(col("amount"), col("prior_year_amount")),
            }
        )
    )
