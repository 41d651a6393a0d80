"""Forecast daily revenue per region several weeks ahead.

Lines are aggregated by region and day first, so all later steps run on a small table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    signum,
    weekday,
    when,
)

from starmart.functions.money import coalesce_zero, safe_divide, to_report_amount
from starmart.learning.outcome import ModelResult
from starmart.operators.metrics import ObservedDataFrame
from starmart.plans.enrichment import is_sale

# Both periods are whole weeks, so that weekdays stay aligned.
_LEVEL_WINDOW_DAYS = 13 * 7
_YEAR_DAYS = 52 * 7
# Daily revenue is capped at this regional percentile for training: higher values are usually data entry errors.
_TYPICAL_PERCENTILE = 0.99


def forecast_revenue(lines: DataFrame, horizon_days: int = 28) -> ModelResult:
    """Forecast the last ``horizon_days`` from the preceding history, and return forecasts alongside actuals.

    A forecast is the product of three estimated factors: the region's level in the last quarter, a
    day-of-week factor, and the seasonal change that followed the same quarter a year earlier.
    The last two are pooled over all regions, as a small region has too few sales to estimate them.
    The baseline is each region's mean daily revenue.
    """
    region_window = Window.partitionBy("region")
    train_revenue = when(col("age") >= 0, col("actual"))
    cap = percentile(when(train_revenue > 0, train_revenue), _TYPICAL_PERCENTILE).over(
        region_window
    )
    clipped_revenue = when(
        train_revenue.isNotNull(), least(greatest(train_revenue, lit(0)), cap)
    )
    level = _mean_over_days("revenue", 0, _LEVEL_WINDOW_DAYS).over(region_window)
    forecast = level * _weekday_factor() * _season_factor(horizon_days)
    held_out = (
        _build_date_spine(lines, horizon_days)
        .withColumn("revenue", clipped_revenue)
        .withColumns(
            {"forecast": forecast, "baseline": avg(train_revenue).over(region_window)}
        )
        .filter("age < 0")
        .select("region", "fecha", "actual", "forecast", "baseline")
    )
    errors = {
        f"{name}_error": F.sum(F.abs(col(name) - col("actual")))
        for name in ("forecast", "baseline")
    }
    forecasts, metrics = ObservedDataFrame(held_out, errors).materialize()
    return ModelResult(forecasts.drop("baseline"), metrics)


def _mean_over_days(column: str, min_age: int, num_days: int) -> Column:
    return avg(when(col("age").between(min_age, min_age + num_days - 1), col(column)))


def _weekday_factor() -> Column:
    mean = avg("revenue")
    factor = safe_divide(
        mean.over(Window.partitionBy(weekday("fecha"))), mean.over(Window.partitionBy())
    )
    return coalesce(factor, lit(1))


def _season_factor(horizon_days: int) -> Column:
    """Return last year's ratio of horizon to prior-quarter mean revenue, or 1 if there were too few trading days."""
    global_window = Window.partitionBy()
    horizon_mean = _mean_over_days(
        "revenue", _YEAR_DAYS - horizon_days, horizon_days
    ).over(global_window)
    quarter_mean = _mean_over_days("revenue", _YEAR_DAYS, _LEVEL_WINDOW_DAYS).over(
        global_window
    )
    was_trading = (
        _mean_over_days("is_open", _YEAR_DAYS, _LEVEL_WINDOW_DAYS).over(global_window)
        > 0.5
    )
    return coalesce(when(was_trading, safe_divide(horizon_mean, quarter_mean)), lit(1))


def _build_date_spine(lines: DataFrame, horizon_days: int) -> DataFrame:
    """Build one row per day for each region with training data. ``age`` counts back from the last training day."""
    sales = (
        lines.filter(is_sale())
        .groupBy("region", "fecha")
        .agg(F.sum("valor_bruto").alias("amount"))
    )
    sales, date_range = ObservedDataFrame(
        sales, {"first": F.min("fecha"), "last": F.max("fecha")}
    ).materialize()
    start_date, end_date = (lit(day).cast("date") for day in date_range.values())
    age = datediff(end_date, "fecha") - horizon_days
    regions = sales.filter(age >= 0).select("region").distinct()
    date_spine = regions.withColumn("fecha", explode(sequence(start_date, end_date)))
    return date_spine.join(sales, ["region", "fecha"], "left").select(
        "region",
        "fecha",
        age.alias("age"),
        to_report_amount(coalesce_zero("amount")).alias("actual"),
        signum(count("amount").over(Window.partitionBy("fecha"))).alias("is_open"),
    )
