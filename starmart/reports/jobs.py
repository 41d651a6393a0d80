"""Report jobs over a data directory's landing table. Output goes to scratch space unless a path is given."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.enrichment import read_lines
from starmart.plans.star import read_star
from starmart.reports import (
    bridges,
    customers,
    estimates,
    invoices,
    periods,
    products,
    returns,
    revenue,
)
from starmart.storage.scratch import new_scratch_path
from starmart.storage.snapshot import Snapshot, save_result


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cancelled and non-cancelled lines by count, signed total and mean absolute amount."""
    return revenue.cancellation_summary(read_star(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer regions by revenue, net of cancellations."""
    return revenue.by_region(read_star(spark, data_dir))


def sales_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and revenue for each of the four time-of-day bands."""
    return revenue.by_time_band(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, excluding cancellations."""
    return revenue.top_products(read_star(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per customer region and month."""
    return revenue.top_products_by_region_month(read_star(spark, data_dir))


def weekday_band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer region's revenue by weekday and time-of-day band."""
    return revenue.weekday_band_pivot(read_star(spark, data_dir))


def geography_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by geography, customer type and year, with subtotals."""
    return revenue.geography_cube(read_star(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and invoice counts by year, quarter, month, week and day."""
    return periods.build_calendar_rollup(read_star(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per customer region, with rolling 7-day and year-to-date totals."""
    return periods.compute_daily_trend(read_star(spark, data_dir))


def monthly_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer region's monthly revenue month over month and year over year."""
    return periods.compute_monthly_growth(read_star(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into volume, price, and added or dropped products."""
    return bridges.build_price_volume_bridge(read_lines(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change by new, reactivated, expanding, contracting and lapsed customers."""
    return bridges.build_customer_bridge(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes covering 80, 15 and 5 percent of the total."""
    return products.assign_abc_classes(read_lines(spark, data_dir))


def product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate for each product."""
    return products.compute_cancellation_rates(read_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from the prices charged."""
    return products.build_price_history(read_lines(spark, data_dir))


def invoice_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the invoice-level fact table used to analyze basket size and order value."""
    return save_result(invoices.totals(read_lines(spark, data_dir)), output)


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses."""
    return invoices.match_cancellations(read_lines(spark, data_dir))


def returns_allocation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute net sales by sale date. Writes FIFO return ``allocations`` and unallocated remainders (``rests``)."""
    movements = returns.extract_movements(read_lines(spark, data_dir))
    snapshot = Snapshot(spark, output or new_scratch_path(spark, "returns"))
    allocation = returns.allocate_returns_fifo(movements)
    saved_allocation = returns.Allocation(
        *[
            snapshot.replace(table, df)
            for table, df in zip(allocation._fields, allocation)
        ]
    )
    returns.validate_allocation_balance(movements, saved_allocation)
    snapshot.publish()
    return returns.compute_net_sales(movements, saved_allocation)


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of whole invoices: 5% of sales and 25% of cancellations."""
    return invoices.audit_sample(read_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each registered customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who buy again in later months."""
    return customers.compute_cohort_retention(read_lines(spark, data_dir))


def customer_month_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly snapshot of every registered customer's activity and lifetime value."""
    return save_result(
        customers.build_monthly_snapshot(read_lines(spark, data_dir)), output
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers and invoices per period."""
    return estimates.estimate_distinct_by_period(
        save_result(estimates.build_daily_sketches(read_lines(spark, data_dir)), output)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount percentiles per region and year."""
    return estimates.estimate_amount_quantiles(read_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's most frequently ordered products, with estimated line counts."""
    return estimates.estimate_frequent_products(read_lines(spark, data_dir))
