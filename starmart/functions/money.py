"""Money arithmetic.

Amounts stay decimal until they are reported, so totals do not depend on partitioning.
Only the final value is rounded (half away from zero) and cast to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_mod, when

# One digit below Spark's maximum precision, so adding two totals preserves the scale of 7.
TOTAL_DECIMAL_TYPE = "decimal(37,7)"


def round_money(amount: Column | str) -> Column:
    """Round an amount to two places, keeping it decimal for exact ranking and comparison."""
    return F.round(amount, 2)


def to_report_amount(amount: Column | str) -> Column:
    """Round a decimal amount to two places and cast it to double for reporting."""
    return round_money(amount).cast("double")


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(number, lit(0))


def to_report_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded for reporting, or null if ``count`` is zero.

    Decimal division rounds, so a second rounding could round up a mean just below half a
    penny. Subtracting the remainder first makes the quotient exact to three decimal places.
    """
    total = total.cast(TOTAL_DECIMAL_TYPE)
    remainder = try_mod(total, count * expr("0.001"))
    return to_report_amount(try_divide(total - remainder, count))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
