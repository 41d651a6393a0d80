"""Reports on registered customers, built from enriched lines.

Lines are aggregated by customer and month before any window function, so even the largest
customer's window partition is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from starmart.functions.calendar import month_start, calendar_months_between
from starmart.functions.money import coalesce_zero, safe_divide, to_report_amount
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import add_running_aggregates
from starmart.plans.enrichment import (
    UNKNOWN_CUSTOMER,
    is_sale,
    filter_registered_customers,
)

_NUM_SCORE_BUCKETS = 5


def compute_rfm_measures(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency (days since last sale), frequency (invoice count) and monetary value (spend)."""
    customers = filter_registered_customers(lines.filter(is_sale())).groupBy(
        "customer_id"
    )
    customers = customers.agg(
        F.max("fecha").alias("last_day"),
        count_distinct("invoice_no").alias("frequency"),
        to_report_amount(coalesce_zero(F.sum("valor_bruto"))).alias("monetary"),
    )
    customers, metrics = ObservedDataFrame(
        customers, {"today": F.max("last_day")}
    ).materialize()
    recency = datediff(lit(metrics["today"]).cast("date"), "last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Extend ``compute_rfm_measures`` with 1-5 quintile scores, based on the share of customers ranked strictly lower.

    Scores are monotonic in each measure, so ranking the distinct values once yields each score's lower
    bound. Those fifteen thresholds are then applied without sorting or joining the customers.
    """
    customers = compute_rfm_measures(lines)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = customers.select(
        *[column.cast("double").alias(name) for name, column in measures.items()]
    )
    histogram = (
        values.unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative = add_running_aggregates(
        histogram, ["measure"], ["merit"], {"through": (F.sum, col("count"))}
    )
    score = expr(
        f"1 + {_NUM_SCORE_BUCKETS} * (through - count) DIV {max(customers.count(), 1)}"
    )
    thresholds = (
        cumulative.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_column(measure: str) -> Column:
        eligible_scores = [
            when(measures[measure] >= row.lowest, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *eligible_scores)).cast("int")

    return customers.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    monthly = filter_registered_customers(lines.filter(is_sale())).groupBy(
        "customer_id", month_start("fecha").alias("month")
    )
    activity = (
        monthly.agg(F.sum("valor_bruto").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            to_report_amount(F.sum("amount")).alias("amount"),
        )
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "amount",
    )


def build_monthly_snapshot(lines: DataFrame) -> DataFrame:
    """Return each customer's invoice count, spend and lifetime spend for every month since their first, active or not."""
    monthly = lines.groupBy(
        "customer_id", month_start("fecha").alias("active_month")
    ).agg(
        count_distinct(when(is_sale(), col("invoice_no"))).alias("invoices"),
        coalesce_zero(F.sum("valor_bruto")).alias("amount"),
    )
    monthly, metrics = ObservedDataFrame(
        monthly, {"final_month": F.max("active_month")}
    ).materialize()
    customer_window = Window.partitionBy("customer_id").orderBy("active_month")
    # Forward-fill each active month across the inactive months before the next active one.
    fill_end = coalesce(
        add_months(lead("active_month").over(customer_window), -1),
        lit(metrics["final_month"]),
    )
    history = monthly.filter(col("customer_id") != UNKNOWN_CUSTOMER).withColumns(
        {
            "lifetime_amount": F.sum("amount").over(customer_window),
            "last_order_month": F.max(
                when(col("invoices") > 0, col("active_month"))
            ).over(customer_window),
            "covered": sequence(
                lit(0), calendar_months_between("active_month", fill_end)
            ),
        }
    )
    is_active = col("later") == 0
    month = add_months("active_month", col("later"))
    return history.withColumn("later", explode("covered")).select(
        "customer_id",
        month.alias("month_start"),
        coalesce_zero(when(is_active, col("invoices"))).alias("invoices"),
        to_report_amount(coalesce_zero(when(is_active, col("amount")))).alias("amount"),
        to_report_amount("lifetime_amount").alias("lifetime_amount"),
        calendar_months_between("last_order_month", month).alias("idle_months"),
    )
