"""Audit metrics for a single load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from starmart.plans.enrichment import is_cancellation, parse_customer_id
from starmart.plans.staging import rename_and_cast, has_date


def audit_metrics() -> dict[str, Column]:
    """Return the audit aggregates to evaluate on typed lines, before undated lines are dropped."""
    has_valid_date = has_date()
    return {
        "rows_read": count("*"),
        "rows_dropped": count_if(~has_valid_date),
        "rows_staged": count_if(has_valid_date),
        "first_invoice_date": F.min("invoice_date"),
        "last_invoice_date": F.max("invoice_date"),
        "cancelled_lines": count_if(has_valid_date & is_cancellation()),
        "ids_filled": count_if(has_valid_date & parse_customer_id().isNull()),
    }


def audit(raw_lines: DataFrame) -> DataFrame:
    """Return one row with the date range and the counts of read, dropped, staged, cancelled and id-filled lines."""
    return rename_and_cast(raw_lines).agg(
        *[metric.alias(name) for name, metric in audit_metrics().items()]
    )
