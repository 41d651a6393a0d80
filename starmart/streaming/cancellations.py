"""Alert when a customer cancels a product within 24 hours of buying it.

A stream-stream join would pair each cancellation with every purchase in its time window. Two
timestamps per day are enough instead: a cancellation is quick if it occurs at or after that day's
first purchase, or at most 24 hours after the previous day's last purchase. Unmatched cancellations
stay pending, because the purchase may arrive late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, expr

from starmart.operators.filtering import get_min_max_literals
from starmart.operators.lookup import lookup_join
from starmart.operators.sieve import sift
from starmart.plans.enrichment import (
    has_product,
    is_purchase,
    is_sale,
    filter_registered_customers,
)
from starmart.storage.scratch import materialize
from starmart.storage.snapshot import Snapshot
from starmart.streaming.runtime import StreamJob, create_foreach_batch_job

ALERTS_TABLE = "quick_cancellations"
PENDING_TABLE = "waiting_cancellations"
PURCHASE_DAYS_TABLE = "purchase_days"

_ALERT_COLUMNS = (
    "line_pos",
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_date",
    "valor_bruto",
)
_PURCHASE_DAY_KEY = ["customer_id", "stock_code", "fecha"]


def alert_quick_cancellations(lines: DataFrame, path: str) -> StreamJob:
    """Append each quick cancellation in a stream of enriched lines to the alerts table exactly once."""
    eligible_df = filter_registered_customers(
        lines.filter(has_product() & (is_purchase() | ~is_sale()))
    )
    return create_foreach_batch_job(
        eligible_df.select(*_ALERT_COLUMNS, "fecha", "indicador_cancelacion"),
        path,
        _emit_alerts,
    )


def _emit_alerts(snapshot: Snapshot, lines: DataFrame) -> None:
    # Customers rarely buy a product twice in a day, so append purchases as they arrive and aggregate on read.
    timestamp_columns = [
        col("invoice_date").alias(bound) for bound in ("first", "last")
    ]
    snapshot.append(
        PURCHASE_DAYS_TABLE,
        lines.filter(is_sale()).select(*_PURCHASE_DAY_KEY, *timestamp_columns),
    )

    # Every new match involves a line from this batch, so skip stored rows more than a day outside its date range.
    in_date_range = col("fecha").between(
        *get_min_max_literals(lines, date_sub("fecha", 1), date_add("fecha", 1))
    )
    cancellations_df = lines.filter(~is_sale()).select(*_ALERT_COLUMNS, "fecha")
    if PENDING_TABLE in snapshot:
        cancellations_df = cancellations_df.unionByName(
            snapshot.read(PENDING_TABLE).filter(in_date_range)
        )
    bounds_df = _get_purchase_bounds(
        snapshot.read(PURCHASE_DAYS_TABLE).filter(in_date_range),
        cancellations_df.select(*_PURCHASE_DAY_KEY),
    )
    is_quick = expr(
        "(first_today <= invoice_date OR last_yesterday + INTERVAL 24 HOURS >= invoice_date) IS TRUE"
    )
    flagged_df = materialize(
        lookup_join(cancellations_df, bounds_df, _PURCHASE_DAY_KEY).select(
            *cancellations_df.columns, is_quick.alias("is_quick")
        )
    )

    snapshot.append(ALERTS_TABLE, flagged_df.filter("is_quick").select(*_ALERT_COLUMNS))
    snapshot.merge(
        PENDING_TABLE,
        flagged_df.filter("NOT is_quick").drop("is_quick"),
        ["line_pos"],
        retire=flagged_df,
    )


def _get_purchase_bounds(purchase_days_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the first same-day and last previous-day purchase times for each given customer, product and date."""
    exploded_days = expr(
        """inline(array(
            struct(fecha, first AS first_today, NULL AS last_yesterday),
            struct(fecha + 1 AS fecha, NULL AS first_today, last AS last_yesterday)))"""
    )
    candidates_df = sift(
        purchase_days_df.select("customer_id", "stock_code", exploded_days),
        keys_df,
        _PURCHASE_DAY_KEY,
    )
    aggregations = [
        F.min("first_today").alias("first_today"),
        F.max("last_yesterday").alias("last_yesterday"),
    ]
    return materialize(
        candidates_df.groupBy(*_PURCHASE_DAY_KEY)
        .agg(*aggregations)
        .join(keys_df.distinct(), _PURCHASE_DAY_KEY, "left_semi")
    )
