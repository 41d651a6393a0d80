"""Sessionize registered customers' orders from a stream of enriched lines.

Spark's ``session_window`` needs a watermark to emit a session and processes each customer in a single
task. This module instead logs pre-aggregated activity, and each micro-batch recomputes only the
affected time range for each customer, so a late-arriving line can merge two sessions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, make_dt_interval

from starmart.functions.money import to_report_amount
from starmart.operators.filtering import get_min_max_literals
from starmart.operators.lookup import lookup_join
from starmart.operators.sessions import time_slot, assign_sessions
from starmart.plans.enrichment import filter_registered_customers
from starmart.storage.scratch import materialize
from starmart.storage.snapshot import Snapshot
from starmart.streaming.runtime import StreamJob, create_foreach_batch_job

ACTIVITY_TABLE = "customer_activity"
SESSIONS_TABLE = "customer_sessions"


def track_sessions(
    lines: DataFrame, path: str, gap_seconds: int = 30 * 60
) -> StreamJob:
    """Create a job that maintains one row per customer session, splitting on gaps longer than ``gap_seconds``."""
    customer_lines = filter_registered_customers(lines).select(
        "customer_id", "invoice_no", "invoice_date", "valor_bruto"
    )
    return create_foreach_batch_job(
        customer_lines,
        path,
        partial(_recompute_sessions, gap_seconds),
        prepare=partial(_aggregate_activity, gap_seconds),
    )


def _time_bounds(
    start_col: str = "first_time", end_col: str = "last_time"
) -> list[Column]:
    return [F.min(start_col).alias("first_time"), F.max(end_col).alias("last_time")]


def _aggregate_activity(gap_seconds: int, lines: DataFrame) -> DataFrame:
    by_slot = lines.groupBy(
        "customer_id",
        "invoice_no",
        time_slot(col("invoice_date"), gap_seconds).alias("slot"),
    )
    agg_exprs = [count("*").alias("line_count"), F.sum("valor_bruto").alias("amount")]
    return by_slot.agg(*_time_bounds("invoice_date", "invoice_date"), *agg_exprs).drop(
        "slot"
    )


def _aggregate_sessions(activity: DataFrame, gap_seconds: int) -> DataFrame:
    by_session = assign_sessions(activity, ["customer_id"], gap_seconds).groupBy(
        "customer_id", "session_no"
    )
    return by_session.agg(
        *_time_bounds(),
        F.sum("line_count").alias("line_count"),
        count_distinct("invoice_no").alias("invoices"),
        to_report_amount(F.sum("amount")).alias("amount"),
    ).drop("session_no")


def _filter_near_spans(
    df: DataFrame, spans: DataFrame, margin_seconds: int
) -> DataFrame:
    """Return the rows within ``margin_seconds`` of their customer's overall time range in ``spans``."""
    margin = make_dt_interval(secs=lit(margin_seconds))
    customer_bounds = spans.groupBy("customer_id").agg(
        (F.min("first_time") - margin).alias("reach_from"),
        (F.max("last_time") + margin).alias("reach_to"),
    )
    start, end = get_min_max_literals(spans, "first_time", "last_time")
    in_range_df = df.filter(
        (col("last_time") >= start - margin) & (col("first_time") <= end + margin)
    )
    joined_df = lookup_join(
        in_range_df, materialize(customer_bounds), ["customer_id"], "inner"
    )
    return materialize(
        joined_df.filter("last_time >= reach_from AND first_time <= reach_to").select(
            *df.columns
        )
    )


def _recompute_sessions(
    gap_seconds: int, snapshot: Snapshot, activity: DataFrame
) -> None:
    snapshot.append(ACTIVITY_TABLE, activity)
    if SESSIONS_TABLE not in snapshot:
        snapshot.replace(SESSIONS_TABLE, _aggregate_sessions(activity, gap_seconds))
        return
    span_cols = ["customer_id", "first_time", "last_time"]
    affected_sessions = _filter_near_spans(
        snapshot.read(SESSIONS_TABLE).select(*span_cols), activity, gap_seconds
    )
    affected_activity = _filter_near_spans(
        snapshot.read(ACTIVITY_TABLE),
        affected_sessions.union(activity.select(*span_cols)),
        0,
    )
    snapshot.merge(
        SESSIONS_TABLE,
        _aggregate_sessions(affected_activity, gap_seconds),
        ["first_time", "customer_id"],
        retire=affected_sessions,
    )
