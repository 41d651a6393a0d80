"""Maintain a daily revenue summary incrementally by applying deltas from new batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.money import TOTAL_DECIMAL_TYPE, coalesce_zero, to_report_amount
from starmart.incremental import deliveries
from starmart.operators.lookup import lookup_join
from starmart.plans.enrichment import enrich
from starmart.plans.staging import stage
from starmart.sources.tables import TEXT_COLUMNS
from starmart.storage.scratch import materialize
from starmart.storage.snapshot import Snapshot

SUMMARY_TABLE = "daily_summary"
_SUMMARY_KEYS = ["fecha", "region"]


def build_daily_summary(raw: DataFrame) -> DataFrame:
    """Aggregate raw lines into a line count and exact amount by day and line-level region."""
    return _build_weighted_summary(raw.withColumn("weight", lit(1)))


def _build_weighted_summary(raw: DataFrame) -> DataFrame:
    signed_amount = when(col("weight") > 0, col("valor_bruto")).otherwise(
        -col("valor_bruto")
    )
    grouped = enrich(stage(raw)).groupBy(*_SUMMARY_KEYS)
    return grouped.agg(
        F.sum("weight").alias("line_count"),
        coalesce_zero(F.sum(signed_amount)).alias("amount"),
    )


def restate_summary(
    snapshot: Snapshot, initial_lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply the feed's pending batches to the stored summary and return the rows whose totals changed.

    The summary covers the raw ``initial_lines`` and all previously applied batches, which the feed must
    still contain. Of those lines, only the ones from re-sent invoices are parsed, so they can be retracted.
    """
    applied = deliveries.applied_batches(snapshot)
    pending = deliveries.pending_batches(snapshot, feed)
    applied_feed = deliveries.in_batches(feed, applied)
    if applied and applied_feed.select("batch_no").distinct().count() < len(applied):
        raise ValueError(
            f"The feed must still hold all the batches that are in {snapshot.path}: {list(applied)}."
        )
    existing_lines = (
        deliveries.current_lines(initial_lines, applied_feed)
        if applied
        else initial_lines
    )
    invoices, added_lines = deliveries.latest_versions(
        deliveries.in_batches(feed, pending)
    )
    retracted_lines = lookup_join(existing_lines, invoices, ["invoiceno"], "left_semi")
    deltas = added_lines.selectExpr(*TEXT_COLUMNS, "1 AS weight").union(
        retracted_lines.selectExpr(*TEXT_COLUMNS, "-1 AS weight")
    )

    previous_totals = snapshot.read(SUMMARY_TABLE).toDF(
        *_SUMMARY_KEYS, "lines_before", "amount_before"
    )
    updated_totals = materialize(
        _build_weighted_summary(deltas)
        .join(previous_totals, _SUMMARY_KEYS, "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("lines_before", "amount_before")}
        )
        .withColumn("line_count", col("lines_before") + col("line_count"))
        .withColumn(
            "amount", (col("amount_before") + col("amount")).cast(TOTAL_DECIMAL_TYPE)
        )
    )
    snapshot.merge(
        SUMMARY_TABLE,
        updated_totals.filter("line_count > 0"),
        _SUMMARY_KEYS,
        retire=updated_totals,
    )
    deliveries.publish_batches(snapshot, pending)

    change_kind = (
        when(col("lines_before") == 0, "added")
        .when(col("line_count") == 0, "removed")
        .otherwise("restated")
    )
    return updated_totals.select(
        *_SUMMARY_KEYS,
        change_kind.alias("change_kind"),
        "lines_before",
        col("line_count").alias("lines_after"),
        to_report_amount("amount_before").alias("amount_before"),
        to_report_amount("amount").alias("amount_after"),
    ).filter("lines_before != lines_after OR amount_before != amount_after")
