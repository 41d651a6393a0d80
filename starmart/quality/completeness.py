"""Source completeness checks for missing or duplicated invoices and days."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    desc,
    get,
    isnull,
    lead,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    weekday,
    when,
    xxhash64,
)

from starmart.functions.calendar import seconds_between
from starmart.functions.money import to_report_amount
from starmart.operators.lookup import lookup_join
from starmart.operators.ordering import add_running_aggregates
from starmart.plans.enrichment import UNKNOWN_CUSTOMER
from starmart.plans.staging import rename_and_cast, has_date
from starmart.storage.scratch import materialize

log = logging.getLogger(__name__)


def find_invoice_number_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of numbers missing from the warehouse's invoice sequence.

    ``undated`` counts the ``missing`` invoices that arrived but had all their lines dropped in staging.
    The rest never arrived, which suggests a lost export. Sales and cancellations share one sequence,
    so letter prefixes are ignored. Invoice numbers in any other format, or with over 18 digits, are
    excluded and their count is logged as a warning.
    """
    number = regexp_extract(
        "invoice_no", r"\A\s*+[A-Za-z]*+(\d{1,18})\s*+\z", 1
    ).try_cast("bigint")
    numbers = rename_and_cast(raw).withColumn("number", number)
    numbers = numbers.groupBy(
        "number", when(isnull("number"), col("invoice_no")).alias("misfit")
    )
    numbers = materialize(numbers.agg(bool_or(has_date()).alias("is_loaded")))
    if malformed_count := numbers.filter("number IS NULL").count():
        log.warning(
            "%d invoices have a number that is not of the sequence.", malformed_count
        )
    numbers = numbers.drop("misfit").dropna()
    # In descending order, a running minimum gives each row the loaded number that ends its gap. Each loaded
    # number also gets a marker row, sorted just before its own, which starts the gap above it.
    loaded_number = when(col("is_loaded"), col("number"))
    gap_starts = numbers.filter("is_loaded").selectExpr(
        "number", "false AS is_loaded", "true AS opens_gap"
    )
    entries = numbers.withColumn("opens_gap", lit(False)).unionByName(gap_starts)
    with_gap_end = add_running_aggregates(
        entries,
        [],
        [desc("number"), "is_loaded"],
        {"closes_at": (F.min, loaded_number)},
    )
    gaps = with_gap_end.groupBy("closes_at").agg(
        F.max(when(col("opens_gap"), col("number"))).alias("opens_at"),
        count_if(~col("is_loaded") & ~col("opens_gap")).alias("undated"),
    )
    return gaps.filter("closes_at > opens_at + 1").selectExpr(
        "opens_at + 1 AS first_missing",
        "closes_at - 1 AS last_missing",
        "closes_at - opens_at - 1 AS missing",
        "undated",
    )


def find_duplicate_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices that duplicate an earlier one under a different number, with the time between them.

    A gap of minutes suggests a double submission; weeks suggest a standing order. Two invoices are
    duplicates if they have the same lines in any order. They are compared by two sums of 64-bit line
    hashes to avoid collecting each invoice's lines, and each duplicate is linked only to the earliest.
    Invoices without a registered customer are excluded, as they cannot be attributed to the same buyer.
    """
    content = to_json(
        struct(
            "customer_id",
            "indicador_cancelacion",
            "stock_code",
            "cantidad",
            "precio_unitario",
        )
    )
    hash_sums = {
        f"hash_{seed}": F.sum(xxhash64(lit(seed), "content").cast("decimal(28,0)"))
        for seed in (1, 2)
    }
    invoices = materialize(
        lines.withColumn("content", content)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("time"),
            F.min(nullif("customer_id", lit(UNKNOWN_CUSTOMER))).alias("customer_id"),
            F.count("*").alias("line_count"),
            to_report_amount(F.sum("valor_bruto")).alias("amount"),
            *[hash_sum.alias(name) for name, hash_sum in hash_sums.items()],
        )
        .filter("customer_id IS NOT NULL")
    )
    earliest = F.min(struct("time", "invoice_no")).alias("earliest")
    groups = (
        invoices.groupBy(*hash_sums)
        .agg(earliest, F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = lookup_join(
        invoices, materialize(groups), list(hash_sums), "inner"
    ).filter("invoice_no != earliest.invoice_no")
    return duplicates.select(
        "invoice_no",
        col("earliest.invoice_no").alias("repeats"),
        "customer_id",
        seconds_between(col("earliest.time"), col("time")).alias("seconds_after"),
        "line_count",
        "amount",
    )


def check_daily_volume(
    lines: DataFrame, lookback_weeks: int = 8, factor: int = 3
) -> DataFrame:
    """Compare each calendar day's line count with the median for the same weekday in preceding weeks.

    ``status`` is ``missing`` for an empty day that usually has lines, ``low`` or ``high`` if the count is off
    the median by more than ``factor`` times, ``unknown`` if history is insufficient, and ``ok`` otherwise.
    This detects missing or double-loaded deliveries. The windows hold only one row per day.
    """
    day = col("fecha")
    count = col("line_count")
    baseline = col("usual_lines")
    date_range = sequence(
        day, coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    )
    daily_counts = (
        lines.groupBy(day)
        .count()
        .withColumn("covered", date_range)
        .select("count", posexplode("covered"))
    )
    daily_counts = daily_counts.selectExpr(
        "col AS fecha", "IF(pos = 0, count, 0) AS line_count"
    )

    lookback_window = (
        Window.partitionBy(weekday(day)).orderBy(day).rowsBetween(-lookback_weeks, -1)
    )
    prior_counts = sort_array(collect_list(count).over(lookback_window))
    status = (
        when(baseline.isNull(), "unknown")
        .when((count == 0) & (baseline > 0), "missing")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("ok")
    )
    median = when(
        size(prior_counts) == lookback_weeks,
        get(prior_counts, (lookback_weeks - 1) // 2),
    )
    return daily_counts.withColumn("usual_lines", median).withColumn("status", status)
