"""Invoice-level reports: totals, cancellation matching and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from starmart.functions.calendar import seconds_between
from starmart.functions.money import to_report_amount
from starmart.operators.asof import asof_join
from starmart.operators.lookup import lookup_join
from starmart.plans.enrichment import (
    is_cancellation,
    is_purchase,
    is_sale,
    filter_registered_customers,
)
from starmart.storage.scratch import materialize

_SAMPLE_HASH_RANGE = 1 << 32


def totals(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice. If timestamps or customers conflict, use the first line in source order."""
    header_columns = ("invoice_date", "customer_id", "indicador_cancelacion")
    return lines.groupBy("invoice_no").agg(
        *[min_by(name, "line_pos").alias(name) for name in header_columns],
        count("*").alias("line_count"),
        count_distinct("stock_code").alias("products"),
        F.sum("cantidad").cast("double").alias("units"),
        to_report_amount(F.sum("valor_bruto")).alias("amount"),
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation line to the same registered customer's latest prior purchase of the product."""
    join_keys = ["customer_id", "stock_code"]
    columns = ["line_pos", "invoice_no", *join_keys, "invoice_date"]
    cancellations = materialize(lines.filter(is_cancellation()).select(*columns))
    purchases = filter_registered_customers(lines.filter(is_purchase())).select(
        *columns
    )
    candidates = lookup_join(
        materialize(purchases),
        materialize(cancellations.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    matched = asof_join(
        cancellations,
        candidates,
        join_keys,
        "invoice_date",
        ["invoice_date", "line_pos"],
        "sale",
    )
    return matched.select(
        "line_pos",
        "invoice_no",
        *join_keys,
        col("sale.line_pos").alias("sale_pos"),
        col("sale.invoice_no").alias("sale_invoice_no"),
        seconds_between(col("sale.invoice_date"), col("invoice_date")).alias(
            "seconds_after"
        ),
    )


def audit_sample(
    lines: DataFrame,
    seed: int = 42,
    sale_rate: float = 0.05,
    cancellation_rate: float = 0.25,
) -> DataFrame:
    """Return all lines of a random sample of invoices, weighted by the inverse of the sampling rate.

    Sampling uses a seeded hash of the invoice number, so it needs no shuffle, keeps an invoice's
    lines together, and is deterministic regardless of input partitioning.
    """
    rate = when(is_sale(), sale_rate).otherwise(cancellation_rate)
    sample_hash = pmod(
        xxhash64(lit(seed).cast("bigint"), "invoice_no"), lit(_SAMPLE_HASH_RANGE)
    )
    return lines.filter(sample_hash < rate * _SAMPLE_HASH_RANGE).select(
        "line_pos",
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "cantidad",
        "precio_unitario",
        "valor_bruto",
        "indicador_cancelacion",
        (1 / rate).alias("sample_weight"),
    )
