"""Checks for anomalous lines and invoices. These only report issues; the load keeps all affected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, when, xxhash64

from starmart.functions.fingerprints import row_hash
from starmart.functions.money import safe_divide, to_report_amount
from starmart.operators.lookup import Lookup, find_hot_key_hashes, lookup_join
from starmart.operators.ranking import compute_lower_median
from starmart.plans.enrichment import filter_priced_sales
from starmart.plans.staging import STAGED_NAMES
from starmart.session import estimate_num_partitions
from starmart.storage.scratch import materialize

_HASHES_PER_TASK = 100_000
_HASH_BYTES = 48


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return groups of lines identical in all eight staged columns, with the excess revenue they add.

    Only lines whose hash occurs more than once are grouped by their full values.
    """
    hashed = lines.select(
        "line_pos",
        *STAGED_NAMES.values(),
        row_hash(list(STAGED_NAMES.values())).alias("hash"),
    )
    hashes = materialize(hashed.select("hash"))
    candidates = Lookup(_find_duplicate_hashes(hashes), ["hash"]).join(
        hashed, "left_semi", keys_like=hashes
    )
    groups = candidates.groupBy(*STAGED_NAMES.values()).agg(
        F.min("line_pos").alias("first_pos"),
        F.max("line_pos").alias("last_pos"),
        count("*").alias("copies"),
    )
    # Scale the quantity first to keep the product within 38 digits of precision and avoid rounding.
    surplus_units = (col("cantidad") * (col("copies") - 1)).cast("decimal(23,3)")
    surplus_amount = (surplus_units * col("precio_unitario")).cast("double")
    return groups.filter("copies > 1").select(
        "first_pos",
        "last_pos",
        "invoice_no",
        "stock_code",
        "copies",
        surplus_amount.alias("surplus_amount"),
    )


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return duplicate hashes. Most are unique, so only hot keys are pre-aggregated; the rest are repartitioned evenly."""
    row_count = hashes.count()
    is_hot = xxhash64("hash").isin(find_hot_key_hashes(hashes, ["hash"]))
    num_partitions = estimate_num_partitions(
        hashes.sparkSession, row_count, _HASHES_PER_TASK, row_count * _HASH_BYTES
    )
    non_hot_counts = (
        hashes.filter(~is_hot)
        .repartition(num_partitions, "hash")
        .groupBy("hash")
        .count()
    )
    return materialize(
        non_hot_counts.union(hashes.filter(is_hot).groupBy("hash").count())
        .filter("count > 1")
        .select("hash")
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return invoices with conflicting timestamps, customers or countries. A null country counts as a distinct value."""
    headers = lines.groupBy(
        "invoice_no", "invoice_date", "customer_id", "country"
    ).count()
    return (
        headers.groupBy("invoice_no")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("invoice_date").alias("time_count"),
            count_distinct("customer_id").alias("customer_count"),
            (
                count_distinct("country") + F.max(col("country").isNull().cast("int"))
            ).alias("country_count"),
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
        )
        .filter(greatest("time_count", "customer_count", "country_count") > 1)
    )


def _sign_label(column_name: str) -> Column:
    value = col(column_name)
    return (
        when(value > 0, "positive")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
        .otherwise("missing")
    )


def summarize_sign_patterns(lines: DataFrame) -> DataFrame:
    """Summarize lines by cancellation flag and the signs of quantity and price.

    Unflagged returns, write-offs and zero-price lines each appear as a separate combination.
    """
    signs = [
        _sign_label("cantidad").alias("quantity_sign"),
        _sign_label("precio_unitario").alias("price_sign"),
    ]
    return lines.groupBy("indicador_cancelacion", *signs).agg(
        count("*").alias("line_count"),
        count_distinct("invoice_no").alias("invoices"),
        to_report_amount(F.sum("valor_bruto")).alias("amount"),
    )


def find_price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median price."""
    sales = materialize(
        filter_priced_sales(lines).select(
            "line_pos", "invoice_no", "stock_code", "precio_unitario"
        )
    )
    medians = compute_lower_median(
        sales, ["stock_code"], "precio_unitario", "median_price"
    )
    price = col("precio_unitario")
    median = col("median_price")
    return (
        lookup_join(sales, medians, ["stock_code"], "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*sales.columns, median, safe_divide(price, median).alias("price_ratio"))
    )
