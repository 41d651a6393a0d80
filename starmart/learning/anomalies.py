"""Flag invoices that are anomalous for their customer, for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    sqrt,
    struct,
)

from starmart.functions.money import coalesce_zero, safe_divide, to_report_amount
from starmart.operators.lookup import Lookup, lookup_join
from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ranking import compute_lower_median
from starmart.plans.enrichment import filter_priced_sales
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize

ANOMALY_FEATURES = ("size", "value", "prices", "hour", "products")
_TWO_SIDED_FEATURES = ("size", "value")

# Each customer's sales and cancellations form separate peer groups.
_PEER_GROUP_KEYS = ["customer_id", "indicador_cancelacion"]
# Weight of the global prior, in invoices. Stabilises the estimates for customers with little history.
_PRIOR_INVOICES = 5
# Floor on the standard deviation, so that very regular customers are not flagged for minor changes.
_MIN_STDDEV = 0.1


def score_invoices(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with a z-score per feature, the combined ``anomaly_score`` and the ``main_reason``.

    Z-scores are computed against the customer's other invoices (leave-one-out), so that an outlier
    cannot skew its own baseline. The features are:

    - size and value: the logarithms of the line count and of the amount;
    - prices: the largest deviation of a unit price from that product's median;
    - hour: how rarely the customer orders at that hour of the day;
    - products: the share of lines whose product is on no other invoice of the customer.
    """
    z_scores = _compute_z_scores(_with_hour_rarity(_build_invoice_features(lines)))
    squares = {
        feature: col(f"{feature}_deviation") ** 2 for feature in ANOMALY_FEATURES
    }
    reasons = [
        struct(square.alias("square"), lit(feature).alias("trait"))
        for feature, square in squares.items()
    ]
    return z_scores.withColumns(
        {
            "anomaly_score": sqrt(sum(squares.values())),
            "main_reason": greatest(*reasons)["trait"],
        }
    )


def _compute_z_scores(invoices: DataFrame) -> DataFrame:
    """Compute leave-one-out z-scores by subtracting each invoice's contribution from its peer group's sums."""
    moments = {
        f"{feature}_{power}": col(feature) ** power
        for feature in ANOMALY_FEATURES
        for power in (1, 2)
    }
    invoices, priors = ObservedDataFrame(
        invoices, {name: avg(moment) for name, moment in moments.items()}
    ).materialize()
    sums = [F.sum(moment).alias(name) for name, moment in moments.items()]
    peer_stats = invoices.groupBy(*_PEER_GROUP_KEYS).agg(
        count("*").alias("peers"), *sums
    )

    def estimate_moment(name: str) -> Column:
        smoothed_sum = (
            col(name) - moments[name] + _PRIOR_INVOICES * (priors[name] or 0.0)
        )
        return smoothed_sum / (col("peers") - 1 + _PRIOR_INVOICES)

    def compute_z_score(feature: str) -> Column:
        mean = estimate_moment(f"{feature}_1")
        stddev = sqrt(
            greatest(estimate_moment(f"{feature}_2") - mean * mean, lit(_MIN_STDDEV**2))
        )
        z_score = (col(feature) - mean) / stddev
        return (
            z_score if feature in _TWO_SIDED_FEATURES else greatest(z_score, lit(0.0))
        )

    header_cols = [
        "invoice_no",
        *_PEER_GROUP_KEYS,
        "invoice_date",
        "line_count",
        "amount",
    ]
    z_scores = [
        compute_z_score(feature).alias(f"{feature}_deviation")
        for feature in ANOMALY_FEATURES
    ]
    return lookup_join(invoices, materialize(peer_stats), _PEER_GROUP_KEYS).select(
        *header_cols, *z_scores
    )


def _build_invoice_features(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per invoice, with its header columns and every feature except ``hour``."""
    purchase_keys = ["customer_id", "stock_code"]
    header_cols = ["invoice_date", *_PEER_GROUP_KEYS]
    lines = materialize(
        lines.select(
            "line_pos",
            "invoice_no",
            *header_cols,
            "stock_code",
            "precio_unitario",
            "valor_bruto",
        )
    )

    def find_one_off_purchases() -> DataFrame:
        is_one_off = (F.min("invoice_no") == F.max("invoice_no")).alias("is_one_off")
        return materialize(
            lines.groupBy(*purchase_keys).agg(is_one_off).filter("is_one_off")
        )

    def compute_median_prices() -> DataFrame:
        return compute_lower_median(
            filter_priced_sales(lines),
            ["stock_code"],
            "precio_unitario",
            "median_price",
        )

    medians, one_off_purchases = run_concurrently(
        lines.sparkSession, compute_median_prices, find_one_off_purchases
    )
    enriched = Lookup(medians, ["stock_code"]).join(
        lookup_join(lines, one_off_purchases, purchase_keys), keys_like=lines
    )
    price_deviation = F.abs(
        log(safe_divide(col("precio_unitario"), col("median_price")))
    )
    return enriched.groupBy("invoice_no").agg(
        *[min_by(name, "line_pos").alias(name) for name in header_cols],
        count("*").alias("line_count"),
        to_report_amount(F.sum("valor_bruto")).alias("amount"),
        log(count("*")).alias("size"),
        log1p(F.abs(coalesce_zero(F.sum("valor_bruto")))).alias("value"),
        coalesce_zero(F.max(price_deviation)).alias("prices"),
        (count("is_one_off") / count("*")).alias("products"),
    )


def _with_hour_rarity(invoices: DataFrame) -> DataFrame:
    """Add ``hour``: the negative log of the smoothed share of the customer's other invoices in the same hour."""
    invoices = invoices.withColumn("hora", F.hour("invoice_date"))
    share_exprs = {
        str(hour): avg((col("hora") == hour).cast("double")) for hour in range(24)
    }
    invoices, priors = ObservedDataFrame(invoices, share_exprs).materialize()
    prior_share = get(lit([share or 0.0 for share in priors.values()]), col("hora"))

    hourly_counts = invoices.groupBy("customer_id", "hora").agg(
        count("*").alias("in_hour")
    )
    hourly_counts = hourly_counts.withColumn(
        "in_all", F.sum("in_hour").over(Window.partitionBy("customer_id"))
    )
    share = (col("in_hour") - 1 + _PRIOR_INVOICES * prior_share) / (
        col("in_all") - 1 + _PRIOR_INVOICES
    )
    return lookup_join(
        invoices, materialize(hourly_counts), ["customer_id", "hora"]
    ).withColumn("hour", -log(share))
