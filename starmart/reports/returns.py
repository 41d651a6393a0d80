"""FIFO allocation of returns to a customer's earlier purchases of the same product.

Each purchase and each return maps to an interval of the cumulative units purchased for its
customer and product. An allocation is the overlap of a purchase interval and a return interval.
Everything is derived from running aggregates, so even a skewed key is processed by many tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from starmart.functions.money import coalesce_zero, to_report_amount
from starmart.operators.lookup import lookup_join
from starmart.operators.ordering import add_running_aggregates
from starmart.plans.enrichment import (
    UNKNOWN_CUSTOMER,
    has_product,
    is_purchase,
    is_sale,
)
from starmart.storage.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
# Purchases sort first on ties, so a return can match a purchase with the same timestamp.
_CHRONOLOGICAL_ORDER = ["invoice_date", "is_return", "line_pos"]
_UNITS = "decimal(12,3)"
_TOTAL_UNITS = "decimal(30,3)"


class Allocation(NamedTuple):
    """Return-to-purchase ``allocations`` and the unallocated remainder of each return (``rests``)."""

    allocations: DataFrame
    rests: DataFrame


def extract_movements(lines: DataFrame) -> DataFrame:
    """Materialize the purchases and returns from enriched lines, with the absolute quantity as ``units``."""
    movements = lines.filter(is_purchase() | (~is_sale() & (col("cantidad") != 0)))
    movements = movements.withColumns(
        {"is_return": ~is_sale(), "units": F.abs("cantidad")}
    )
    return materialize(
        movements.select(
            *_CUSTOMER_PRODUCT_KEY,
            *_CHRONOLOGICAL_ORDER,
            "fecha",
            "units",
            "precio_unitario",
        )
    )


def allocate_returns_fifo(movements: DataFrame) -> Allocation:
    """Allocate each return to the oldest unallocated units purchased by that time. Anonymous lines never match."""
    can_match = has_product() & (col("customer_id") != UNKNOWN_CUSTOMER)
    return_keys = materialize(
        movements.filter(col("is_return") & can_match)
        .select(*_CUSTOMER_PRODUCT_KEY)
        .distinct()
    )
    intervals = materialize(
        _add_unit_intervals(
            lookup_join(movements, return_keys, _CUSTOMER_PRODUCT_KEY, "left_semi")
        )
    )

    matchable_remainders = intervals.filter("is_return").withColumn(
        "units", col("units") - col("stop") + col("start")
    )
    all_remainders = matchable_remainders.unionByName(
        movements.filter(col("is_return") & ~can_match), allowMissingColumns=True
    )
    unallocated = all_remainders.select(
        col("line_pos").alias("return_pos"), "fecha", col("units").cast(_UNITS)
    )
    return Allocation(
        _find_interval_overlaps(intervals.filter("stop > start")),
        unallocated.filter("units > 0"),
    )


def _add_unit_intervals(movements: DataFrame) -> DataFrame:
    """Add the ``start`` and ``stop`` of the unit interval that each line purchases or returns.

    A return starts at the number of units already allocated: all earlier returned units, minus the
    largest excess of returns over purchases so far, because later purchases cannot cover that excess.
    """
    is_return = col("is_return")
    units = col("units")
    quantities = {
        "bought": when(is_return, 0).otherwise(units),
        "returned": when(is_return, units).otherwise(0),
    }
    running_totals = add_running_aggregates(
        movements,
        _CUSTOMER_PRODUCT_KEY,
        _CHRONOLOGICAL_ORDER,
        {name: (F.sum, quantity) for name, quantity in quantities.items()},
    )
    cumulative_bought = col("bought").cast(_TOTAL_UNITS)
    returned_before = col("returned").cast(_TOTAL_UNITS) - quantities["returned"]
    balance_before = (cumulative_bought - quantities["bought"] - returned_before).cast(
        _TOTAL_UNITS
    )
    with_min_balance = add_running_aggregates(
        running_totals,
        _CUSTOMER_PRODUCT_KEY,
        _CHRONOLOGICAL_ORDER,
        {"lowest": (F.min, balance_before)},
    )
    start = (
        when(is_return, returned_before + col("lowest"))
        .otherwise(cumulative_bought - units)
        .cast(_TOTAL_UNITS)
    )
    stop = least(start + units, cumulative_bought).cast(_TOTAL_UNITS)
    return with_min_balance.select(
        *movements.columns, start.alias("start"), stop.alias("stop")
    )


def _find_interval_overlaps(intervals: DataFrame) -> DataFrame:
    """Find overlaps by pairing the latest purchase with the latest return at each interval start."""
    is_return = col("is_return")
    interval = struct("stop", "line_pos", "fecha", "precio_unitario")
    latest_intervals = {
        "purchase": (F.max, when(~is_return, interval)),
        "taker": (F.max, when(is_return, interval)),
    }
    overlaps = add_running_aggregates(
        intervals, _CUSTOMER_PRODUCT_KEY, ["start", "is_return"], latest_intervals
    ).filter("taker.stop > start")
    return overlaps.select(
        col("taker.line_pos").alias("return_pos"),
        col("purchase.line_pos").alias("purchase_pos"),
        (least("purchase.stop", "taker.stop") - col("start"))
        .cast(_UNITS)
        .alias("units"),
        "purchase.fecha",
        "purchase.precio_unitario",
    )


def validate_allocation_balance(movements: DataFrame, allocation: Allocation) -> None:
    """Raise ``RuntimeError`` unless allocated and unallocated units sum to the total units returned."""
    accounted_units = allocation.allocations.select("units").union(
        allocation.rests.select("units")
    )
    difference = (
        accounted_units.union(movements.filter("is_return").select(-col("units")))
        .agg(F.sum("units"))
        .first()[0]
    )
    if difference:
        raise RuntimeError(
            f"The allocations differ from the returns by {difference} units."
        )


def compute_net_sales(movements: DataFrame, allocation: Allocation) -> DataFrame:
    """Compute daily sold, returned and unallocated units, with gross and net amounts.

    Allocated returns count toward the original sale date, and unallocated units toward the return date.
    """
    line_amount = col("units") * col("precio_unitario")

    def to_ledger_entries(
        df: DataFrame, units_alias: str, **amounts: Column
    ) -> DataFrame:
        return df.select(
            "fecha",
            col("units").alias(units_alias),
            *[amount.alias(name) for name, amount in amounts.items()],
        )

    ledger = (
        to_ledger_entries(
            movements.filter("NOT is_return"),
            "units_sold",
            gross_amount=line_amount,
            net_amount=line_amount,
        )
        .unionByName(
            to_ledger_entries(
                allocation.allocations, "units_returned", net_amount=-line_amount
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            to_ledger_entries(allocation.rests, "units_unallocated"),
            allowMissingColumns=True,
        )
        .unionByName(
            movements.filter("is_return").select("fecha"), allowMissingColumns=True
        )
    )
    unit_columns = ("units_sold", "units_returned", "units_unallocated")
    amount_columns = ("gross_amount", "net_amount")
    return ledger.groupBy("fecha").agg(
        *[
            coalesce_zero(F.sum(name)).cast("double").alias(name)
            for name in unit_columns
        ],
        *[
            to_report_amount(coalesce_zero(F.sum(name))).alias(name)
            for name in amount_columns
        ],
    )
