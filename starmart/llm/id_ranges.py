"""Range-partition a corpus by id so it can be processed in id order without a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    greatest,
    lead,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from starmart.session import get_shuffle_partitions

RING_ORDER = ("range", "is_copy", "doc_id", "variant")
# Ranges are hash-partitioned across tasks, so several ranges per task are needed to avoid skew.
_RANGES_PER_TASK = 8


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<bigint>")


def search_sorted(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` using binary search. Return 0 for null."""
    steps = _bigint_array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        return when(
            get(_bigint_array_literal(bounds), next_index - 1) <= value, next_index
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def partition_as_ring(documents: DataFrame) -> DataFrame:
    """Partition ``doc_id`` and ``text`` for ``lead_in_ring``, wrapping around from the last document to the first.

    Each id ``range`` ends with a copy of the next range's first row, flagged ``is_copy``; drop these
    after computing the lead values. Rows with the same id are ordered by text hash. Rows with a null
    id sort first and are skipped by the wraparound.
    """
    keyed_df = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("variant")
    )
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    probabilities = from_json(
        lit(str([i / num_ranges for i in range(num_ranges)])), "array<double>"
    )
    min_id, quantiles = keyed_df.agg(
        F.min("doc_id"), percentile_approx("doc_id", probabilities, 10 * num_ranges)
    ).first()
    # Approximate quantiles are actual ids from the data, so each bound is the first id of its range.
    bounds = [] if min_id is None else sorted({min_id, *quantiles})

    bucketed_df = keyed_df.withColumn(
        "range", greatest(search_sorted(col("doc_id"), bounds) - 1, lit(0))
    )
    is_range_start = col("doc_id") == get(_bigint_array_literal(bounds), col("range"))
    is_copy = explode(when(is_range_start, lit([False, True])).otherwise(lit([False])))
    target_range = pmod(
        col("range") - col("is_copy").cast("int"), lit(max(len(bounds), 1))
    )
    ring_df = bucketed_df.withColumn("is_copy", is_copy).withColumn(
        "range", target_range
    )
    return ring_df.repartition(num_ranges // _RANGES_PER_TASK, "range")


def lead_in_ring(column: str) -> Column:
    """Return the column's value in the next row of a ring. The window reuses the ring's partitioning."""
    return lead(column).over(Window.partitionBy(RING_ORDER[0]).orderBy(*RING_ORDER[1:]))
