"""Row numbers and running aggregates that scale to large tables and groups.

A window function processes each window partition in a single task. These operators instead
range-partition the data, compute within each range, and add the contribution of the preceding
ranges. Spark samples range boundaries nondeterministically, so the partitioned data is
materialized once and both passes read that copy.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starmart.storage.scratch import materialize

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]

_RANGE_ID = "_range"
_IS_CARRY = "_is_carry"
# ``monotonically_increasing_id`` stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally by range-partitioning on ``order_by`` and sorting within each partition."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def add_row_numbers_to_sorted(
    df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers to the output of ``range_partition_and_sort``.

    The input may have been projected and filtered since sorting. The result is backed by
    materialized data, so it is cheap to reuse.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    partitioned = materialize(
        df.withColumns({_RANGE_ID: spark_partition_id(), output_col: row_offset})
    )
    size_by_range = dict(partitioned.groupBy(_RANGE_ID).count().collect())
    sizes = [
        size_by_range.get(range_id, 0)
        for range_id in range(max(size_by_range, default=0))
    ]
    range_starts = from_json(
        lit(str(list(accumulate(sizes, initial=after + 1)))), "array<bigint>"
    )
    return partitioned.withColumn(
        output_col, get(range_starts, col(_RANGE_ID)) + col(output_col)
    ).drop(_RANGE_ID)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. The ordering must have no ties."""
    return add_row_numbers_to_sorted(
        range_partition_and_sort(df, order_by), output_col, after
    )


def get_narrowest_integer_type(max_value: int) -> str:
    """Return ``int`` if it can hold ``max_value``, else ``bigint``. In an array, ``int`` uses half the space."""
    return "int" if max_value < 2**31 else "bigint"


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add cumulative aggregates within each group, up to and including the current row.

    ``aggregates`` maps each output column to a function and its input, e.g. ``(F.sum, F.col("n"))``.
    The function must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    """
    inputs = df.withColumns({name: expr for name, (_, expr) in aggregates.items()})
    partitioned = materialize(
        inputs.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_ID, spark_partition_id()
        )
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    # When a group spans several ranges, seed each later range with a carry row aggregating the earlier ones.
    range_window = Window.partitionBy(*group_cols).orderBy(_RANGE_ID)
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = (
        partitioned.groupBy(*group_cols, _RANGE_ID)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {name: expr.over(preceding_ranges) for name, expr in agg_exprs.items()}
        )
        .withColumn(_IS_CARRY, row_number().over(range_window) > 1)
        .filter(_IS_CARRY)
    )
    running_window = (
        Window.partitionBy(*group_cols, _RANGE_ID)
        .orderBy(desc(_IS_CARRY), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn(_IS_CARRY, lit(False))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(~col(_IS_CARRY))
        .drop(_RANGE_ID, _IS_CARRY)
    )
