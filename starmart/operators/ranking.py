"""Rank-based selection within groups: latest record, top N and median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, max_by, struct

from starmart.operators.ordering import Order, add_running_aggregates
from starmart.storage.scratch import materialize


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols``, including nulls, from each key's latest row according to ``order_by``.

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    latest = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*key_cols).agg(latest.alias("_last")).select(*key_cols, "_last.*")


def get_latest_state_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Like ``get_latest_per_key``, but optimized for ``value_cols`` that rarely change within a key.

    Spark uses sort aggregation for structs and hash aggregation for numbers. With a single ordering
    column, each distinct state is first reduced to its latest position, so only those rows are sorted.
    """
    if len(order_by) == 1:
        df = df.groupBy(*key_cols, *value_cols).agg(
            F.max(order_by[0]).alias(order_by[0])
        )
    return get_latest_per_key(df, key_cols, order_by, value_cols)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    size: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``size`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle (for sizes below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)


def compute_lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, using the lower middle value for even counts. Assumes no nulls.

    Uses a cumulative count over the distinct values, because Spark's ``median`` would hold
    all of a group's values in one task.
    """
    histogram = materialize(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("_weight"))
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("_weight").alias("_size"))
    # The size row has a null value, so it sorts first and the running max forward-fills the size across its group.
    cumulative_counts = add_running_aggregates(
        histogram.unionByName(group_sizes, allowMissingColumns=True),
        group_cols,
        [asc_nulls_first(value_col)],
        {"_through": (F.sum, col("_weight")), "_size": (F.max, col("_size"))},
    )
    is_median = expr("2 * _through >= _size AND 2 * (_through - _weight) < _size")
    return materialize(
        cumulative_counts.filter(is_median).select(
            *group_cols, col(value_col).alias(output_col)
        )
    )
