"""As-of (point-in-time) join: match each row to the state of its key at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from starmart.operators.ordering import add_running_aggregates


def asof_join(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    history_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` holding the latest ``history`` row for the same key at or before ``time``.

    ``history_order`` is the history's time column followed by its tie-breakers. The struct is null
    where there is no such row; null keys and null times never match.

    Both sides are unioned into one timeline instead of being joined, so the work is linear and
    the timeline of a hot key is split across tasks.
    """
    history_time_col = history_order[0]
    value_cols = [
        column for column in history.columns if column not in (*on, *history_order)
    ]
    states = (
        history.dropna(subset=[*on, history_time_col])
        .groupBy(*on, col(history_time_col).alias("_time"))
        .agg(F.max(struct(*history_order, *value_cols)).alias(name))
        .withColumn("_is_row", lit(False))
    )
    timeline = df.withColumns({"_time": col(time), "_is_row": lit(True)})
    timeline = timeline.unionByName(states, allowMissingColumns=True)
    # The hash tie-breaker lets range partitioning split many rows with the same key and time.
    order_by = ["_time", "_is_row", xxhash64(*df.columns)]
    return (
        add_running_aggregates(timeline, on, order_by, {name: (F.max, col(name))})
        .filter("_is_row")
        .select(*df.columns, name)
    )
