"""Sessionization of events per key, based on an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lag, when

from starmart.functions.calendar import epoch_seconds, seconds_between
from starmart.operators.lookup import lookup_join
from starmart.storage.scratch import materialize


def time_slot(timestamp: Column, gap_seconds: int) -> Column:
    """Bucket timestamps into slots of ``gap_seconds``. Events with the same key and slot always share a session."""
    return floor(epoch_seconds(timestamp) / gap_seconds)


def assign_sessions(
    intervals: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_no`` to intervals that each span ``first_time`` to ``last_time`` within one time slot.

    A gap of exactly ``gap_seconds`` does not end a session. Gaps are detected between slots, so each
    key's window holds one row per slot regardless of its event count. A session is identified by its
    first slot, so only its subsequent slots need to be joined back to the input.
    """
    slotted = intervals.withColumn("_slot", time_slot(col("first_time"), gap_seconds))
    slots = slotted.groupBy(*key_cols, "_slot").agg(
        F.min("first_time").alias("opens"), F.max("last_time").alias("closes")
    )
    slot_window = Window.partitionBy(*key_cols).orderBy("_slot")
    slots = slots.withColumn(
        "pause", seconds_between(lag("closes").over(slot_window), col("opens"))
    )
    start_slot = when(isnull("pause") | (col("pause") > gap_seconds), col("_slot"))
    sessions = slots.select(
        *key_cols, "_slot", F.max(start_slot).over(slot_window).alias("session_no")
    )
    joined = lookup_join(
        slotted,
        materialize(sessions.filter("session_no < _slot")),
        [*key_cols, "_slot"],
    )
    return joined.withColumn("session_no", coalesce("session_no", "_slot")).drop(
        "_slot"
    )
