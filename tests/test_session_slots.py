"""Tests for sessionization by time slot. All test data is synthetic."""

from datetime import datetime, timedelta

from pyspark.sql.functions import collect_list, sort_array

from starmart.operators.sessions import assign_sessions
from starmart.session import create_local_dataframe
from tests.rows import collect_sorted_rows


def test_sessionization_joins_back_only_continuation_slots(spark):
    expected_sessions = [
        [0, 10, 40, 70],
        [101],
        *([minute] for minute in range(200, 5000, 100)),
    ]
    timestamps = {
        minute: datetime(2024, 1, 5) + timedelta(minutes=minute)
        for session in expected_sessions
        for minute in session
    }
    schema = (
        "customer int, minute int, first_time timestamp_ntz, last_time timestamp_ntz"
    )
    intervals_df = create_local_dataframe(
        spark, [(1, minute, ts, ts) for minute, ts in timestamps.items()], schema
    )
    sessionized_df = assign_sessions(intervals_df, ["customer"], 30 * 60)
    session_minutes_df = sessionized_df.groupBy("session_no").agg(
        sort_array(collect_list("minute")).alias("minutes")
    )
    assert collect_sorted_rows(session_minutes_df, "minutes") == [
        (session,) for session in expected_sessions
    ]
    assert spark.read.parquet(*sessionized_df.inputFiles()).count() == 2
