"""Helpers for building small test inputs. All values are synthetic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.enrichment import enrich
from starmart.plans.staging import stage
from starmart.session import create_local_dataframe
from starmart.sources.tables import FEED_SCHEMA, LINES_SCHEMA, TEXT_COLUMNS

DEFAULT_LINE = dict(
    zip(
        TEXT_COLUMNS,
        ("1001", "A1", "MUG", "1", "1/5/2024 10:00", "2.50", "100", "France"),
    )
)


def make_line(**overrides) -> dict:
    """Return the default raw line with the given column overrides."""
    return DEFAULT_LINE | overrides


def make_feed_row(
    feed_pos: int,
    batch_no: int,
    received_at: datetime = datetime(2024, 1, 5, 12),
    **overrides
) -> dict:
    """Return a feed row consisting of ingestion metadata and a raw line."""
    return {
        "feed_pos": feed_pos,
        "batch_no": batch_no,
        "received_at": received_at,
        **make_line(**overrides),
    }


def create_raw_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Create a raw landing DataFrame. `line_pos` defaults to each line's 1-based position."""
    rows = [
        (line.get("line_pos", position), *map(line.get, TEXT_COLUMNS))
        for position, line in enumerate(lines, 1)
    ]
    return create_local_dataframe(spark, rows, LINES_SCHEMA)


def create_enriched_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return enrich(stage(create_raw_df(spark, lines)))


def create_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(
        spark, [tuple(row.values()) for row in rows], FEED_SCHEMA
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
