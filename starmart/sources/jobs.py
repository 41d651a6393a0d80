"""Jobs that restore a data directory's archived files to a landing area and extract them.

Each job writes decoded rows to ``<output>/landing`` and a report of rejected inputs to
``<output>/refused``, using scratch space if ``output`` is not given. The first few rejections are also logged.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.logs import warn_if_any
from starmart.sources import tables
from starmart.sources.archive import unpack
from starmart.sources.landing import DEFAULT_FORMAT_PRIORITY, extract
from starmart.storage.scratch import new_scratch_path
from starmart.storage.snapshot import save_result

log = logging.getLogger(__name__)

_ROW_COLUMNS = ("file_id", "row_no", *tables.TEXT_COLUMNS)


def restore_landing_area(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archive into scratch space and return the path."""
    root = new_scratch_path(spark, "landing")
    unpack(tables.read_landing_files(spark, data_dir), root)
    return root


def _ingest(
    spark: SparkSession, data_dir: str, formats: Sequence[str], output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark, "ingest")
    extracted = extract(
        spark, restore_landing_area(spark, data_dir), formats, f"{output}/landing"
    )
    rejected = extracted.refused_files()
    if formats == DEFAULT_FORMAT_PRIORITY:
        rejected = rejected.unionByName(
            extracted.folders_without_source(), allowMissingColumns=True
        )
    warn_if_any(log, "Not read", save_result(rejected, f"{output}/refused"))
    return extracted.rows


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the records of all CSV files as text. Reports files that are empty or missing columns."""
    return _ingest(spark, data_dir, ["csv"], output).select(*_ROW_COLUMNS)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each workbook's first sheet as text. Reports workbooks that are unreadable or missing columns."""
    return _ingest(spark, data_dir, ["xlsx"], output).select(*_ROW_COLUMNS)


def ingest_with_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the landing table from each folder's workbooks, falling back to CSV. Reports folders with neither."""
    return _ingest(spark, data_dir, DEFAULT_FORMAT_PRIORITY, output).select(
        "folder", "source_format", *_ROW_COLUMNS
    )
