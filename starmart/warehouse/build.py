"""End-to-end pipeline from landing files to a validated warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.logs import warn_if_any
from starmart.plans.staging import normalize_dates
from starmart.quality import gate
from starmart.sources.landing import FILE_ORDER, extract
from starmart.storage.scratch import scratch_scope
from starmart.storage.snapshot import Snapshot
from starmart.warehouse.store import Warehouse
from starmart.warehouse.validation import validate

log = logging.getLogger(__name__)


class NothingToLoadError(FileNotFoundError):
    """Raised when no folder in the landing area passes the quality gate."""


@dataclass(frozen=True)
class BuildResult:
    """The result of a warehouse build.

    Attributes:
        warehouse: The loaded warehouse.
        audit: Counts of rows read, dropped, staged and cancelled and of customer IDs filled, plus the date range.
        refused: The folders, files and rows that blocked a folder from loading, each with a rejection reason.
        validation: One row for each check run on the stored tables.
    """

    warehouse: Warehouse
    audit: dict
    refused: DataFrame
    validation: DataFrame


def build_warehouse(
    spark: SparkSession,
    source_path: str,
    warehouse_path: str,
    day_first: bool = False,
    date_formats: Sequence[str] = (),
) -> BuildResult:
    """Extract a landing area, load the folders that pass the quality gate, and validate the stored tables.

    ``date_formats`` names additional date formats to accept; see ``functions.date_spellings``.
    If no folder passes, ``NothingToLoadError`` is raised and the warehouse is left unchanged.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with scratch_scope(spark):
        extracted = extract(spark, source_path)
        extracted = replace(
            extracted, rows=normalize_dates(extracted.rows, date_formats, day_first)
        )
        blocking_errors = gate.find_blocking_errors(extracted, day_first)
        warn_if_any(log, "Blocked from loading", blocking_errors)
        if gate.exclude_blocked_folders(extracted.files, blocking_errors).isEmpty():
            raise NothingToLoadError(
                f"No folder under {source_path} holds *.xlsx or *.csv files that can be loaded."
            )
        audit = warehouse.refresh(
            gate.exclude_blocked_folders(extracted.rows, blocking_errors),
            FILE_ORDER,
            day_first=day_first,
        )
        gate_snapshot = Snapshot(spark, f"{warehouse.path}/gate")
        rejected_df = gate_snapshot.replace("refused", blocking_errors)
        gate_snapshot.publish()
    return BuildResult(warehouse, audit, rejected_df, validate(warehouse))
