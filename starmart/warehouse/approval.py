"""Write-audit-publish workflow for a rebuilt star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import coalesce_zero, to_report_amount
from starmart.plans.dimensions import SOURCE_ORDER
from starmart.plans.facts import FACT_TABLE
from starmart.quality.checks import orphan_keys, repeated_keys
from starmart.session import create_local_dataframe
from starmart.storage.snapshot import Snapshot
from starmart.warehouse.store import Warehouse, star_of

log = logging.getLogger(__name__)

PUBLISHED = "published"
_ATTEMPTS_TABLE = "attempts"
_ATTEMPT_SCHEMA = "attempt_no int, rows_read bigint, fact_rows bigint, status string, served_rows bigint, served_amount double"


@dataclass(frozen=True)
class ApprovalThresholds:
    """A candidate's minimum fact count, as percentages of its input rows and of the currently published facts."""

    min_dated_percent: float = 95
    min_size_percent: float = 90

    def judge(self, candidate: Snapshot, published_count: int) -> str:
        """Return the status of the first check the candidate fails, or ``published`` if all checks pass."""
        star = star_of(candidate)
        fact_count = star.facts.count()
        if not fact_count:
            return "empty"
        if (
            100 * fact_count
            < self.min_dated_percent * candidate.notes["audit"]["rows_read"]
        ):
            return "undated"
        if 100 * fact_count < self.min_size_percent * published_count:
            return "shrunk"
        has_key_violations = any(
            count for _, count in orphan_keys(star).union(repeated_keys(star)).collect()
        )
        return "broken" if has_key_violations else PUBLISHED


def refresh_if_approved(
    warehouse: Warehouse,
    raw_df: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    thresholds: ApprovalThresholds = ApprovalThresholds(),
    fact_counts: dict[int, int] | None = None,
    **options,
) -> str:
    """Write a ``Warehouse.candidate``, publish it if it passes the audit, and record and return its status.

    ``fact_counts`` caches the published fact count by snapshot version and is updated after each attempt.
    Share it between attempts on the same warehouse to avoid recounting the same files.
    """
    fact_counts = {} if fact_counts is None else fact_counts
    candidate = warehouse.candidate(raw_df, order_by, **options)
    before = warehouse.snapshot()
    status = thresholds.judge(
        candidate,
        fact_counts.get(before.version) or _read_published_facts(before).count(),
    )
    if status == PUBLISHED:
        candidate.publish()
    else:
        log.warning("A load of %s was held back as %s.", warehouse.path, status)

    after = warehouse.snapshot()
    published_totals = (
        _read_published_facts(after)
        .agg(F.count("*"), to_report_amount(coalesce_zero(F.sum("valor_bruto"))))
        .first()
    )
    fact_counts[after.version] = published_totals[0]
    approval_snapshot = _get_approval_snapshot(warehouse)
    audit = candidate.notes["audit"]
    attempt = (
        approval_snapshot.version + 1,
        audit["rows_read"],
        audit["rows_staged"],
        status,
        *published_totals,
    )
    approval_snapshot.append(
        _ATTEMPTS_TABLE,
        create_local_dataframe(warehouse.spark, [attempt], _ATTEMPT_SCHEMA),
    )
    approval_snapshot.compact_when_due()
    approval_snapshot.publish()
    return status


def read_load_attempts(warehouse: Warehouse) -> DataFrame:
    """Return each load attempt with its row counts, its status, and the published totals after it ran."""
    return _get_approval_snapshot(warehouse).read(_ATTEMPTS_TABLE)


def _get_approval_snapshot(warehouse: Warehouse) -> Snapshot:
    return Snapshot(warehouse.spark, f"{warehouse.path}/approval")


def _read_published_facts(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read(FACT_TABLE)
        if snapshot.version
        else create_local_dataframe(snapshot.spark, [], "valor_bruto int")
    )
