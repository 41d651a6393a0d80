"""Load late-arriving dimension members for ``feed.resolve_keys`` and release the lines they resolve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.incremental.deliveries import in_batches, pending_batches, publish_batches
from starmart.incremental.members import MemberChanges, plan_changes
from starmart.operators.lookup import Lookup
from starmart.plans.dimensions import CUSTOMER, PRODUCT, Dimension
from starmart.plans.enrichment import enrich
from starmart.plans.staging import stage
from starmart.session import map_concurrently
from starmart.storage.scratch import scratch_scope
from starmart.storage.snapshot import Snapshot
from starmart.streaming.feed import UNRESOLVED_TABLE, reprocess_unresolved_lines

RELEASED_TABLE = "released_lines"


def catch_up_and_release(snapshot: Snapshot, feed: DataFrame) -> list[int]:
    """Merge pending batches into both dimensions, release newly resolved lines, and return the batch numbers.

    Each batch's dimension changes and released lines are committed atomically, so a retry neither drops
    nor duplicates lines. Call this only while the stream is stopped.
    """
    pending = pending_batches(snapshot, feed)
    if not pending:
        return []
    lines = enrich(stage(in_batches(feed, pending)))

    def plan_dimension_changes(dimension: Dimension) -> MemberChanges:
        return plan_changes(
            snapshot,
            dimension,
            dimension.members(lines, ["feed_pos"], per=["batch_no"]),
        )

    with scratch_scope(snapshot.spark):
        dimension_changes = map_concurrently(
            snapshot.spark, plan_dimension_changes, (PRODUCT, CUSTOMER)
        )
        for batch_no, content in pending.items():
            _apply_batch(snapshot, dimension_changes, batch_no)
            publish_batches(snapshot, {batch_no: content})
    return list(pending)


def _apply_batch(
    snapshot: Snapshot, dimension_changes: list[MemberChanges], batch_no: int
) -> None:
    map_concurrently(
        snapshot.spark,
        lambda changes: changes.apply(snapshot, batch_no),
        dimension_changes,
    )
    released_df = reprocess_unresolved_lines(
        snapshot, snapshot.read(PRODUCT.table), snapshot.read(CUSTOMER.table)
    )
    snapshot.append(RELEASED_TABLE, _to_released_rows(released_df, batch_no))


def _to_released_rows(lines: DataFrame, batch_no: int | None) -> DataFrame:
    batch_col = lit(batch_no).cast("int").alias("released_batch")
    return lines.select(
        "feed_pos", "invoice_no", "valor_bruto", batch_col, PRODUCT.key, CUSTOMER.key
    )


def read_released_lines(snapshot: Snapshot) -> DataFrame:
    """Return each released line with the batch that resolved it and its current dimension attributes."""
    empty_df = _to_released_rows(snapshot.read(UNRESOLVED_TABLE).limit(0), None)
    joined_df = released_df = (
        snapshot.read(RELEASED_TABLE) if RELEASED_TABLE in snapshot else empty_df
    )
    for dimension in (PRODUCT, CUSTOMER):
        joined_df = Lookup(snapshot.read(dimension.table), [dimension.key]).join(
            joined_df, keys_like=released_df
        )
    return joined_df.select(
        *released_df.columns, "stock_code", "descripcion", "customer_id", "country"
    )
