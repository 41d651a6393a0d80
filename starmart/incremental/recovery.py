"""Quarantine and reprocess lines that a load rejected for unparseable dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.date_spellings import parse_first_matching_format
from starmart.incremental.members import stored_value, upsert_members
from starmart.operators.lookup import lookup_join
from starmart.operators.ordering import (
    add_row_numbers_to_sorted,
    range_partition_and_sort,
)
from starmart.plans.dimensions import DIMENSIONS, SOURCE_ORDER, Dimension
from starmart.plans.enrichment import enrich
from starmart.plans.facts import FACT_KEY, FACT_TABLE, NATURAL_KEYS, build_facts
from starmart.plans.staging import cast_source_column, stage
from starmart.plans.star import StoredStar
from starmart.session import map_concurrently, create_local_dataframe
from starmart.storage.scratch import materialize, scratch_scope
from starmart.warehouse.store import Warehouse, star_of

QUARANTINE_TABLE = "undated_lines"
RECOVERED_TABLE = "recovered_lines"


def refresh_with_quarantine(warehouse: Warehouse, raw: DataFrame) -> None:
    """Refresh a warehouse, publishing a quarantine table of rejected raw rows alongside its five tables."""
    snapshot = warehouse.candidate(raw)
    snapshot.replace(
        QUARANTINE_TABLE, raw.filter(cast_source_column("invoicedate").isNull())
    )
    empty_df = create_local_dataframe(
        warehouse.spark, [], f"line_pos bigint, spelling string, {FACT_KEY} bigint"
    )
    snapshot.replace(RECOVERED_TABLE, empty_df)
    snapshot.publish()


def recover_quarantined_lines(warehouse: Warehouse, date_formats: Sequence[str]) -> int:
    """Move quarantined rows that parse with one of ``date_formats`` into the star schema and return the row count.

    New dimension members are inserted; existing facts and members are unchanged. The star schema and quarantine
    table are published together, so a repeated or interrupted recovery creates no duplicates.
    """
    snapshot = warehouse.snapshot()
    with scratch_scope(warehouse.spark):
        quarantine = snapshot.read(QUARANTINE_TABLE)
        reparsed = materialize(
            quarantine.withColumn(
                "reading", parse_first_matching_format(col("invoicedate"), date_formats)
            )
        )
        valid_rows = reparsed.filter("reading IS NOT NULL")
        if not (recovered_count := valid_rows.count()):
            return 0
        valid_rows = valid_rows.withColumns(
            {
                "invoicedate": col("reading.time").cast("string"),
                "spelling": "reading.spelling",
            }
        )
        lines = enrich(
            stage(range_partition_and_sort(valid_rows, SOURCE_ORDER)),
            snapshot.notes["rules"]["regions"],
        )
        lines = add_row_numbers_to_sorted(
            lines, FACT_KEY, after=snapshot.notes["last_fact_key"]
        )

        def insert_new_members(dimension: Dimension) -> None:
            is_new = stored_value(dimension.key).isNull()
            upsert_members(
                snapshot,
                dimension,
                dimension.members(lines),
                lambda members: members.filter(is_new),
            )

        map_concurrently(warehouse.spark, insert_new_members, DIMENSIONS)
        snapshot.append(FACT_TABLE, build_facts(lines, star_of(snapshot).dimensions))
        snapshot.append(RECOVERED_TABLE, lines)
        snapshot.replace(
            QUARANTINE_TABLE, reparsed.filter("reading IS NULL").drop("reading")
        )
    snapshot.notes["last_fact_key"] += recovered_count
    snapshot.publish()
    return recovered_count


def build_recovery_report(warehouse: Warehouse) -> DataFrame:
    """List all rows ever quarantined, with the matched date format and stored fact for those recovered."""
    snapshot = warehouse.snapshot()
    star = star_of(snapshot)
    recovered = snapshot.read(RECOVERED_TABLE)
    appended_facts = star.facts.filter(
        col(FACT_KEY) > snapshot.notes["audit"]["rows_staged"]
    )
    sales = lookup_join(
        StoredStar(appended_facts, star.dimensions).flat(),
        recovered,
        [FACT_KEY],
        "inner",
    )
    recovered_facts = sales.select(*recovered.columns, "valor_bruto", *NATURAL_KEYS)
    return recovered_facts.unionByName(
        snapshot.read(QUARANTINE_TABLE).select("line_pos"), allowMissingColumns=True
    )
