"""Erase customers with closed accounts from the star schema while preserving totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.geography import lookup_region
from starmart.incremental.customers import get_current_accounts
from starmart.operators.lookup import lookup_join
from starmart.plans.dimensions import CUSTOMER
from starmart.plans.enrichment import UNKNOWN_CUSTOMER
from starmart.plans.facts import FACT_KEY, FACT_TABLE
from starmart.session import create_local_dataframe
from starmart.storage.retention import find_unreferenced_files
from starmart.storage.scratch import materialize, read_parquet, scratch_scope
from starmart.storage.snapshot import Snapshot
from starmart.warehouse.store import Warehouse


def get_erasure_totals(snapshot: Snapshot) -> dict[str, int]:
    """Return the counts of erased members and reassigned facts since the last refresh. No IDs are recorded."""
    return snapshot.notes.get("erasure", {"members_erased": 0, "facts_moved": 0})


def erase_closed_accounts(warehouse: Warehouse, crm_records: DataFrame) -> int:
    """Delete customers whose accounts are currently closed and return the number deleted.

    Their facts are reassigned to the unknown customer, which is inserted if needed. Both tables are published together.
    A refresh or incremental load restores any customers present in its input, so rerun the erasure after either.
    """
    snapshot = warehouse.snapshot()
    customers = snapshot.read(CUSTOMER.table)
    with scratch_scope(warehouse.spark):
        closed_keys = materialize(
            _filter_to_closed_accounts(customers, crm_records).select(CUSTOMER.key)
        )
        if not (erased_count := closed_keys.count()):
            return 0
        unknown_key_agg = F.max(
            when(col("customer_id") == UNKNOWN_CUSTOMER, col(CUSTOMER.key))
        )
        existing_unknown_key, max_key = customers.agg(
            unknown_key_agg, F.max(CUSTOMER.key)
        ).first()
        unknown_key = lit(existing_unknown_key or max_key + 1).cast("bigint")
        facts = lookup_join(
            snapshot.read(FACT_TABLE), closed_keys, [CUSTOMER.key], "left_semi"
        )
        facts = materialize(facts.withColumn(CUSTOMER.key, unknown_key))
        reassigned_count = facts.count()

        new_rows = (
            [(UNKNOWN_CUSTOMER, None)]
            if reassigned_count and not existing_unknown_key
            else []
        )
        inserts = create_local_dataframe(
            warehouse.spark, new_rows, "customer_id bigint, country string"
        )
        inserts = inserts.withColumns(
            {
                CUSTOMER.key: unknown_key,
                "region": lookup_region(col("country")),
                **CUSTOMER.derive(),
            }
        )
        snapshot.merge(FACT_TABLE, facts, [FACT_KEY])
        snapshot.merge(CUSTOMER.table, inserts, [CUSTOMER.key], retire=closed_keys)
    previous_totals = get_erasure_totals(snapshot)
    snapshot.notes["erasure"] = {
        name: previous_totals[name] + count
        for name, count in zip(previous_totals, (erased_count, reassigned_count))
    }
    snapshot.publish()
    return erased_count


def find_files_with_erased_members(
    warehouse: Warehouse, crm_records: DataFrame
) -> DataFrame:
    """Return each superseded customer dimension ``file`` that must expire to complete the erasure."""
    snapshot = warehouse.snapshot()
    paths = [
        f"{warehouse.path}/{path}"
        for path in find_unreferenced_files(snapshot, [CUSTOMER.table], keep=1)
    ]
    superseded = read_parquet(
        warehouse.spark, snapshot.read(CUSTOMER.table).schema, paths
    )
    customer_files = superseded.select(
        "customer_id", col("_metadata.file_path").alias("file")
    )
    return (
        _filter_to_closed_accounts(customer_files, crm_records)
        .groupBy("file")
        .agg(F.count("*").alias("erased_members"))
    )


def _filter_to_closed_accounts(
    customers: DataFrame, crm_records: DataFrame
) -> DataFrame:
    return customers.join(
        get_current_accounts(crm_records).filter("NOT is_live"),
        "customer_id",
        "left_semi",
    )
