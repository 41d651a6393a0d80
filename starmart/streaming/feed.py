"""Streaming jobs for the invoice line feed, which has at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from starmart.functions.money import to_report_amount
from starmart.incremental.members import stored_value, upsert_members
from starmart.operators.filtering import build_range_filter
from starmart.operators.lookup import Lookup, lookup_join
from starmart.plans.audit import audit_metrics
from starmart.plans.dimensions import CUSTOMER, PRODUCT
from starmart.plans.enrichment import enrich, has_product
from starmart.plans.staging import rename_and_cast, has_date, drop_undated, stage
from starmart.storage.scratch import materialize, scratch_scope
from starmart.storage.snapshot import Snapshot
from starmart.streaming.runtime import StreamJob, create_foreach_batch_job

ENRICHED_TABLE = "enriched_lines"
RESOLVED_TABLE = "resolved_lines"
UNRESOLVED_TABLE = "parked_lines"
INVOICE_VERSIONS_TABLE = "invoice_versions"
INVOICE_TOTALS_TABLE = "invoice_totals"
AUDIT_TABLE = "delivery_audit"


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["feed_pos"])


def enrich_exactly_once(feed: DataFrame, path: str) -> StreamJob:
    """Deduplicate, enrich and append feed rows to a table at ``path``. See ``get_undated_row_count``."""

    def append_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        snapshot.append(ENRICHED_TABLE, enrich(drop_undated(batch_df)))
        snapshot.notes["undated_rows"] = (
            get_undated_row_count(snapshot) + batch_df.filter(~has_date()).count()
        )

    return create_foreach_batch_job(
        rename_and_cast(_deduplicate_feed(feed)), path, append_batch
    )


def get_undated_row_count(snapshot: Snapshot) -> int:
    """Return the cumulative count of undated rows dropped by ``enrich_exactly_once``, published with the table."""
    return snapshot.notes.get("undated_rows", 0)


def add_feed_position(customers: DataFrame) -> DataFrame:
    """Add the feed position columns required by ``upsert_customers`` to a customer dimension, as nulls."""
    return customers.withColumns(
        {
            "last_batch_no": lit(None).cast("int"),
            "last_feed_pos": lit(None).cast("bigint"),
        }
    )


def upsert_customers(feed: DataFrame, path: str) -> StreamJob:
    """Upsert customers from the feed into the dimension at ``path``.

    Each member stores the feed position of its last update, so a retried or late-arriving row cannot
    overwrite newer data. No streaming state is needed as a result.
    """
    position_columns = ["last_batch_no", "last_feed_pos"]
    is_newer = struct(*position_columns) > struct(
        *[stored_value(name).alias(name) for name in position_columns]
    )
    lines_df = enrich(stage(feed)).withColumnsRenamed(
        dict(zip(["batch_no", "feed_pos"], position_columns))
    )

    def upsert_batch(snapshot: Snapshot, members_df: DataFrame) -> None:
        upsert_members(
            snapshot,
            CUSTOMER,
            members_df,
            lambda matched_df: matched_df.filter(is_newer),
        )

    updates_df = lines_df.select("customer_id", *CUSTOMER.tracked, *position_columns)
    return create_foreach_batch_job(
        updates_df,
        path,
        upsert_batch,
        prepare=lambda batch_df: CUSTOMER.members(
            batch_df, position_columns, keep=position_columns
        ),
    )


class _DimensionKeyLookup:
    """Surrogate key lookups for materialized product and customer dimensions, sized once and reused."""

    def __init__(self, products: DataFrame, customers: DataFrame):
        self._products = Lookup(
            products.select("stock_code", PRODUCT.key), ["stock_code"]
        )
        self._customers = Lookup(
            customers.select("customer_id", CUSTOMER.key), ["customer_id"]
        )

    def attach(self, lines_df: DataFrame) -> DataFrame:
        """Add both surrogate keys and materialize. Lines referencing an unknown member are flagged ``parked``."""
        is_unresolved = col(CUSTOMER.key).isNull() | (
            has_product() & col(PRODUCT.key).isNull()
        )
        keyed_df = self._customers.join(
            self._products.join(lines_df), keys_like=lines_df
        )
        return materialize(
            keyed_df.select(
                *lines_df.columns,
                PRODUCT.key,
                CUSTOMER.key,
                is_unresolved.alias("parked"),
            )
        )


def resolve_keys(
    feed: DataFrame, products: DataFrame, customers: DataFrame, path: str
) -> StreamJob:
    """Look up surrogate keys in two materialized dimensions, routing unmatched lines to the unresolved table."""
    key_lookup = _DimensionKeyLookup(products, customers)

    def append_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        keyed_df = key_lookup.attach(batch_df)
        snapshot.append(RESOLVED_TABLE, keyed_df.filter("NOT parked"))
        snapshot.append(UNRESOLVED_TABLE, keyed_df.filter("parked"))

    enriched_df = enrich(stage(_deduplicate_feed(feed)))
    return create_foreach_batch_job(
        enriched_df.select(
            "feed_pos", "invoice_no", "stock_code", "customer_id", "valor_bruto"
        ),
        path,
        append_batch,
    )


def reprocess_unresolved_lines(
    snapshot: Snapshot, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Move unresolved lines whose dimension members now exist to the resolved table, and return them.

    Call this between runs of ``resolve_keys``, once the dimensions are up to date, then publish the snapshot.
    """
    with scratch_scope(snapshot.spark):
        unresolved_df = snapshot.read(UNRESOLVED_TABLE).drop(
            PRODUCT.key, CUSTOMER.key, "parked"
        )
        keyed_df = _DimensionKeyLookup(products, customers).attach(unresolved_df)
        resolved_df = snapshot.append(RESOLVED_TABLE, keyed_df.filter("NOT parked"))
        snapshot.replace(UNRESOLVED_TABLE, keyed_df.filter("parked"))
    return resolved_df


def maintain_invoice_totals(feed: DataFrame, path: str) -> StreamJob:
    """Maintain totals for every delivered invoice version, plus a table of the latest version per invoice."""
    versions = rename_and_cast(_deduplicate_feed(feed)).groupBy(
        "invoice_no", "batch_no"
    )
    versions = versions.agg(
        count_if(has_date()).alias("line_count"),
        count_if(~has_date()).alias("dropped_lines"),
        to_report_amount(
            F.sum(when(has_date(), col("cantidad") * col("precio_unitario")))
        ).alias("amount"),
    )
    latest_version = F.max(struct("batch_no", "line_count", "dropped_lines", "amount"))

    def upsert_batch(snapshot: Snapshot, updates_df: DataFrame) -> None:
        snapshot.merge(INVOICE_VERSIONS_TABLE, updates_df, ["invoice_no", "batch_no"])
        invoice_keys_df = updates_df.select("invoice_no")
        in_range_df = snapshot.read(INVOICE_VERSIONS_TABLE).filter(
            build_range_filter(invoice_keys_df, "invoice_no")
        )
        totals_df = (
            lookup_join(in_range_df, invoice_keys_df, ["invoice_no"], "left_semi")
            .groupBy("invoice_no")
            .agg(count("*").alias("deliveries"), latest_version.alias("latest"))
            .select("invoice_no", "deliveries", "latest.*")
        )
        snapshot.merge(
            INVOICE_TOTALS_TABLE, totals_df, ["invoice_no"], retire=invoice_keys_df
        )

    return create_foreach_batch_job(versions, path, upsert_batch)


def audit_deliveries(feed: DataFrame, path: str) -> StreamJob:
    """Maintain audit metrics per batch: retries, undated rows, cancellations and lines over 24 hours late."""
    # Every received row counts as a receipt, including retries. Only deduplicated rows also count as lines.
    receipts_df = feed.select("batch_no", lit(True).alias("is_receipt"))
    lines_df = rename_and_cast(_deduplicate_feed(feed)).withColumn(
        "is_receipt", lit(False)
    )
    is_receipt = col("is_receipt")
    metrics = audit_metrics()
    is_late = col("received_at") > col("invoice_date") + expr("INTERVAL 24 HOURS")
    audit_df = (
        lines_df.unionByName(receipts_df, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            count_if(is_receipt).alias("rows_received"),
            (count_if(is_receipt) - count_if(~is_receipt)).alias("retries"),
            count_if(~is_receipt & ~has_date()).alias("rows_dropped"),
            *[metrics[name].alias(name) for name in ("rows_staged", "cancelled_lines")],
            count_if(is_late).alias("late_lines"),
            *[
                metrics[name].alias(name)
                for name in ("first_invoice_date", "last_invoice_date")
            ],
        )
    )
    return create_foreach_batch_job(
        audit_df,
        path,
        lambda snapshot, updates_df: snapshot.merge(
            AUDIT_TABLE, updates_df, ["batch_no"]
        ),
    )
