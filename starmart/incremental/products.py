"""Update the product dimension incrementally from batches, or build it from the product catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, when

from starmart.functions.money import coalesce_zero
from starmart.incremental.deliveries import in_batches, pending_batches, publish_batches
from starmart.incremental.members import plan_changes, stored_value
from starmart.plans.dimensions import NO_DESCRIPTION, PRODUCT
from starmart.plans.staging import stage
from starmart.storage.scratch import scratch_scope
from starmart.storage.snapshot import Snapshot


def with_audit_columns(products: DataFrame) -> DataFrame:
    """Initialise the product dimension's audit columns, which ``upsert_products`` maintains."""
    null_batch = lit(None).cast("int")
    return products.withColumns(
        {
            "inserted_batch": null_batch,
            "updates": lit(0).cast("bigint"),
            "updated_batch": null_batch,
        }
    )


def upsert_products(snapshot: Snapshot, feed: DataFrame) -> list[int]:
    """Upsert each pending batch into the product dimension and return the applied batch numbers.

    Audit columns track the inserting batch, the number of description changes and the batch of the last change.
    """
    pending = pending_batches(snapshot, feed)
    if not pending:
        return []
    versions = PRODUCT.members(
        stage(in_batches(feed, pending)), ["feed_pos"], per=["batch_no"]
    )
    with scratch_scope(snapshot.spark):
        changes = plan_changes(snapshot, PRODUCT, versions, _track_changes)
        for batch_no, fingerprint in pending.items():
            changes.apply(snapshot, batch_no)
            publish_batches(snapshot, {batch_no: fingerprint})
    return list(pending)


def _track_changes(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("stock_code").orderBy("batch_no")
    batch_no = col("batch_no")
    previous_description = coalesce(
        lag("descripcion").over(window), stored_value("descripcion")
    )
    inserted_batch = when(
        stored_value(PRODUCT.key).isNull(), F.min(batch_no).over(window)
    )
    updated_batch = F.max(when(col("is_renamed"), batch_no)).over(window)
    return versions.withColumn(
        "is_renamed", col("descripcion") != previous_description
    ).withColumns(
        {
            "inserted_batch": coalesce(inserted_batch, stored_value("inserted_batch")),
            "updates": coalesce_zero(stored_value("updates"))
            + count_if("is_renamed").over(window),
            "updated_batch": coalesce(updated_batch, stored_value("updated_batch")),
        }
    )


def build_products_from_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a dimension of all products in the catalog or sales lines. Catalog descriptions take precedence."""
    sold_products = PRODUCT.members(lines)
    origin = (
        when(col("stockcode").isNull(), "lines_only")
        .when(col("stock_code").isNull(), "catalog_only")
        .otherwise("both")
    )
    members = sold_products.join(
        catalog, col("stock_code") == col("stockcode"), "full"
    ).select(
        coalesce("stock_code", "stockcode").alias("stock_code"),
        coalesce("description", "descripcion", lit(NO_DESCRIPTION)).alias(
            "descripcion"
        ),
        "category",
        origin.alias("origin"),
    )
    return PRODUCT.number(members)
