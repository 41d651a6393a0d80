"""Split documents into contiguous shards of near-equal byte size, using only built-in Spark operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from starmart.llm.id_ranges import search_sorted
from starmart.storage.scratch import materialize

_SORT_COLUMNS = ("doc_id", "size", "serial")


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte, treating null as empty."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(df: DataFrame, num_shards: int, size: Column) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (index within the shard) columns, both in ``doc_id`` order.

    Shard boundaries are multiples of ``total size / num_shards`` in the cumulative size, and each row
    is assigned by its midpoint. No shard deviates from that target size by more than the largest row.
    Duplicate texts are assigned by id like any other rows. All columns are shuffled, so drop the text first.

    Null ids sort first. Rows with the same id are ordered by size, and each gets its own slot. A null
    or negative size counts as 0. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    partitioned = _cumulative_sum_within_partitions(df, size)
    twice_midpoint = (2 * (col("bytes_before") + col("end")) - col("size")).cast(
        "decimal(20,0)"
    )
    shard_index = call_function(
        "div", twice_midpoint * num_shards, 2 * greatest("total", lit(1))
    )
    sharded = partitioned.join(
        broadcast(_compute_partition_offsets(partitioned)), "part"
    ).withColumns(
        {
            "shard": least(shard_index, lit(num_shards - 1)).cast("int"),
            "number": col("rows_before") + col("number"),
        }
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = (col("number") - col("first")).alias("slot")
    return sharded.join(broadcast(shard_starts), "shard").select(
        *input_columns, "shard", slot
    )


def _cumulative_sum_within_partitions(df: DataFrame, size: Column) -> DataFrame:
    """Range-partition ``df`` and add the row ``number`` and cumulative size (``end``) within each partition (``part``)."""
    with_size = df.select(
        struct("*").alias("row"),
        "doc_id",
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    # Materialize to pin the serial numbers that split skewed ids, and to avoid rescanning the texts for range sampling.
    materialized = materialize(
        with_size.withColumn("serial", monotonically_increasing_id())
    )
    window_spec = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = materialized.repartitionByRange(*_SORT_COLUMNS).withColumn(
        "part", spark_partition_id()
    )
    return materialize(
        partitioned.withColumns(
            {
                "end": F.sum("size").over(window_spec),
                "number": row_number().over(window_spec),
            }
        )
    )


def _compute_partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return one row per partition with the byte and row counts of all preceding partitions, and the total bytes."""
    window_spec = Window.orderBy("part")
    totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    return totals.select(
        "part",
        (F.sum("bytes").over(window_spec) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(window_spec) - col("rows")).alias("rows_before"),
        F.sum("bytes")
        .over(
            window_spec.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )


def write_shards(documents: DataFrame, num_shards: int, path: str) -> None:
    """Write whole documents as Parquet to new ``shard=N`` partitions under ``path``, shuffling the texts once.

    Each shard is written by multiple tasks; reading its files in name order yields ascending ids.
    Rows with the same id are all written to the highest shard that ``assign_shards`` gives any of them.
    """
    assignments = assign_shards(
        documents.select("doc_id", stored_size("text").alias("size")),
        num_shards,
        col("size"),
    )
    first_ids = dict(
        assignments.groupBy("shard").agg(F.min("doc_id")).dropna().collect()
    )
    bounds = []
    for shard in reversed(range(1, max(first_ids, default=0) + 1)):
        bounds.append(first_ids[shard] if shard in first_ids else bounds[-1])
    sharded = documents.withColumn("shard", search_sorted(col("doc_id"), bounds[::-1]))
    sorted_docs = sharded.repartitionByRange("doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")
