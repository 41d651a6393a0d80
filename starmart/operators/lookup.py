"""Skew-aware joins of a large table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starmart.session import get_conf_bytes, get_shuffle_partitions
from starmart.storage.scratch import materialize

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16
# Spark's broadcast threshold assumes compressed files. Uncompressed rows may be this many times larger, up to a cap.
_COMPRESSION_RATIO = 8
_MAX_BROADCAST_BYTES = 512 * 1024 * 1024

_HOT_KEY_MIN_SHARE = 0.005
_HOT_KEY_SAMPLE_FRACTION = 0.02
_SALT = "_salt"

_FREQUENT_KEY_SAMPLE_FRACTION = 0.1
# Keys are prioritised by their capped frequency in the sample, and ties are split into hash buckets.
_MAX_KEY_FREQUENCY = 1000
_NUM_BUCKETS = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in uncompressed bytes; negative if broadcasting is disabled."""
    return min(
        get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
        * _COMPRESSION_RATIO,
        _MAX_BROADCAST_BYTES,
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated uncompressed size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        threshold >= 0
        and (table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0) <= threshold
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(
                octet_length(table[field.name].cast("string")), lit(0)
            )
    return row_bytes


class Lookup:
    """A lookup table prepared for repeated joins on the key columns ``on``.

    The table is scanned once to estimate its size, so it should be materialized. A small table is
    broadcast. Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
    If the rows to be joined are already counted, pass each key's ``count`` in ``key_counts`` to skip sampling.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], key_counts: DataFrame | None = None
    ):
        self.table = table
        self.on = list(on)
        self.uses = key_counts
        self.is_small = fits_broadcast(table)

    def join(
        self, df: DataFrame, how: str = "left", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, left semi or left anti join.

        Hot keys are detected in a sample of ``df``, or of ``keys_like`` if the same keys are
        cheaper to read there. The sample affects only partitioning, never the join result.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        is_hot = xxhash64(*self.on).isin(
            find_hot_key_hashes(
                df if keys_like is None else keys_like, self.on, self.uses
            )
        )
        num_salts = get_shuffle_partitions(df.sparkSession)
        # Unlike a random salt, the partition id is stable across task retries.
        salted = df.withColumn(
            _SALT, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        )
        salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        # Force a sort-merge join: based on compressed file sizes, the planner might broadcast this oversized table.
        replicated = self.table.withColumn(_SALT, explode(salt_values)).hint("merge")
        return salted.join(replicated, [*self.on, _SALT], how).drop(_SALT)

    def busiest(self, df: DataFrame) -> DataFrame:
        """Return all lookup rows for as many of the most frequent keys in a sample of ``df`` as fit in a broadcast."""
        if self.uses is None:
            sample_counts = (
                df.select(*self.on)
                .sample(_FREQUENT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(*self.on)
                .count()
            )
        else:
            sample_counts = self.uses.withColumn(
                "count", F.round(col("count") * _FREQUENT_KEY_SAMPLE_FRACTION)
            ).filter("count > 0")
        priority = least("count", lit(_MAX_KEY_FREQUENCY)) * _NUM_BUCKETS + pmod(
            xxhash64(*self.on), lit(_NUM_BUCKETS)
        )
        key_priorities = sample_counts.select(*self.on, priority.alias("_grade"))
        candidates = materialize(key_priorities.join(self.table.hint("merge"), self.on))
        bytes_by_priority = sorted(
            candidates.groupBy("_grade")
            .agg(F.sum(_estimate_row_bytes(candidates.drop("_grade"))))
            .collect(),
            reverse=True,
        )
        cumulative_bytes = accumulate(size for _, size in bytes_by_priority)
        threshold = get_broadcast_threshold(df.sparkSession)
        cutoff_priority = next(
            (
                row[0]
                for row, total in zip(bytes_by_priority, cumulative_bytes)
                if total > threshold
            ),
            -1,
        )
        return candidates.filter(col("_grade") > cutoff_priority).drop("_grade")


def find_hot_key_hashes(
    df: DataFrame, on: Sequence[str], key_counts: DataFrame | None = None
) -> list[int]:
    """Return at most ``1 / _HOT_KEY_MIN_SHARE`` ``xxhash64`` values, including those of all hot keys.

    If ``key_counts`` provides each key's row ``count``, ``df`` is not scanned.
    """
    if key_counts is not None:
        top_keys = key_counts.orderBy(desc("count"), *on).limit(
            round(1 / _HOT_KEY_MIN_SHARE)
        )
        return [row[0] for row in top_keys.select(xxhash64(*on)).collect()]
    sample = df.select(xxhash64(*on).alias("key_hash")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    return sample.freqItems(["key_hash"], _HOT_KEY_MIN_SHARE).first()[0]


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table once; see ``Lookup``."""
    return Lookup(table, on).join(df, how)


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join a materialized DataFrame to lookup tables whose last column is a non-null value.

    For a large table, the most frequent keys are still broadcast. Only the rows left unmatched are
    rescanned and shuffled, so the cost rises gradually as a table outgrows the broadcast threshold.
    """

    def join_full_tables(result: DataFrame) -> DataFrame:
        for lookup in lookups:
            result = lookup.join(result, keys_like=df)
        return result

    if (
        all(lookup.is_small for lookup in lookups)
        or get_broadcast_threshold(df.sparkSession) < 0
    ):
        return join_full_tables(df)
    joined, is_resolved = df, lit(True)
    for lookup in lookups:
        joined = joined.join(
            broadcast(lookup.table if lookup.is_small else lookup.busiest(df)),
            lookup.on,
            "left",
        )
        if not lookup.is_small:
            is_resolved &= isnotnull(lookup.table.columns[-1]) | isnull(lookup.on[0])
    return joined.filter(is_resolved).unionByName(
        join_full_tables(joined.filter(~is_resolved).select(*df.columns))
    )
