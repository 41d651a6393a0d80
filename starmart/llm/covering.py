"""Link 64-bit fingerprints within a Hamming distance, without false negatives.

A covering LSH family (Pagh, 2016) is a set of bit masks of which at least one is zero on any ``radius``
bit positions. Two close fingerprints therefore agree under some mask, and hash to the same bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, lit, xxhash64

from starmart.llm.runtime import rebatch_by_key
from starmart.operators.lookup import Lookup
from starmart.storage.scratch import materialize


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks, of which at least one is zero on any ``radius`` positions.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and a vector's mask selects the
    positions whose own vector has an odd dot product with it. Any ``radius`` vectors are orthogonal to
    some non-zero vector. Distributing the vectors evenly sets about half of the bits in every mask.
    """
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(np.random.default_rng(seed).permutation(vectors), 64)
    np.random.default_rng(seed).shuffle(position_vectors)
    bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return np.packbits(bits, axis=1).view("<i8").ravel().tolist()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of all pairs within ``radius`` bits.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. A bucket yields fewer edges
    than it has members. A bucket larger than ``max_bucket`` is split by ORing a new covering family into
    its mask, which halves the bits that its members can differ in without losing any pair.
    """
    members = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    small_buckets = []
    for level in count():
        entries = _assign_buckets(members, build_covering_masks(radius, seed=level))
        oversized = materialize(
            entries.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        if not oversized.count():
            small_buckets.append(entries)
            break
        oversized_lookup = Lookup(oversized, ["bucket"])
        small_buckets.append(oversized_lookup.join(entries, "left_anti"))
        members = materialize(
            oversized_lookup.join(entries, "left_semi")
            .select("fingerprint", "mask")
            .distinct()
        )

    entries = reduce(DataFrame.unionByName, small_buckets).select(
        "bucket", "fingerprint"
    )
    by_bucket = entries.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return by_bucket.mapInArrow(
        partial(_link_buckets, radius=radius), "a bigint, b bigint"
    ).distinct()


def _assign_buckets(members: DataFrame, masks: list[int]) -> DataFrame:
    combined_masks = array(*[col("mask").bitwiseOR(mask) for mask in masks])
    entries = members.select(
        "fingerprint", explode(array_distinct(combined_masks)).alias("mask")
    )
    return entries.withColumn(
        "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing all pairs within each bucket, vectorised across buckets."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        indices = np.arange(len(batch))
        roots, left = indices.copy(), indices
        remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - indices - 1
        for step in range(1, remaining_in_bucket.max() + 1):
            left = left[remaining_in_bucket[left] >= step]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
                )
                <= radius
            ]
            _union_sets(roots, matches, matches + step)
        is_linked = roots != indices
        yield pa.record_batch(
            {"a": fingerprints[roots[is_linked]], "b": fingerprints[is_linked]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge paired indices in a union-find forest where each index points directly to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
