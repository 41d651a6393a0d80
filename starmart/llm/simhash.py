"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct
from xxhash import xxh64_intdigest

from starmart.llm.covering import find_spanning_edges
from starmart.llm.documents import document_key, split_by_findings
from starmart.llm.runtime import to_utf8_bytes, make_text_udf
from starmart.operators.graphs import connected_components
from starmart.operators.lookup import lookup_join
from starmart.storage.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(compute_fingerprints, "bigint")(to_utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (a row count).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    identified by its smallest ``doc_id``. Blank texts all have fingerprint 0, so they share a component.
    Duplicate rows are all returned. Null ids are skipped when choosing the ``component_id``, which is
    null only if every id in the component is null. Other columns are ignored.
    """
    grouped = _assign_components(documents, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text hash.
    """
    members = _assign_components(documents, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    is_canonical = bool_or(col("document") == col("keeper")).alias("stays")
    keep_flags = members.groupBy("document").agg(is_canonical, count("*").alias("rows"))
    clean_rows, candidates = split_by_findings(
        documents, materialize(keep_flags.filter("NOT stays OR rows > 1").drop("rows"))
    )
    deduplicated = candidates.filter("stays IS NOT FALSE").dropDuplicates(["document"])
    return clean_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row to a connected component. Fingerprints are deduplicated first, so duplicates add no search cost."""
    fingerprints = materialize(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("document.doc_id").isNull(), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )

    components = connected_components(find_spanning_edges(distinct, max_distance))
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter("n > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("first")["document"].alias("keeper"), F.sum("n").alias("size")
    )
    groups = lookup_join(
        duplicates.select("fingerprint", "component"),
        materialize(component_stats),
        ["component"],
    ).drop("component")
    return lookup_join(fingerprints, materialize(groups), ["fingerprint"]).withColumns(
        {
            "component_id": coalesce("keeper.doc_id", "document.doc_id"),
            "component_size": coalesce("size", lit(1)),
        }
    )
