"""Join findings back to their documents while shuffling as little text as possible."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from starmart.llm.bloom import BloomFilter

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def document_key() -> Column:
    """Build the ``document`` join key: the id plus a text hash that disambiguates duplicate or null ids.

    Rows with the same id and text are treated as one document and get the same findings.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("variant")
    ).alias("document")


class CorpusSplit(NamedTuple):
    """A corpus split into two disjoint DataFrames, each with a ``row`` struct and its ``document`` key.

    ``clear`` rows have no findings and are not shuffled. ``suspects`` also have the findings
    columns, which are null for the few Bloom filter false positives.
    """

    clear: DataFrame
    suspects: DataFrame


def split_by_findings(documents: DataFrame, findings: DataFrame) -> CorpusSplit:
    """Left-join documents to a materialized findings table with at most one row per ``document``.

    Each input row is wrapped in a struct to avoid column name collisions with the findings.
    """
    key_hash = xxhash64("document")
    bloom = BloomFilter(findings, key_hash, words_per_key=0.25)
    flagged_df = bloom.mark(
        documents.select(struct("*").alias("row"), document_key()),
        key_hash,
        "is_suspect",
    )
    candidates_df = (
        flagged_df.filter("is_suspect")
        .drop("is_suspect")
        .join(findings, "document", "left")
    )
    return CorpusSplit(
        flagged_df.filter("NOT is_suspect").drop("is_suspect"), candidates_df
    )
