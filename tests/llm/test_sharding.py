"""Tests for byte-balanced sharding, checked against a cumulative sum in Python."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import jobs
from starmart.llm.sharding import assign_shards, write_shards
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    read_document_texts,
)


def reference_shard_assignments(rows: list[tuple], num_shards: int) -> list[tuple]:
    """Append the shard and slot (position within the shard) to each (id, size, ...) row."""
    total_size = sum(row[1] for row in rows)
    cumulative_size = 0
    shard_counts = Counter()
    assignments = []
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])):
        shard = (2 * cumulative_size + row[1]) * num_shards // (2 * total_size)
        assignments.append((*row, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        cumulative_size += row[1]
    return assignments


def test_shard_assignments_match_reference_on_edge_case_rows(cluster_spark, odd_dir):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in read_document_texts(odd_dir)
    ]
    expected = reference_shard_assignments(
        [(doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts],
        8,
    )
    assert collect_row_counts(jobs.balanced_shards(cluster_spark, odd_dir)) == Counter(
        (*row, None) for row in expected
    )


def test_shards_are_balanced_with_skewed_ids_and_large_sizes(cluster_spark):
    rows = [(min(i, 200), 10**15 + i % 7) for i in range(600)]
    df = create_local_dataframe(
        cluster_spark, rows, "doc_id bigint, `a.b` bigint"
    ).withColumn("slot", lit("extra"))
    assignments = collect_row_counts(assign_shards(df, 100, col("`a.b`")))
    assert assignments == Counter(reference_shard_assignments(rows, 100))
    assert set(Counter(shard for _, _, shard, _ in assignments).values()) == {6}
    with pytest.raises(ValueError):
        assign_shards(df, 0, lit(1))


def test_writes_documents_to_assigned_shards_in_id_order(cluster_spark, tmp_path):
    rows = [
        (doc_id, "x" * (2000 if doc_id == 40 else doc_id % 30))
        for doc_id in reversed(range(100))
    ]
    write_shards(create_documents_df(cluster_spark, rows), 6, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    actual = [
        (row["doc_id"], file.parent.name)
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    expected = reference_shard_assignments(
        [(doc_id, len(text) + 1) for doc_id, text in rows], 6
    )
    assert actual == [(doc_id, f"shard={shard}") for doc_id, _, shard, _ in expected]
