"""Tests for Lempel-Ziv phrase fingerprints and next-document lookup using ring partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from starmart.llm.id_ranges import partition_as_ring, lead_in_ring
from starmart.llm.phrase_fingerprints import (
    compare_revisions,
    estimate_jaccard,
    extract_lz78_phrases,
    signature,
)
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)


def jaccard(left: str | None, right: str | None) -> float:
    a = extract_lz78_phrases(left or "")
    b = extract_lz78_phrases(right or "")
    return len(a & b) / len(a | b) if a | b else 1.0


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("aababcabcdéab") == {"a", "ab", "abc", "abcd", "é"}


def test_jaccard_estimate_is_exact_for_short_texts_and_close_for_long_texts(
    corpus_spark,
):
    short_pairs = [
        ("abracadabra", "abracadaver"),
        ("abc", "xyz"),
        ("", None),
        ("a", None),
    ]
    long_pairs = [
        (
            generate_text(2000, 1),
            generate_text(2000, 1)[:split_at] + generate_text(2000, 2)[split_at:],
        )
        for split_at in (0, 4000, 9000, 12_000)
    ]
    pairs_df = create_local_dataframe(
        corpus_spark, short_pairs + long_pairs, "a string, b string"
    )
    for a, b, estimate in pairs_df.select(
        "a", "b", estimate_jaccard(signature("a"), signature("b"))
    ).collect():
        assert estimate == pytest.approx(
            jaccard(a, b), abs=0 if (a, b) in short_pairs else 0.12
        )


@pytest.mark.parametrize("ids", [[5], [7, -3], list(range(-500, 4000, 7))])
def test_lead_in_ring_returns_next_id_and_wraps_around(cluster_spark, ids):
    ring_df = partition_as_ring(
        create_documents_df(cluster_spark, [(doc_id, None) for doc_id in reversed(ids)])
    )
    pairs_df = ring_df.withColumn("next_id", lead_in_ring("doc_id")).filter(
        "NOT is_copy"
    )
    assert collect_row_counts(pairs_df, "doc_id", "next_id") == Counter(
        zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1])
    )


def test_compare_revisions_handles_edge_case_rows(corpus_spark):
    ring_df = partition_as_ring(
        create_documents_df(corpus_spark, EDGE_CASE_ROWS).withColumn(
            "range", lit("extra")
        )
    )
    revised_df = ring_df.withColumns(
        {"edited_text": concat("text", lit("§§§")), "near_next": lit("extra")}
    )
    result_df = compare_revisions(revised_df)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in rows)
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1000][1:] == ("", "", 1, 1) and by_id[1001].near_edited == 0
    assert (
        by_id[2**63 - 1].fingerprint == by_id[-(2**63)].fingerprint
        and by_id[2**63 - 1].near_next == 1
    )
    assert len(by_id[1006].fingerprint) == 8 * 128 and by_id[1006].near_edited > 0.98
    assert (
        compare_revisions(revised_df.limit(0)).count()
        == partition_as_ring(create_documents_df(corpus_spark, [])).count()
        == 0
    )
