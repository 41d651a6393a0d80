"""Tests for SimHash fingerprints and covering masks, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import create_map, lit, xxhash64
from xxhash import xxh64_intdigest

from starmart.llm import jobs
from starmart.llm.covering import build_covering_masks, find_spanning_edges
from starmart.llm.simhash import drop_near_duplicates, simhash
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_document_texts,
    words,
)


def reference_simhash(text: str | None) -> int:
    tokens = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_hamming_distance(
    fingerprints, radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius, seed", [(0, 0), (1, 0), (3, 2), (4, 0), (4, 1)])
def test_covering_masks_guarantee_collision_within_radius(radius, seed):
    masks = np.array(build_covering_masks(radius, seed)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert len(masks) == 2 ** (radius + 1) - 1
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_splitting_oversized_buckets_preserves_connected_components(cluster_spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(240)
    ]
    fingerprints = {
        (rng.choice(centres) ^ flip_mask) - 2**63 for flip_mask in flip_masks
    }
    fingerprints_df = create_local_dataframe(
        cluster_spark,
        [(fingerprint,) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    edges = find_spanning_edges(fingerprints_df, radius=3, max_bucket=12).collect()
    expected = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 3)
    )
    assert find_connected_components(fingerprints, edges) == expected
    assert 3 < len(set(expected.values())) < len(fingerprints)


def test_clusters_match_brute_force_on_edge_case_rows(cluster_spark, odd_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_document_texts(odd_dir)
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    clusters = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    expected = Counter()
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in clusters[fingerprint]
        ]
        expected[
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    assert collect_row_counts(jobs.near_duplicates(cluster_spark, odd_dir)) == expected


def test_single_shingle_simhash_matches_spark_xxhash64(corpus_spark):
    hashes_df = create_documents_df(corpus_spark, [(1, " Two\tWORDS ")]).select(
        simhash("text"), xxhash64(lit("two words"))
    )
    assert len(set(hashes_df.first())) == 1


def test_drop_near_duplicates_keeps_one_row_per_cluster(corpus_spark):
    base_words = words(1001, 7)
    near_duplicates = [(20 + i, " ".join([*base_words, f"tail{i}"])) for i in range(30)]
    assert len({reference_simhash(text) for _, text in near_duplicates}) > 1
    unique_text = generate_text(50, 8)
    duplicate_text = generate_text(50, 9)
    rows = [
        *near_duplicates,
        (None, near_duplicates[3][1]),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (3, None),
        (2, ""),
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(corpus_spark, rows).withColumn(
            "stays", create_map(lit(1), lit(2))
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "stays"]
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [near_duplicates[0], (1, duplicate_text), (1, unique_text), (2, "")]
    )
