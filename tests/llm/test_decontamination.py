"""Tests for spaced seeds and benchmark overlap detection, checked against brute-force alignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import regex
from pyspark.sql.functions import lit

from starmart.llm import jobs
from starmart.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_document_texts,
    words,
)


def reference_overlaps(documents, items) -> set[tuple]:
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    overlaps = set()
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        for pos, word in enumerate(item_words := tokenize(text)):
            inverted_index[word].append((item_id, len(item_words), pos))
    for doc_id, text in documents:
        matches_by_alignment = defaultdict(list)
        for pos, word in enumerate(tokenize(text)):
            for item_id, length, item_pos in inverted_index.get(word, []):
                matches_by_alignment[item_id, min(length, 13), item_pos - pos].append(
                    pos
                )
        for (item_id, min_matches, shift), positions in matches_by_alignment.items():
            windows = [
                positions[start : start + min_matches]
                for start in range(len(positions) - min_matches + 1)
            ]
            matched = {
                pos
                for window in windows
                if window[-1] - window[0] < 16
                for pos in window
            }
            if matched and min_matches >= 7:
                overlaps.add(
                    (
                        doc_id,
                        item_id,
                        min(matched),
                        max(matched),
                        min(matched) + shift,
                        len(matched),
                    )
                )
    return overlaps


def test_seed_masks_cover_every_window_with_three_substitutions():
    rule = OverlapRule()
    shifted_masks = [
        int(mask, 2) << shift
        for mask in rule.masks
        for shift in range(rule.window - len(mask) + 1)
    ]
    for mismatches in combinations(range(rule.window), rule.window - rule.matches):
        assert any(
            not shifted_mask & sum(1 << pos for pos in mismatches)
            for shifted_mask in shifted_masks
        )


def test_overlaps_with_substitutions_match_brute_force(cluster_spark):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(length, item_id))
        for item_id, length in enumerate([6, 7, 12, 13, 16, 20, 40, 60, 700])
    ]
    items += [items[5], (None, generate_text(30, 99)), (50, "no " * 20), (51, None)]
    documents = [
        (900, "no " * 40),
        (901, " ".join(words(40, 6)[:9])),
        (902, " ".join(words(40, 6)[9:18])),
    ]
    for doc_id in range(150):
        item_words, substitution_rate = rng.choice(items[:11])[1].split(), rng.choice(
            [0, 0.1, 0.2, 0.3]
        )
        edited_words = [
            word.upper() + "," if rng.random() > substitution_rate else "other"
            for word in item_words
        ]
        padding = words(rng.choice([0, 3, 30]), 100 + doc_id)
        documents.append(
            (
                doc_id,
                " ".join([*padding, *edited_words[rng.choice([0, 0, 2]) :], *padding]),
            )
        )
    benchmark_df = create_local_dataframe(
        cluster_spark, items, "item_id bigint, text string"
    )
    expected = reference_overlaps(documents, items)
    assert collect_row_counts(
        find_benchmark_overlaps(
            create_documents_df(cluster_spark, documents), benchmark_df
        )
    ) == Counter(expected)
    assert 50 < len({overlap[0] for overlap in expected}) < 130


def test_contamination_report_includes_all_edge_case_rows(corpus_spark, odd_dir):
    benchmark = pq.read_table(f"{odd_dir}/benchmark.parquet")
    overlaps = reference_overlaps(
        read_document_texts(odd_dir),
        zip(benchmark["item_id"].to_pylist(), benchmark["text"].to_pylist()),
    )
    report = jobs.benchmark_contamination(corpus_spark, odd_dir).collect()
    assert overlaps and Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _ in read_document_texts(odd_dir)
    )
    for row in report:
        doc_overlaps = [overlap for overlap in overlaps if overlap[0] == row.doc_id]
        assert row[1:] == (
            bool(doc_overlaps),
            sorted({overlap[1] for overlap in doc_overlaps}),
            max([0, *(overlap[5] for overlap in doc_overlaps)]),
        )


def test_drops_only_contaminated_rows(corpus_spark):
    item_text = generate_text(20, 1)
    clean_rows = [(1, generate_text(30, 2)), (2, None), (2, None), (None, "")]
    documents_df = create_documents_df(
        corpus_spark, [*clean_rows, (1, f"As they say: {item_text}"), (None, item_text)]
    )
    benchmark_df = create_local_dataframe(
        corpus_spark, [(1, item_text)], "item_id bigint, text string"
    )
    decontaminated_df = drop_contaminated(
        documents_df.withColumn("longest_overlap", lit(5)), benchmark_df
    )
    assert collect_row_counts(decontaminated_df) == Counter(
        (*row, 5) for row in clean_rows
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 6
