"""Tests for suffix arrays, anchors and duplicate span removal, checked against brute force."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starmart.llm import anchors, jobs
from starmart.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from starmart.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_document_texts,
)

fragments = st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 40])
repetitive_bytes = st.lists(fragments, min_size=1, max_size=12).map(b"".join)


def reference_duplicate_spans(
    texts: list[bytes], min_length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return the duplicate byte spans to remove from each text. Texts must be in corpus order."""
    occurrences_by_hash = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text) - min_length + 1):
            occurrences_by_hash[
                sha256(text[start : start + min_length]).digest()
            ].append((text_index, start))
    masks = [bytearray(len(text)) for text in texts]
    for occurrences in occurrences_by_hash.values():
        for text_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else []
        ):
            masks[text_index][start : start + min_length] = b"x" * min_length
    return [[run.span() for run in regex.finditer(b"x+", mask)] for mask in masks]


@settings(deadline=None, database=None, max_examples=60)
@given(repetitive_bytes, st.integers(1, 130))
def test_longest_previous_factors_match_brute_force(text, depth):
    suffixes = [text[start : start + depth] for start in range(len(text) - depth + 1)][
        :120
    ]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(suffixes)), depth
    )
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[pos] for pos in suffix_array] == sorted_suffixes
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    factors = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffixes[pos], other]))
                    for other in suffixes[:pos]
                ),
            ]
        )
        for pos in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == factors
    assert longest_previous_factors(suffix_array, lcp, 3).tolist() == [
        factor * (factor >= 3) for factor in factors
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(repetitive_bytes | st.binary(max_size=40), min_size=1, max_size=5),
    st.integers(1, 24),
)
def test_segments_cover_each_window_once_and_duplicate_windows_share_a_repeated_anchor(
    texts, window_size
):
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for text, segments in zip(
        texts, anchors.segment_texts(pa.array(texts), window_size).to_pylist()
    ):
        starts = [
            segment["start"] + offset
            for segment in segments
            for offset in range(segment["windows"])
        ]
        assert starts == list(range(len(text) - window_size + 1))
        for segment in segments:
            anchor_counts[segment["anchor"]] += segment["occurrences"]
            for start in range(segment["start"], segment["start"] + segment["windows"]):
                anchors_by_window[text[start : start + window_size]].append(
                    segment["anchor"]
                )
    for window_anchors in anchors_by_window.values():
        assert len(set(window_anchors)) == 1 and (
            len(window_anchors) == 1 or anchor_counts[window_anchors[0]] > 1
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicate_spans_are_exact_when_skewed_groups_are_split(
    cluster_spark, keep_first
):
    rng = random.Random(1)
    passage = generate_text(9, 1)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + passage[rng.randint(0, 9) :] + generate_noise()
        for _ in range(60)
    ]
    texts += [
        texts[0],
        "ab" * 5000,
        "a" * 41,
        "a" * 39,
        passage[:20],
        passage[20:],
        generate_text(30, 2),
    ]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    actual = find_duplicate_spans(
        create_documents_df(cluster_spark, rows), 40, keep_first, bucket_bytes=300
    ).collect()
    expected = reference_duplicate_spans(
        [text.encode() for text in texts], 40, keep_first
    )
    assert {row.document.doc_id: row.spans for row in actual} == {
        doc_id: spans for doc_id, spans in enumerate(expected) if spans
    }


def test_repeated_passages_report_matches_brute_force_on_edge_case_rows(
    corpus_spark, odd_dir
):
    row_counts = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in read_document_texts(odd_dir)
    )
    expected = Counter()
    for (doc_id, text), spans in zip(
        row_counts,
        reference_duplicate_spans(
            [text for _, text in row_counts], 400, keep_first=False
        ),
    ):
        deduped_bytes = bytearray(text)
        for start, end in reversed(spans):
            del deduped_bytes[start:end]
        expected[
            doc_id,
            len(text),
            len(text) - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        ] += row_counts[doc_id, text]
    assert collect_row_counts(jobs.repeated_passages(corpus_spark, odd_dir)) == expected


def test_duplicate_span_threshold_is_400_bytes_regardless_of_word_count(
    corpus_spark, tmp_path
):
    # Synthetic passages of 80 words and 399 bytes; appending a full stop reaches the 400-byte threshold.
    short, long, unique = (
        " ".join(f"{letter}{i:03}" for i in range(80)) for letter in "slu"
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}.>", f"[{long}.]", f"<{unique}.>"]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "<>"),
        (3, 402, 400, 1, "[]"),
        (4, 402, 0, 0, texts[4]),
    ]
    report_df = jobs.repeated_passages(corpus_spark, str(tmp_path))
    assert collect_row_counts(report_df) == Counter(
        (*row, sha256(deduped_text.encode()).hexdigest())
        for *row, deduped_text in expected
    )


def test_span_removal_keeps_first_occurrence_and_respects_utf8_boundaries(corpus_spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ĩ" share their last byte.
    passage = "the same twenty letters"
    rows = [
        (2, f"oneĩ{passage}ètwo"),
        (1, f"é{passage}é"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "z" * 30),
    ]
    rows += [(0, "z" * 20 + "!"), (2, f"oneĩ{passage}ètwo")]
    deduped_df = remove_duplicate_spans(
        create_documents_df(corpus_spark, rows).withColumn("spans", lit(7)),
        min_length=20,
    )
    expected = [
        (2, "onetwo"),
        (2, "onetwo"),
        rows[1],
        (4, None),
        (5, ""),
        (None, "z"),
        (0, "!"),
    ]
    assert collect_row_counts(deduped_df) == Counter((*row, 7) for row in expected)
