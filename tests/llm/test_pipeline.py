"""Tests for the end-to-end pipeline, empty inputs and the jobs' physical plans."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

import corpus_pipeline
from starmart.llm import jobs
from starmart.llm.bloom import BloomFilter, probe_bloom_filter
from starmart.llm.byte_bpe import read_ranks
from starmart.llm.token_ids import resolve_tokenizer_file
from starmart.session import map_concurrently
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_repeats import reference_duplicate_spans
from tests.llm.test_simhash import (
    find_pairs_within_hamming_distance,
    find_connected_components,
    reference_simhash,
)

JOBS = [
    corpus_pipeline.run,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.language_predictions,
    jobs.byte_bpe_round_trip,
    jobs.token_file_round_trip,
    jobs.balanced_shards,
]


@pytest.fixture(scope="module")
def stages(corpus_spark, odd_dir, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(corpus_spark, odd_dir, str(output_dir))
    paths = [
        f"{odd_dir}/documents.parquet",
        *(output_dir / name for name, _ in corpus_pipeline.STAGES),
    ]
    return [pq.read_table(path).to_pylist() for path in paths]


def count_document_texts(rows: list[dict]) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def test_intermediate_stages_preserve_input_columns(stages):
    assert all(
        list(rows[0]) == list(stages[0][0]) and rows[0]["row"] == "extra"
        for rows in stages[1:-1]
    )


def test_language_stage_drops_texts_without_letters_and_keeps_prose(stages):
    retained = count_document_texts(stages[1])
    assert retained <= count_document_texts(stages[0]) and not {
        doc_id for doc_id, _ in retained
    } & {1000, 1001, 1002, 1003}
    assert (
        count_document_texts(
            [row for row in stages[0] if row["lang"] and row["n_chars"] > 100]
        )
        <= retained
    )


def test_near_duplicate_stage_keeps_one_document_per_cluster(stages):
    fingerprints = {reference_simhash(row["text"]) for row in stages[1]}
    clusters = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    assert Counter(
        clusters[reference_simhash(row["text"])] for row in stages[2]
    ) == Counter(set(clusters.values()))
    assert count_document_texts(stages[2]) < count_document_texts(stages[1])


def test_span_deduplication_stage_removes_only_later_occurrences(stages):
    rows = sorted(
        stages[2], key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0)
    )
    expected = Counter()
    for row, spans in zip(
        rows,
        reference_duplicate_spans(
            [row["text"].encode() for row in rows], 200, keep_first=True
        ),
    ):
        deduped_bytes = bytearray(row["text"].encode())
        for start, end in reversed(spans):
            deduped_bytes[start:end] = b"\xff"
        if deduped_text := deduped_bytes.decode(errors="ignore"):
            expected[row["doc_id"], deduped_text] += 1
    assert (
        count_document_texts(stages[3]) == expected != count_document_texts(stages[2])
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stages[3])


def test_decontamination_stage_drops_exactly_the_overlapping_documents(stages, odd_dir):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{odd_dir}/benchmark.parquet").to_pylist()
    ]
    contaminated_ids = {
        overlap[0]
        for overlap in reference_overlaps(count_document_texts(stages[3]), items)
    }
    assert contaminated_ids and count_document_texts(stages[4]) == count_document_texts(
        [row for row in stages[3] if row["doc_id"] not in contaminated_ids]
    )


def test_token_ids_decode_to_retained_texts(stages):
    id_to_token = {
        rank: token
        for token, rank in read_ranks(
            resolve_tokenizer_file(jobs.BYTE_VOCABULARY)
        ).items()
    }
    decoded = Counter(
        (row["doc_id"], b"".join(map(id_to_token.get, row["token_ids"])).decode())
        for row in stages[5]
    )
    assert decoded == count_document_texts(stages[4]) and all(
        row["n_tokens"] == len(row["token_ids"]) for row in stages[5]
    )


def test_empty_input_produces_empty_output(corpus_spark, empty_dir):
    assert map_concurrently(
        corpus_spark, lambda job: job(corpus_spark, empty_dir).collect(), JOBS
    ) == [[]] * len(JOBS)


@pytest.mark.parametrize(
    "job, python_steps",
    [
        (jobs.byte_bpe_round_trip, 2),
        (jobs.language_predictions, 1),
        (jobs.toxicity_scores, 1),
    ],
)
def test_plan_has_no_shuffle_or_duplicate_udf_calls(
    corpus_spark, empty_dir, capsys, job, python_steps
):
    job(corpus_spark, empty_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("on_slices(") == python_steps


def test_sharding_plan_has_no_python_udfs_or_cross_joins(
    corpus_spark, empty_dir, capsys
):
    jobs.balanced_shards(corpus_spark, empty_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("max_size_log2, most_strangers", [(0, 9000), (20, 50)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    corpus_spark, max_size_log2, most_strangers
):
    key_hash = xxhash64("id")
    bloom = BloomFilter(corpus_spark.range(1000), key_hash, 1, max_size_log2)
    flagged_df = bloom.mark(corpus_spark.range(10_000), key_hash, "passes").withColumn(
        "hash", key_hash
    )
    table = flagged_df.toArrow().sort_by("id")
    candidate_ids = table.filter(table["passes"])["id"].to_pylist()
    assert (
        candidate_ids
        == probe_bloom_filter(bloom.to_numpy(), table["hash"].to_numpy()).tolist()
    )
    assert (
        candidate_ids[:1000] == list(range(1000))
        and len(candidate_ids) <= 1000 + most_strangers
    )
