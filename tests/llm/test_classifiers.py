"""Tests for the toxicity, quality and language classifiers: numerical correctness, holdout accuracy and edge cases."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import jobs
from starmart.llm.language import Projection, fit_language_model, compute_ngram_presence
from starmart.llm.quality import FactorisationMachine, SparseRows, fit_quality_model
from starmart.llm.toxicity import (
    PositiveUnlabelledRisk,
    fit_toxicity_model,
    minimise_risk,
)
from starmart.llm.training import draw_stratified_sample, sigmoid
from starmart.session import create_local_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_document_texts,
)

CLASSIFIERS = [jobs.toxicity_scores, jobs.quality_scores, jobs.language_predictions]


def compute_holdout_confusion_matrix(
    spark, job, data_dir: str, table: str, label_col: str, prediction_col: str
) -> Counter:
    labels_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return collect_row_counts(
        job(spark, data_dir).where("held_out").join(labels_df, "doc_id"),
        label_col,
        prediction_col,
    )


def test_toxicity_holdout_recall_and_precision(corpus_spark, large_dir):
    confusion = compute_holdout_confusion_matrix(
        corpus_spark, jobs.toxicity_scores, large_dir, "labels", "toxic", "predicted"
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.9


def test_quality_holdout_recall_per_class(corpus_spark, medium_dir):
    confusion = compute_holdout_confusion_matrix(
        corpus_spark, jobs.quality_scores, medium_dir, "labels", "quality", "predicted"
    )
    assert confusion[0, 0] / (confusion[0, 0] + confusion[0, 1]) > 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.95


def test_language_holdout_accuracy(corpus_spark, medium_dir):
    confusion = compute_holdout_confusion_matrix(
        corpus_spark,
        jobs.language_predictions,
        medium_dir,
        "documents",
        "lang",
        "lang_pred",
    )
    assert (
        sum(
            count
            for (label, prediction), count in confusion.items()
            if label == prediction
        )
        / confusion.total()
        > 0.98
    )


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_scores_all_edge_case_rows(corpus_spark, odd_dir, job):
    rows = job(corpus_spark, odd_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_document_texts(odd_dir)
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1000].score == by_id[1001].score
    if job is jobs.language_predictions:
        assert {by_id[doc_id][2:] for doc_id in range(1000, 1004)} == {
            ("und", 0)
        } and by_id[1004].lang_pred != "und"
    else:
        assert all(row.predicted == (row.score >= 0.5) for row in rows)


@pytest.mark.parametrize(
    "job, folds, fold", list(zip(CLASSIFIERS, (5, 3, 4), (0, 1, 2)))
)
def test_scores_are_independent_of_source_and_holdout_labels(
    corpus_spark, small_dir, tmp_path, job, folds, fold
):
    documents_pdf, labels_pdf = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    holdout_ids = {
        doc_id
        for doc_id in documents_pdf.doc_id
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    labels_pdf.loc[labels_pdf.doc_id.isin(holdout_ids), ["quality", "toxic"]] ^= 1
    documents_pdf.loc[documents_pdf.doc_id.isin(holdout_ids), "lang"] = "xx"
    documents_pdf.assign(source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    before, after = (
        job(corpus_spark, data_dir).toArrow().sort_by("doc_id")
        for data_dir in (small_dir, str(tmp_path))
    )
    assert set(before.filter(before["held_out"])["doc_id"].to_pylist()) == holdout_ids
    assert np.allclose(before["score"], after["score"], atol=1e-4)


def test_stratified_sample_is_capped_per_label_and_independent_of_partitioning(
    corpus_spark,
):
    documents_df = corpus_spark.range(3000).selectExpr(
        "id % 2000 AS doc_id", "string(id % 2000) AS text"
    )
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id < 5) AS label")
    first, second = (
        collect_row_counts(draw_stratified_sample(df, labels_df, 20).rows)
        for df in (documents_df, documents_df.repartition(5))
    )
    assert first == second and Counter(label for label, _, _ in first.elements()) == {
        0: 20,
        1: 5,
    }


def test_toxicity_model_learns_from_mostly_unlabelled_positives(corpus_spark):
    # "grumblewort" is a synthetic toxic term; a quarter of the documents containing it are labelled positive.
    rows = [
        (doc_id, generate_text(20, doc_id) + " Grumblewort!" * (doc_id % 5 == 0))
        for doc_id in range(600)
    ]
    documents_df = create_documents_df(corpus_spark, rows)
    model = fit_toxicity_model(
        documents_df, documents_df.where("doc_id % 20 = 0"), prior=0.2
    )
    test_df = create_documents_df(
        corpus_spark,
        [
            (1, generate_text(5000, 900) + " grumblewort"),
            (0, generate_text(5000, 901)),
            (0, None),
        ],
    )
    assert all(
        doc_id == (score >= 0.5)
        for doc_id, score in test_df.select("doc_id", model.score("text")).collect()
    )
    untrained_model = fit_toxicity_model(documents_df, documents_df.limit(0), prior=0.2)
    assert test_df.select(untrained_model.score("text")).first()[0] == pytest.approx(
        0.2
    )


def test_risk_estimate_matches_prior_weighted_negative_class_loss():
    positive_margins = np.array([2.0, -1.0])
    negative_margins = np.array([-3.0, 0.5, -1.0, -2.0, 1.0, 0.0])
    risk = PositiveUnlabelledRisk(np.arange(10) < 2, prior=0.4, hidden_prior=0.25)
    estimate = risk.on_harmless(
        np.concatenate([positive_margins, positive_margins, negative_margins])
    )
    assert estimate == pytest.approx(0.6 * sigmoid(negative_margins).mean())


def test_training_avoids_negative_risk_from_overfitting_labelled_positives():
    features = pa.array([[i] if i < 10 else [] for i in range(200)])
    risk = PositiveUnlabelledRisk(np.arange(200) < 10, prior=0.5, hidden_prior=0.47)
    weights, bias = minimise_risk(features, 10, risk, dropout=0)
    assert risk.on_harmless(bias + np.append(weights, np.zeros(190))) > -0.05
    assert risk.on_harmless(np.where(np.arange(200) < 10, 10.0, -10.0)) < -0.4


def test_factorisation_machine_margins_and_gradients_match_pairwise_reference():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    dense = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.7)
    inputs = SparseRows(5, *dense.nonzero(), dense[dense.nonzero()])
    labels = np.array([0, 1, 1, 0, 1])

    def reference_margins() -> np.ndarray:
        pairs = combinations(range(6), 2)
        interactions = sum(
            model.factors[:, a] @ model.factors[:, b] * dense[:, a] * dense[:, b]
            for a, b in pairs
        )
        return model.bias + dense @ model.weights + interactions

    def reference_loss() -> float:
        return np.logaddexp(0, reference_margins() * (1 - 2 * labels)).sum()

    assert np.allclose(model.margins(inputs)[0], reference_margins())
    gradients = model.gradients(inputs, labels, np.ones(5))
    for param, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for index in np.ndindex(param.shape):
            base_loss = reference_loss()
            param[index] += 1e-7
            assert (reference_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_quality_model_learns_xor_feature_interaction(corpus_spark):
    xor_cases = [
        ("code", "repository", 1),
        ("code", "forum", 0),
        ("chat", "repository", 0),
        ("chat", "forum", 1),
    ]
    rows = [(doc_id, *xor_cases[doc_id % 4]) for doc_id in range(80)]
    documents_df = create_local_dataframe(
        corpus_spark, rows, "doc_id bigint, text string, site string, label int"
    )
    model = fit_quality_model(
        documents_df, documents_df, metadata=[col("site")], steps=150, max_entries=60
    )
    assert all(
        label == (score >= 0.5)
        for label, score in documents_df.select("label", model.score("text")).collect()
    )
    untrained_model = fit_quality_model(documents_df, documents_df.limit(0))
    assert documents_df.select(untrained_model.score("text")).first()[0] == 0.5


def test_kernel_counts_shared_ngrams_of_each_length():
    texts = ["banana", "", "a", "Bandana é", "na", "xyz"]
    ngrams = [
        {
            text.lower()[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in ngrams] for a in ngrams
    ]
    assert np.allclose(
        Projection.onto(compute_ngram_presence(pa.array(texts)))(pa.array(texts)),
        expected,
    )


def test_language_model_matches_exact_kernel_ridge_when_all_examples_are_landmarks(
    corpus_spark,
):
    rows = [
        (doc_id, generate_text(12, doc_id), "ab"[doc_id % 2]) for doc_id in range(12)
    ]
    documents_df = create_local_dataframe(
        corpus_spark, rows, "doc_id bigint, text string, lang string"
    )
    train_texts = pa.array([row[1] for row in rows])
    test_texts = pa.array([generate_text(20, 50), rows[0][1]])
    kernel = Projection.onto(compute_ngram_presence(train_texts))
    dual_coefs = np.linalg.solve(
        kernel(train_texts) + 0.1 * np.eye(12), np.eye(2)[np.arange(12) % 2]
    )
    assert np.allclose(
        fit_language_model(documents_df, ridge=0.1).outputs(test_texts),
        kernel(test_texts) @ dual_coefs,
        atol=1e-3,
    )
    untrained_model = fit_language_model(documents_df.withColumn("lang", lit(None)))
    assert documents_df.select(untrained_model.identify("text")).first()[0] == (
        "und",
        0,
    )
