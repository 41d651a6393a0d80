"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents, but rarely label the rest as non-toxic. Treating the rest as
negatives would train a model to miss most toxic text. Instead, the negative-class risk is
estimated as the risk on unlabelled text minus the contribution of its toxic fraction, and that
estimate is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, log, when

from starmart.llm.runtime import (
    to_valid_text,
    lists_by_row,
    find_run_starts,
    make_text_udf,
)
from starmart.llm.texts import tokenize_words
from starmart.llm.training import Adam, draw_stratified_sample, sigmoid

_STEM_LENGTHS = range(3, 9)
_STEPS, _RATE = 300, 0.1
_SPARSITY = 0.1


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and every word prefix (stem)."""
    words = tokenize_words(texts)
    word_rows = words.hashes.rows()
    lengths = words.ends - words.starts
    row_indices = [word_rows]
    hashes = [~words.hashes.values]
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        starts = words.starts[word_indices]
        row_indices.append(word_rows[word_indices])
        hashes.append(words.hasher(starts, starts + length))
    return np.concatenate(row_indices), np.concatenate(hashes).view(np.int64)


def _distinct_by_row(
    row_indices: np.ndarray, row_count: int, values: np.ndarray
) -> pa.ListArray:
    order = np.lexsort((values, row_indices))
    unique_indices = order[find_run_starts(row_indices[order], values[order])]
    return lists_by_row(row_indices[unique_indices], row_count, values[unique_indices])


def _extract_features(texts: pa.Array) -> pa.ListArray:
    row_indices, hashes = _hash_features(texts)
    return _distinct_by_row(row_indices, len(texts), hashes)


def _lookup_feature_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the ``vocabulary`` indices of the features present in each text."""
    row_indices, hashes = _hash_features(texts)
    feature_indices = pc.index_in(pa.array(hashes), pa.array(vocabulary))
    in_vocabulary = feature_indices.is_valid().to_numpy(zero_copy_only=False)
    return _distinct_by_row(
        row_indices[in_vocabulary], len(texts), feature_indices.drop_null().to_numpy()
    )


def _to_coo_indices(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(features).to_numpy(), features.flatten().to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary word and stem features, so document length does not dilute the score."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, where 0.5 or more is toxic. Null or empty text is scored as having no features."""
        return make_text_udf(self._score, "double")(to_valid_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        row_indices, feature_indices = _to_coo_indices(
            _lookup_feature_indices(texts, self.vocabulary)
        )
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(row_indices, self.weights[feature_indices], len(texts))
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    positives: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_features: int = 2000,
    min_llr: float = 7.0,
) -> ToxicityModel:
    """Fit a model, treating the ``doc_id`` values in ``positives`` as toxic and all others as unlabelled.

    ``prior`` is the toxic fraction of all ``documents``, labelled or not. The model is fitted on at
    most ``max_examples`` positive and as many unlabelled documents. It uses at most ``max_features``
    features, each overrepresented in the positives with a log-likelihood ratio of at least ``min_llr``.

    Rows with a null id are ignored, and duplicate ids count once. If there are no positive or no
    unlabelled documents, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be between 0 and 1.")
    tagged_ids = documents.select("doc_id", lit(0).alias("label")).union(
        positives.select("doc_id", lit(1))
    )
    labels = tagged_ids.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.min("label").alias("is_absent")
    )
    sample = draw_stratified_sample(
        documents, labels.filter("is_absent = 0"), max_examples
    )
    label_counts = dict(sample.rows.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _log_odds(prior))

    vocabulary = _select_features(
        sample.rows,
        label_counts[1] / (label_counts[0] + label_counts[1]),
        max_features,
        min_llr,
    )
    feature_indices_udf = make_text_udf(
        lambda texts: _lookup_feature_indices(texts, vocabulary), "array<int>"
    )
    examples = sample.rows.select(
        "label", "rank", feature_indices_udf(to_valid_text("text")).alias("cues")
    ).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
    unlabelled_positive_count = (
        prior * sum(sample.population.values()) - sample.population[1]
    )
    weights, bias = minimise_risk(
        examples["cues"].combine_chunks(),
        len(vocabulary),
        PositiveUnlabelledRisk(
            examples["label"].to_numpy() == 1,
            prior,
            max(unlabelled_positive_count, 0) / sample.population[0],
        ),
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))


def _select_features(
    sample: DataFrame, base_rate: float, max_features: int, min_llr: float
) -> np.ndarray:
    """Select the features most overrepresented in positive documents, ranked by log-likelihood ratio (LLR)."""
    features = sample.select(
        "label",
        explode(
            make_text_udf(_extract_features, "array<bigint>")(to_valid_text("text"))
        ).alias("cue"),
    )
    feature_stats = features.groupBy("cue").agg(
        count("*").alias("documents"), avg("label").alias("share")
    )

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    positive_rate = col("share")
    llr = col("documents") * (
        kl_term(positive_rate, base_rate) + kl_term(1 - positive_rate, 1 - base_rate)
    )
    candidates = feature_stats.filter((positive_rate > base_rate) & (llr >= min_llr))
    return np.array(
        [
            row.cue
            for row in candidates.orderBy(llr.desc(), "cue")
            .limit(max_features)
            .collect()
        ],
        np.int64,
    )


class PositiveUnlabelledRisk:
    """Estimates the sigmoid loss over the whole corpus by weighting positive and unlabelled examples.

    ``prior`` is the toxic fraction of the corpus and ``hidden_prior`` that of its unlabelled subset. The loss
    is bounded, so high confidence on labelled positives cannot offset false positives on the rest.
    """

    def __init__(self, is_positive: np.ndarray, prior: float, hidden_prior: float):
        positive_weights = is_positive / is_positive.sum()
        unlabelled_weights = ~is_positive / (~is_positive).sum()
        self.prior = prior
        self._as_toxic = prior * positive_weights
        self._as_harmless = (
            (1 - prior)
            / max(1 - hidden_prior, 1e-9)
            * (unlabelled_weights - hidden_prior * positive_weights)
        )

    def on_harmless(self, margins: np.ndarray) -> float:
        """Estimate the risk on non-toxic text. Only overfitting can push it below zero."""
        return float(np.sum(self._as_harmless * sigmoid(margins)))

    def slopes(self, margins: np.ndarray) -> np.ndarray:
        """Return the gradient of the risk with respect to the margins.

        If the estimated risk on non-toxic text is below zero, return a gradient that corrects it instead.
        """
        sigmoid_grad = sigmoid(margins) * sigmoid(-margins)
        if self.on_harmless(margins) < 0:
            return -self._as_harmless * sigmoid_grad
        return (self._as_harmless - self._as_toxic) * sigmoid_grad


def minimise_risk(
    features: pa.ListArray,
    feature_count: int,
    risk: PositiveUnlabelledRisk,
    dropout: float = 0.5,
) -> tuple[np.ndarray, float]:
    """Fit sparse weights and a bias. Weights are non-negative, so padding a toxic text cannot lower its score.

    Each step drops a ``dropout`` fraction of the features, so each learns to predict without those it co-occurs with.
    """
    (all_row_indices, all_feature_indices), rng = _to_coo_indices(
        features
    ), np.random.default_rng(0)
    parameters = np.append(np.zeros(feature_count), _log_odds(risk.prior))
    weights = parameters[:-1]
    optimiser = Adam(parameters, _RATE)
    for _ in range(_STEPS):
        active_indices = np.flatnonzero(
            rng.random(len(all_row_indices), np.float32) >= dropout
        )
        row_indices = all_row_indices[active_indices]
        feature_indices = all_feature_indices[active_indices]
        margin_grads = risk.slopes(
            parameters[-1]
            + np.bincount(row_indices, weights[feature_indices], len(features))
        )
        optimiser.step(
            np.append(
                np.bincount(feature_indices, margin_grads[row_indices], feature_count)
                + _SPARSITY / len(features),
                margin_grads.sum(),
            )
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
