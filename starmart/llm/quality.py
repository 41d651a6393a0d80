"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Pairwise feature interactions are dot products of latent vectors, so the model can learn that a
symbol is normal in one kind of text but signals low quality in another. The sum over all pairs is
computed as (square of the sum - sum of the squares) / 2, which is linear in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, size, xxhash64

from starmart.llm.runtime import (
    to_valid_text,
    lists_by_row,
    find_run_starts,
    make_struct_array,
    make_text_udf,
)
from starmart.llm.texts import (
    Symbols,
    Tokens,
    code_points,
    every_character,
    tokenize_words,
)
from starmart.llm.training import Adam, draw_stratified_sample, sigmoid
from starmart.storage.scratch import materialize

_CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "sentence_mark",
)
STATISTICS = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
)
_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_STATISTICS_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
FEATURE_COUNT = _STATISTICS_OFFSET + len(STATISTICS)
_TEXT_FEATURES_TYPE = (
    "struct<buckets: array<int>, weights: array<float>, statistics: array<float>>"
)

_BATCH_ROWS = 128
_RATE = 0.03
_DAMPING = 1e-3
_DECAY = 1e-4
_MIN_SPREAD, _MAX_DEVIATIONS = 0.01, 4


@cache
def _character_class_table() -> np.ndarray:
    characters = every_character()
    class_masks = {
        "sentence_mark": np.isin(characters, list(".,;:?")),
        "line_break": characters == "\n",
        "space": np.strings.isspace(characters),
        "digit": np.strings.isdigit(characters),
        "capital": np.strings.isupper(characters),
        "letter": np.strings.isalpha(characters),
    }
    return np.select(
        list(class_masks.values()),
        [_CHARACTER_CLASSES.index(name) for name in class_masks],
    ).astype(np.uint8)


def _duplicate_token_ratio(tokens: Symbols) -> np.ndarray:
    """Return the fraction of each row's tokens that duplicate an earlier token in that row."""
    row_indices = tokens.rows()
    token_counts = np.diff(tokens.offsets)
    run_starts = find_run_starts(
        np.sort(row_indices.astype(np.uint64) << 40 | tokens.values >> 24)
    )
    return (
        token_counts - np.bincount(row_indices[run_starts], minlength=len(token_counts))
    ) / np.maximum(token_counts, 1)


def _compute_statistics(texts: pa.Array, words: Tokens) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text."""
    characters = code_points(texts)
    num_classes = len(_CHARACTER_CLASSES)
    flat_indices = characters.rows() * num_classes + _character_class_table().take(
        characters.values
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * num_classes
    ).reshape(-1, num_classes)
    row_indices = words.hashes.rows()
    word_counts = np.diff(words.hashes.offsets)
    consecutive_repeats = np.zeros(len(row_indices))
    consecutive_repeats[1:] = (np.diff(words.hashes.values) == 0) & (
        np.diff(row_indices) == 0
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / np.maximum(word_counts, 1)

    return np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(word_counts),
            np.log1p(average_over_words(words.ends - words.starts)),
            _duplicate_token_ratio(words.hashes),
            average_over_words(consecutive_repeats),
            _duplicate_token_ratio(
                Tokens(characters, characters.values != ord("\n")).hashes
            ),
        ]
    )


def _extract_text_features(texts: pa.Array) -> pa.StructArray:
    """Return each text's hashed bag of words, as an L2-normalized sparse vector, and its statistics."""
    words = tokenize_words(texts)
    flat_indices = words.hashes.rows() * _WORD_BUCKETS + (
        words.hashes.values % _WORD_BUCKETS
    ).astype(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    weights = np.sqrt(counts / np.diff(words.hashes.offsets)[row_indices])
    statistics = _compute_statistics(texts, words).astype(np.float32)
    return make_struct_array(
        buckets=lists_by_row(row_indices, len(texts), buckets.astype(np.int32)),
        weights=lists_by_row(row_indices, len(texts), weights.astype(np.float32)),
        statistics=pa.array(list(statistics), pa.list_(pa.float32())),
    )


def _statistics_matrix(text_features: pa.StructArray) -> np.ndarray:
    return (
        text_features.field("statistics")
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
        .astype(np.float64)
    )


def _metadata_features(metadata: Sequence[Column]) -> Column:
    """Hash each metadata field's value to a feature index, treating null as its own category."""
    hashes = [
        xxhash64(lit(index), field.cast("string"))
        for index, field in enumerate(metadata)
    ]
    return array(
        *[pmod(value, lit(_METADATA_BUCKETS)) + _WORD_BUCKETS for value in hashes]
    ).cast("array<int>")


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format: each entry's row, feature and value."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``matrix`` with every sparse row."""
        return np.array(
            [
                np.bincount(
                    self.rows, vector.take(self.features) * self.values, self.count
                )
                for vector in matrix
            ]
        )

    def transposed(self, feature_count: int) -> "SparseRows":
        """Return the transpose, with one row per feature."""
        return SparseRows(feature_count, self.features, self.rows, self.values)

    def squared(self) -> "SparseRows":
        """Return the element-wise square."""
        return self._replace(values=self.values**2)


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a single-element ``bias``, linear ``weights``, and latent ``factors`` with a column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, inputs: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and its factor sums, which ``gradients`` reuses."""
        factor_sums = inputs.times(self.factors)
        (linear,) = inputs.times(self.weights[None])
        (sum_of_squares,) = inputs.squared().times(
            np.einsum("kf,kf->f", self.factors, self.factors)[None]
        )
        return (
            self.bias + linear + 0.5 * ((factor_sums**2).sum(axis=0) - sum_of_squares),
            factor_sums,
        )

    def gradients(
        self, inputs: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted logistic loss with respect to the bias, weights and factors."""
        margins, factor_sums = self.margins(inputs)
        margin_grads = (sigmoid(margins) - labels) * sample_weights
        inputs_t = inputs.transposed(len(self.weights))
        factor_grads = inputs_t.times(
            factor_sums * margin_grads
        ) - self.factors * inputs_t.squared().times(margin_grads[None])
        return [
            margin_grads.sum(keepdims=True),
            inputs_t.times(margin_grads[None])[0],
            factor_grads,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, the mean and standard deviation that scale its statistics, and its metadata columns."""

    machine: FactorisationMachine
    mean: np.ndarray
    spread: np.ndarray
    metadata: Sequence[Column] = ()

    def score(self, text: Column | str) -> Column:
        """Score quality from 0 to 1, where 0.5 or above is good.

        Null text is treated as empty and scored on its statistics and metadata.
        """
        serializable_model = QualityModel(self.machine, self.mean, self.spread)

        def score_slice(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    serializable_model.machine.margins(
                        serializable_model.inputs(
                            _extract_text_features(texts), metadata
                        )
                    )[0]
                )
            )

        return make_text_udf(score_slice, "double")(
            to_valid_text(text), _metadata_features(self.metadata)
        )

    def inputs(
        self, text_features: pa.StructArray, metadata: pa.ListArray
    ) -> SparseRows:
        """Assemble word features, metadata features and standardised statistics into one sparse matrix."""
        buckets = text_features.field("buckets")
        weights = text_features.field("weights")
        z_scores = (_statistics_matrix(text_features) - self.mean) / self.spread
        row_indices, stat_indices = np.indices(z_scores.shape).reshape(2, -1)
        feature_blocks = [
            (pc.list_parent_indices(buckets), buckets.flatten(), weights.flatten()),
            (
                pc.list_parent_indices(metadata),
                metadata.flatten(),
                np.ones(len(metadata.flatten())),
            ),
            (
                row_indices,
                _STATISTICS_OFFSET + stat_indices,
                z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS).ravel(),
            ),
        ]
        return SparseRows(
            len(text_features),
            *[np.concatenate(arrays) for arrays in zip(*feature_blocks)],
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    rank: int = 4,
    steps: int = 300,
    max_examples: int = 8000,
    max_entries: int = 6_000_000,
) -> QualityModel:
    """Fit a quality model on ``labels``, where ``label`` is 1 for a good ``doc_id`` and 0 for a poor one.

    ``metadata`` expressions over ``documents`` are used as categorical features. Training uses at most
    ``max_examples`` full documents per label, or fewer if their total word features exceed
    ``max_entries``. Examples are reweighted to preserve the original class distribution.

    Rows with a null id or a label other than 0 or 1 are excluded, and duplicate ids count once. With
    no examples, every text scores 0.5; with only one class, all scores are biased towards that class.
    """
    input_df = documents.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    sample = draw_stratified_sample(
        input_df,
        labels.filter(col("label").isin(0, 1)),
        max_examples,
        ("text", "metadata"),
    )
    examples = _collect_training_features(sample.rows, max_entries)
    fm = FactorisationMachine(
        np.zeros(1), np.zeros(FEATURE_COUNT), np.zeros((rank, FEATURE_COUNT))
    )
    if not examples:
        return QualityModel(
            fm, np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), metadata
        )

    statistics = _statistics_matrix(examples["profile"].chunk(0))
    model = QualityModel(
        fm,
        statistics.mean(axis=0),
        np.maximum(statistics.std(axis=0), _MIN_SPREAD),
        metadata,
    )
    _train_minibatch(model, examples, sample.population, steps)
    return model


def _collect_training_features(sample_df: DataFrame, max_entries: int) -> pa.Table:
    """Collect features for the first sampled examples that fit within ``max_entries``, in deterministic order."""
    text_features = make_text_udf(_extract_text_features, _TEXT_FEATURES_TYPE)(
        to_valid_text("text")
    )
    features_df = materialize(
        sample_df.select("rank", "label", "metadata", text_features.alias("profile"))
    )
    cumulative_entries = F.sum(F.sum(size("profile.buckets"))).over(
        Window.orderBy("rank")
    )
    running_totals = features_df.groupBy("rank").agg(
        cumulative_entries.alias("entries")
    )
    max_rank = (
        running_totals.filter(col("entries") <= max_entries)
        .agg(F.max("rank"))
        .first()[0]
        or 0
    )
    examples = features_df.filter(col("rank") <= max_rank).toArrow()
    return examples.sort_by(
        [("rank", "ascending"), ("label", "ascending")]
    ).combine_chunks()


def _train_minibatch(
    model: QualityModel, examples: pa.Table, population_counts: dict, steps: int
) -> None:
    """Train the model's factorisation machine in place on random mini-batches."""
    fm, rng = model.machine, np.random.default_rng(0)
    fm.factors[:] = rng.normal(0, 0.01, fm.factors.shape)
    parameters = (fm.bias, fm.weights, fm.factors)
    optimisers = [Adam(parameter, _RATE, _DAMPING) for parameter in parameters]
    text_features = examples["profile"].chunk(0)
    metadata = examples["metadata"].chunk(0)
    labels = examples["label"].to_numpy().astype(np.int64)
    sample_weights = (
        np.array([population_counts.get(0, 0), population_counts.get(1, 0)])[labels]
        / np.bincount(labels)[labels]
    )
    for _ in range(steps):
        batch = rng.choice(len(labels), min(_BATCH_ROWS, len(labels)), replace=False)
        inputs = model.inputs(text_features.take(batch), metadata.take(batch))
        gradients = fm.gradients(
            inputs, labels[batch], sample_weights[batch] / sample_weights[batch].sum()
        )
        for parameter, optimiser, gradient in zip(parameters, optimisers, gradients):
            optimiser.step(gradient + _DECAY * parameter)
