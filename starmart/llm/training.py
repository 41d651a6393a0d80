"""Shared classifier training utilities: bounded, deterministic sampling and an optimiser."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from starmart.storage.scratch import materialize

MAX_LABELS = 1000
_SAMPLING_RANGE = 1 << 53


class TrainingSample(NamedTuple):
    """Materialized training ``rows`` and the row count of each label before sampling."""

    rows: DataFrame
    population: dict


def draw_stratified_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    columns: Sequence[str] = ("text",),
) -> TrainingSample:
    """Sample up to ``max_per_label`` documents per label, with ``columns``, ``label`` and a 1-based ``rank``.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are dropped. Documents are sampled
    by a hash of their id, so the result does not depend on partitioning. Ids are deduplicated per label.
    """
    labels = labels.select("doc_id", "label").dropna()
    population = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(population) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")

    # Downsample each label first to limit each window partition to a few times ``max_per_label`` rows.
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    if population:
        fraction_entries = [
            lit(value)
            for label, count in population.items()
            for value in (label, (2 * max_per_label + 50) / count)
        ]
        labels = labels.filter(sample_key < create_map(*fraction_entries)[col("label")])
    rank = row_number().over(Window.partitionBy("label").orderBy(sample_key, "doc_id"))
    sampled_ids = (
        labels.distinct().withColumn("rank", rank).filter(col("rank") <= max_per_label)
    )

    sampled_documents = documents.select(
        "doc_id", struct(*columns).alias("content")
    ).join(broadcast(sampled_ids), "doc_id")
    sample = (
        sampled_documents.groupBy("label", "rank")
        .agg(F.min("content").alias("content"))
        .select("label", "rank", "content.*")
    )
    return TrainingSample(materialize(sample), population)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a single parameter array in place."""

    _DECAYS = (0.9, 0.999)

    def __init__(
        self, parameters: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._damping = epsilon
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the parameters."""
        self._steps += 1
        self._mean += (1 - self._DECAYS[0]) * (gradient - self._mean)
        self._square += (1 - self._DECAYS[1]) * (gradient * gradient - self._square)
        bias_correction1, bias_correction2 = (
            1 - decay**self._steps for decay in self._DECAYS
        )
        scale = np.sqrt(self._square / bias_correction2) + self._damping
        self._parameters -= self._rate / bias_correction1 * self._mean / scale
