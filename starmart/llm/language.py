"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length one to four that two
texts share, normalized so that self-similarity is 1. The Nystroem method (Williams and Seeger,
2001) approximates each language's one-vs-rest function as a weighted sum of kernels with a few
landmark texts, so fitting needs only partial sums that tasks compute independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from starmart.llm.runtime import (
    SLICE_BYTES,
    to_valid_text,
    chunk_by_size,
    make_struct_array,
    make_text_udf,
)
from starmart.llm.texts import code_points
from starmart.llm.training import draw_stratified_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_BUCKET_BITS = 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Presence matrix rows have a fixed size regardless of text length, so cap each slice at 64 rows.
_BYTES_PER_ROW = SLICE_BYTES // 64
_MAX_PARTIAL_SUMS = 32


def compute_ngram_presence(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking which of 131,072 hash buckets each text's lowercased n-grams fall into."""
    characters = code_points(pc.utf8_lower(texts))
    matrix = np.zeros((len(texts) + 1, 1 << _BUCKET_BITS), bool)
    row_offsets = characters.rows() << _BUCKET_BITS
    sentinel_offset = len(texts) << _BUCKET_BITS
    ends = characters.offsets[1:]
    lengths = np.diff(characters.offsets)
    hashes = np.ones(len(characters.values) + 1, np.uint32)
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ characters.values[char_offset:]
        ) * _GOLDEN_RATIO
        if char_offset:
            # Redirect n-grams that cross a text boundary to a sentinel row, which is dropped from the result.
            row_offsets[ends[lengths >= char_offset] - char_offset] = sentinel_offset
        matrix.ravel()[
            row_offsets[: len(hashes)] + (hashes >> (32 - _BUCKET_BITS))
        ] = True
    return matrix[:-1]


@dataclass(frozen=True)
class Projection:
    """A linear projection of L2-normalized presence vectors, stored only for ``buckets`` with nonzero weights."""

    buckets: np.ndarray
    matrix: np.ndarray

    @classmethod
    def onto(cls, landmarks: np.ndarray) -> "Projection":
        """Build the projection that computes a text's kernel with each row of the ``landmarks`` presence matrix."""
        buckets = np.flatnonzero(landmarks.any(axis=0))
        return cls(
            buckets, landmarks[:, buckets].T / _l2_norms(landmarks).astype(np.float32)
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        presence = compute_ngram_presence(texts)
        return (
            presence.take(self.buckets, axis=1).astype(self.matrix.dtype)
            @ self.matrix
            / _l2_norms(presence)[:, None]
        )


def _l2_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([max(np.count_nonzero(row), 1) for row in presence])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: the known ``languages`` and a projection from text to per-language regression outputs.

    The projection is the landmark matrix times the landmark weights. Precomputing this product
    evaluates the kernel expansion with one column per language instead of one per landmark.
    """

    languages: tuple[str, ...]
    outputs: Projection | None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and ``score``, its fraction of the summed positive outputs.

        Ties resolve to the language that sorts first. Returns ``und`` and 0 if the text is null or
        has no letters, or if the model had no training examples.
        """
        identify_udf = make_text_udf(
            self._identify,
            "struct<lang: string, score: double>",
            bytes_per_row=_BYTES_PER_ROW,
        )
        return identify_udf(to_valid_text(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return make_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        outputs = self.outputs(texts)
        clipped_outputs = np.maximum(outputs, 1e-9)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return make_struct_array(
            lang=pc.if_else(
                has_letter,
                pa.array(self.languages).take(outputs.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(
                has_letter,
                (clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1)).round(9),
                0.0,
            ),
        )


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 2000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a ``lang`` classifier on the full text of at most ``max_examples`` documents per language.

    Landmarks are selected round-robin across languages, at least one from each. Rows with no id,
    no language or no letters are excluded from training, and duplicate ids count once.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample = draw_stratified_sample(
        documents, labels.filter(col("label") != UNDETERMINED), max_examples
    )
    examples = sample.rows.withColumn("text", to_valid_text("text")).filter(
        col("text").rlike(r"\p{L}")
    )
    landmark_keys = (
        examples.select("rank", "label")
        .orderBy("rank", "label")
        .limit(max(num_landmarks, len(sample.population)))
    )
    packed_presence_udf = make_text_udf(
        _packed_presence, "binary", bytes_per_row=_BYTES_PER_ROW
    )
    landmark_rows = (
        examples.join(broadcast(landmark_keys), ["rank", "label"])
        .select("rank", "label", packed_presence_udf("text"))
        .collect()
    )
    if not landmark_rows:
        return LanguageModel((), None)

    presence = np.array(
        [
            np.unpackbits(np.frombuffer(bits, np.uint8))
            for _, _, bits in sorted(landmark_rows)
        ],
        bool,
    )
    projection = Projection.onto(presence)
    languages = tuple(
        sorted(row.label for row in examples.select("label").distinct().collect())
    )
    gram, rhs = np.hsplit(
        _compute_normal_equations(examples, projection, languages), [len(landmark_rows)]
    )
    landmark_kernel = projection.matrix.T @ projection.matrix
    # The small diagonal term keeps the system nonsingular when there are duplicate landmarks.
    weights = np.linalg.solve(
        gram + ridge * (landmark_kernel + 1e-3 * np.eye(len(landmark_rows))), rhs
    )
    return LanguageModel(
        languages, Projection(projection.buckets, projection.matrix @ weights)
    )


def _packed_presence(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in np.packbits(compute_ngram_presence(texts), axis=1)]
    )


def _compute_normal_equations(
    examples: DataFrame, projection: Projection, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the example-by-landmark kernel matrix ``K`` and the one-hot targets ``Y``."""
    broadcast_projection = examples.sparkSession.sparkContext.broadcast(projection)
    shape = (projection.matrix.shape[1], projection.matrix.shape[1] + len(languages))

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, SLICE_BYTES
            ):
                kernel_rows = broadcast_projection.value(batch["text"][chunk])
                total += kernel_rows.T @ np.hstack([kernel_rows, targets[chunk]])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.select("label", "text")
        .coalesce(_MAX_PARTIAL_SUMS)
        .mapInArrow(compute_partial_sum, "total binary")
    )
    try:
        return sum(
            np.frombuffer(row.total).reshape(shape) for row in partial_sums.collect()
        )
    finally:
        broadcast_projection.destroy()
