"""A quality classifier: a factorisation machine (Rendle, 2010) on words, structure and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of
those vectors. This lets the model learn, for example, that a high symbol ratio is acceptable in a
short text but not in a long one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartlake.llm.columns import utf8_bytes
from cartlake.llm.hashing import hash_ngrams, hash_words
from cartlake.llm.tasks import batch_udf
from cartlake.llm.training import (
    Sample,
    SampleLimits,
    sample_labelled_documents,
    sigmoid,
)

BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,", "!?", "#*$%&|<>", "\n")
CLASS_MEMBERS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES], float
)

# Index layout of the feature groups in the model's parameter arrays.
WORD_SLOTS = 1 << 17
METADATA_SLOTS = 1 << 12
NUM_STATISTICS = len(BYTE_CLASSES) + 7
LEVELS = 12
STATISTICS_OFFSET = WORD_SLOTS + METADATA_SLOTS
TOTAL_SLOTS = STATISTICS_OFFSET + NUM_STATISTICS * (LEVELS + 2)

LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4
TRAINING_STEPS = 30_000
MAX_EPOCHS = 20

Features = tuple[np.ndarray, np.ndarray]


@dataclass
class QualityModel:
    """Factorisation machine parameters, which take a few megabytes regardless of corpus size."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, sample: Sample, rank: int, metadata: Sequence[str] = ()
    ) -> QualityModel:
        """Minimise logistic loss with AdaGrad, then correct the bias for the true class priors."""
        rng = np.random.default_rng(0)
        model = cls(
            0.0,
            np.zeros(TOTAL_SLOTS),
            rng.normal(0, 0.01, (TOTAL_SLOTS, rank)),
            tuple(metadata),
        )
        examples = list(map(features, sample.texts, sample.metadata))
        is_positive = sample.labels == 1
        squared_grads = np.full(TOTAL_SLOTS, 0.1)
        for _ in range(np.clip(TRAINING_STEPS // max(1, len(examples)), 2, MAX_EPOCHS)):
            for i in rng.permutation(len(examples)):
                model._learn(examples[i], is_positive[i], squared_grads)
        if is_positive.any() and not is_positive.all():
            model.bias += np.log(
                sample.weights[is_positive].mean() / sample.weights[~is_positive].mean()
            )
        return model

    def logit(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the logit, computing pairwise terms as (square of sum - sum of squares) / 2."""
        scaled = self.factors[indices] * values[:, None]
        summed = scaled.sum(axis=0)
        interactions = (summed @ summed - np.vdot(scaled, scaled)) / 2
        return self.bias + self.weights[indices] @ values + interactions

    def scores(self, data: pa.Array, metadata: pa.Array) -> np.ndarray:
        rows = map(features, data.to_pylist(), metadata.to_pylist())
        return sigmoid(np.array([self.logit(*row) for row in rows]))

    def _learn(
        self, example: Features, is_positive: bool, squared_grads: np.ndarray
    ) -> None:
        indices, values = example
        error = sigmoid(self.logit(indices, values)) - is_positive
        grad = error * values
        factors = self.factors[indices]
        squared_grads[indices] += grad**2
        step_sizes = LEARNING_RATE / np.sqrt(squared_grads[indices])
        other_factor_sums = values @ factors - factors * values[:, None]
        self.bias -= step_sizes.min() * error
        self.weights[indices] -= step_sizes * (
            grad + WEIGHT_DECAY * self.weights[indices]
        )
        self.factors[indices] -= step_sizes[:, None] * (
            grad[:, None] * other_factor_sums + WEIGHT_DECAY * factors
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model on a sample of documents with ``labels`` (doc_id, label), capped by ``bound``.

    Label 1 means high quality. ``metadata`` lists additional feature columns: numeric values are
    bucketed by order of magnitude, and all others, including null, are treated as categorical. With
    no labels, every score is about 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, bound, _hash_metadata(documents, metadata)
    )
    return QualityModel.fit(sample, rank, metadata)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score in [0, 1] from the full text and metadata. Null counts as empty."""
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = batch_udf(
        spark, lambda *columns: broadcast_model.value.scores(*columns), "double"
    )
    metadata = _hash_metadata(documents, model.metadata)
    return documents.withColumn(
        "quality", score_udf(utf8_bytes(F.col("text")), metadata)
    )


def features(data: bytes, metadata: Sequence[int]) -> Features:
    """Return sparse feature indices and values.

    Word features have unit L2 norm, and each statistic is interpolated between two adjacent bins.
    """
    words = data.split()
    hashes = hash_words(words)
    word_indices, counts = np.unique(
        hashes.view(np.int64) & (WORD_SLOTS - 1), return_counts=True
    )
    upper_weights, bins = np.modf(
        np.sqrt(_compute_structural_features(data, hashes, counts).clip(0, 1)) * LEVELS
    )
    lower_indices = (
        STATISTICS_OFFSET
        + np.arange(NUM_STATISTICS) * (LEVELS + 2)
        + bins.astype(np.int64)
    )
    metadata_indices = WORD_SLOTS + np.array(metadata, np.int64) % METADATA_SLOTS
    return (
        np.concatenate(
            [word_indices, metadata_indices, lower_indices, lower_indices + 1]
        ),
        np.concatenate(
            [
                np.sqrt(counts / counts.sum()),
                np.ones(len(metadata_indices)),
                1 - upper_weights,
                upper_weights,
            ]
        ),
    )


def _compute_structural_features(
    data: bytes, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute byte class ratios and length and repetition statistics, scaled to roughly [0, 1]."""
    n_bytes = max(1, len(data))
    n_words = max(1, len(hashes))
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    trigrams = np.sort(hash_ngrams(hashes, 3))
    lines = data.split(b"\n")
    return np.append(
        CLASS_MEMBERS @ histogram / n_bytes,
        [
            (np.log2(n_words) / 16) ** 2,
            n_bytes / n_words / 20,
            len(counts) / n_words,
            counts.max(initial=0) / n_words,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
            np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
            1 - len(set(lines)) / len(lines),
        ],
    )


def _hash_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return F.rint(F.asinh(name))
        return F.col(name)

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in column_names)
    ).cast("array<long>")
