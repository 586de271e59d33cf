"""Language identification using unigram models of subword pieces.

Each language has its own piece probabilities over a shared, fixed vocabulary. A text's likelihood
is summed over all segmentations to avoid bias towards any one language's tokenization. Pieces never
cross word boundaries, so each distinct word is scored only once per batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import AliasedColumns, utf8_bytes
from cartlake.llm.hashing import split_normalized_words
from cartlake.llm.piece_lattice import Lattice, Vocabulary
from cartlake.llm.tasks import batch_udf
from cartlake.llm.training import Sample, SampleLimits, sample_labelled_documents

UNDETERMINED = "und"
EM_STEPS = 4
# Share of each language's probability mass reserved to cover pieces unseen in training.
SMOOTHING = 0.01
# Score languages in batches so that memory use does not grow with the number of languages.
LANGUAGES_PER_PASS = 8
# The forward pass takes one step per byte of the longest word, so words over this limit are split.
MAX_WORD_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models whose log probabilities, ``log_chances``, have shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, vocabulary: Vocabulary) -> LanguageModel:
        languages = sorted(set(sample.labels.tolist()))
        probs = np.empty((len(vocabulary.pieces), len(languages)))
        doc_counts = np.empty(len(languages))
        for column, language in enumerate(languages):
            mask = sample.labels == language
            probs[:, column] = _estimate_piece_probabilities(
                compress(sample.texts, mask), vocabulary
            )
            doc_counts[column] = sample.weights[mask].sum()
        background = (probs.sum(axis=1, keepdims=True) + 1 / len(probs)) / (
            len(languages) + 1
        )
        smoothed = (1 - SMOOTHING) * probs + SMOOTHING * background
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(
            vocabulary, languages, log_priors, np.log(smoothed).astype(np.float32)
        )

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages)."""
        words = pa.array(map(_split_words, texts), pa.list_(pa.binary()))
        encoded = words.flatten().dictionary_encode()
        text_ids = words.value_parent_indices().to_numpy()
        word_ids = encoded.indices.to_numpy()
        lattice = Lattice(
            self.vocabulary, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        columns = []
        for start in range(0, len(self.languages), LANGUAGES_PER_PASS):
            batch_log_probs = self.log_chances[
                :, start : start + LANGUAGES_PER_PASS
            ].copy()
            word_scores = lattice.forward(batch_log_probs, lattice.arcs())[lattice.ends]
            columns += [
                np.bincount(text_ids, scores[word_ids], len(texts))
                for scores in word_scores.T
            ]
        return np.column_stack(columns)

    def predictions(self, data: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(data)
        log_joint = self.log_likelihoods(data.to_pylist()) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (self.languages[best], p)
            for best, p in zip(log_joint.argmax(axis=1), posterior)
        ]


def fit_languages(
    documents: DataFrame,
    labels: DataFrame,
    vocabulary: Vocabulary,
    bound: SampleLimits = SampleLimits(text_bytes=8 << 20),
) -> LanguageModel:
    """Fit a model on a sample of documents with ``labels`` (doc_id, label), capped by ``bound``."""
    return LanguageModel.fit(
        sample_labelled_documents(documents, labels, bound), vocabulary
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely ``language`` of each full text and its posterior, ``language_score``.

    Case and punctuation are ignored, and ties are broken by language name. Texts that are null or
    contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = batch_udf(
        spark,
        lambda data: broadcast_model.value.predictions(data),
        "struct<name: string, score: double>",
    )
    aliased = AliasedColumns(documents)
    has_letter = aliased["text"].rlike(r"\p{L}")
    return aliased.restore(
        aliased.rows.withColumn("best", predict_udf(utf8_bytes(aliased["text"]))),
        language=F.when(has_letter, F.col("best.name")).otherwise(UNDETERMINED),
        language_score=F.when(has_letter, F.col("best.score")).otherwise(0.0),
    )


def _split_words(text: bytes) -> list[bytes]:
    words = split_normalized_words(text)
    max_bytes = MAX_WORD_BYTES
    if max(map(len, words), default=0) <= max_bytes:
        return words
    return [
        word[i : i + max_bytes]
        for word in words
        for i in range(0, len(word), max_bytes)
    ]


def _estimate_piece_probabilities(
    texts: Iterable[bytes], vocabulary: Vocabulary
) -> np.ndarray:
    """Estimate piece probabilities by expectation maximisation with uniform initialisation."""
    probs = np.full(len(vocabulary.pieces), 1 / len(vocabulary.pieces))
    words = Counter(chain.from_iterable(map(_split_words, texts)))
    if not words:
        return probs
    lattice = Lattice(vocabulary, list(words))
    arcs = list(lattice.arcs())
    word_counts = np.array(list(words.values()))
    for _ in range(EM_STEPS):
        counts = lattice.expected_counts(np.log(probs.clip(1e-30)), arcs, word_counts)
        probs = counts / counts.sum()
    return probs
