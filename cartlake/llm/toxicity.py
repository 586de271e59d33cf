"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic (ordinary) text. A window of
words is toxic if the first compresses it better than the second by a calibrated number of bytes.

Most words in a toxic document are non-toxic, so two steps reduce noise. Words are encoded as
fixed-width hashes of their stems and full form before compression, which prevents accidental
substring matches. Each dictionary's training data also excludes terms that are just as frequent in
the other class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cartlake.llm.columns import AliasedColumns, utf8_bytes
from cartlake.llm.hashing import (
    mix_bits,
    split_normalized_words,
    hash_ngrams,
    hash_words,
)
from cartlake.llm.tasks import batch_udf
from cartlake.llm.training import (
    Sample,
    SampleLimits,
    sample_labelled_documents,
    sigmoid,
)

WINDOW_WORDS = 32
# A word's terms are its byte prefixes of each of these lengths, plus the full word.
STEM_BYTES = (4, 6)
BYTES_PER_WORD = 8 * (len(STEM_BYTES) + 1)
CONTEXT_WORDS = 2
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 5

# A term is discriminative for a class if its log-likelihood ratio exceeds this threshold. The
# hypotheses are that the class uses it ODDS_RATIO times as often, or that both use it equally.
MIN_EVIDENCE = 7.0
ODDS_RATIO = 50.0

CALIBRATION_FOLDS = 5
THRESHOLDS = (2, 4, 6, 9, 12, 16, 24)
RIDGE = 0.1


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, texts: Sequence[np.ndarray], is_toxic: np.ndarray) -> Dictionaries:
        toxic_texts, ordinary_texts = (
            [terms for terms, label in zip(texts, is_toxic) if label == target_label]
            for target_label in (True, False)
        )
        toxic_terms = _sorted_term_occurrences(toxic_texts)
        ordinary_terms = _sorted_term_occurrences(ordinary_texts)
        return cls(
            _train_dictionary(
                toxic_texts, _select_discriminative_terms(toxic_terms, ordinary_terms)
            ),
            _train_dictionary(
                ordinary_texts,
                _select_discriminative_terms(ordinary_terms, toxic_terms),
            ),
        )

    def savings(self, texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each text's per-window byte savings of the toxic over the ordinary dictionary."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        step = WINDOW_WORDS * BYTES_PER_WORD
        # Without a compressible prefix, a window is stored raw unless compression saves many bytes.
        prefix = bytes(32)
        for terms in texts:
            encoded = terms.tobytes()
            windows = (
                prefix + encoded[offset : offset + step]
                for offset in range(0, len(encoded), step)
            )
            yield np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the byte savings threshold for a toxic window, and a logistic calibration."""

    dictionaries: Dictionaries
    threshold: int
    coefficients: np.ndarray

    @classmethod
    def fit(cls, sample: Sample) -> ToxicityModel:
        """Train the dictionaries and calibrate the model on out-of-fold byte savings."""
        texts = [_encode_terms(text) for text in sample.texts]
        is_toxic = sample.labels == 1
        deduplicated = _deduplicate_terms(texts)
        folds = hash_words(sample.texts) % CALIBRATION_FOLDS
        savings = {}
        for fold in np.unique(folds):
            train_indices, test_indices = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            dictionaries = Dictionaries.train(
                [deduplicated[i] for i in train_indices], is_toxic[train_indices]
            )
            savings.update(
                zip(test_indices, dictionaries.savings(texts[i] for i in test_indices))
            )
        savings = [savings[i] for i in range(len(texts))]
        fits = {
            threshold: _fit_logistic_regression(
                _build_calibration_features(savings, threshold),
                is_toxic,
                sample.weights,
            )
            for threshold in THRESHOLDS
        }
        best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
        return cls(
            Dictionaries.train(deduplicated, is_toxic),
            best_threshold,
            fits[best_threshold][1],
        )

    def scores(self, data: pa.Array) -> np.ndarray:
        savings = self.dictionaries.savings(map(_encode_terms, data.to_pylist()))
        return sigmoid(
            _build_calibration_features(savings, self.threshold) @ self.coefficients
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled documents, limited by ``bound``.

    ``labels`` has columns doc_id and label, where 1 is toxic. With only one class, every text
    scores close to that class; with no labels, every text scores 0.5.
    """
    return ToxicityModel.fit(sample_labelled_documents(documents, labels, bound))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, using every window of the text and no other columns.

    Null or empty text is scored as text with no toxic windows.
    """
    aliased = AliasedColumns(documents)
    score_udf = batch_udf(documents.sparkSession, model.scores, "double")
    return aliased.restore(
        aliased.rows, toxicity=score_udf(utf8_bytes(aliased["text"]))
    )


def _encode_terms(data: bytes) -> np.ndarray:
    """Encode each word as a row of 64-bit hashes: its stems, then the full word."""
    words = split_normalized_words(data)
    prefixes = np.array(words, "S8").view("<u8")
    stems = (
        mix_bits(prefixes << np.uint64(64 - 8 * size) | np.uint64(size))
        for size in STEM_BYTES
    )
    return np.column_stack([*stems, hash_words(words)])


def _deduplicate_terms(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Keep the terms of each word's first occurrence per text, unless its context was seen before.

    A passage duplicated across many documents therefore counts only once, while each distinct word
    that shares a stem still counts towards that stem.
    """
    if not texts:
        return []
    word_hashes = [terms[:, -1] for terms in texts]
    first_indices = [
        np.sort(np.unique(words, return_index=True)[1]) for words in word_hashes
    ]
    padded = (np.pad(words, CONTEXT_WORDS) for words in word_hashes)
    contexts = [
        hash_ngrams(words, 2 * CONTEXT_WORDS + 1)[indices]
        for words, indices in zip(padded, first_indices)
    ]
    ends = np.cumsum([len(indices) for indices in first_indices])
    is_new_context = np.zeros(ends[-1], bool)
    is_new_context[np.unique(np.concatenate(contexts), return_index=True)[1]] = True
    unique_indices = (
        indices[mask]
        for indices, mask in zip(first_indices, np.split(is_new_context, ends))
    )
    return [terms[indices].ravel() for terms, indices in zip(texts, unique_indices)]


def _sorted_term_occurrences(texts: Sequence[np.ndarray]) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *texts]))


def _select_discriminative_terms(
    class_terms: np.ndarray, other_terms: np.ndarray
) -> np.ndarray:
    terms, class_counts = np.unique(class_terms, return_counts=True)
    other_counts = np.searchsorted(other_terms, terms, "right") - np.searchsorted(
        other_terms, terms
    )
    class_fraction = len(class_terms) / max(1, len(class_terms) + len(other_terms))
    log_ratio = class_counts * np.log(ODDS_RATIO) - (
        class_counts + other_counts
    ) * np.log1p((ODDS_RATIO - 1) * class_fraction)
    return terms[log_ratio > MIN_EVIDENCE]


def _train_dictionary(texts: Sequence[np.ndarray], selected_terms: np.ndarray) -> bytes:
    """Train a dictionary on the texts' selected terms, or use the samples directly if they fit."""
    if not len(selected_terms):
        return bytes(8)
    lookups = (
        selected_terms.take(np.searchsorted(selected_terms, terms), mode="clip")
        for terms in texts
    )
    samples = [
        terms[terms == candidates].tobytes()
        for terms, candidates in zip(texts, lookups)
    ]
    step = WINDOW_WORDS * BYTES_PER_WORD
    samples = [
        sample[offset : offset + step]
        for sample in samples
        for offset in range(0, len(sample), step)
    ]
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return bytes(8) + b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES,
        samples,
        k=4 * BYTES_PER_WORD,
        d=8,
        split_point=1,
        level=COMPRESSION_LEVEL,
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content; entropy tables would bias every length."""
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, raw_dict, write_content_size=False
    )


def _build_calibration_features(
    savings: Iterable[np.ndarray], threshold: int
) -> np.ndarray:
    """Build one feature row per text.

    Each row holds an intercept, then log1p of the window count, the total toxic savings and the
    maximum toxic savings over three consecutive windows.
    """

    def extract_features(window_savings: np.ndarray) -> list[float]:
        toxic_savings = (
            np.append(np.where(window_savings >= threshold, window_savings, 0), 0)
            / BYTES_PER_WORD
        )
        return [
            len(window_savings),
            toxic_savings.sum(),
            np.convolve(toxic_savings, np.ones(3)).max(),
        ]

    features = np.array(
        [extract_features(window_savings) for window_savings in savings]
    ).reshape(-1, 3)
    return np.column_stack([np.ones(len(features)), np.log1p(features)])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with damped Newton steps; return (loss, coefficients)."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + RIDGE / 2 * coefficients @ coefficients

    beta = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ beta)
        gradient = features.T @ (weights * (probabilities - labels)) + RIDGE * beta
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(beta)), gradient)
        beta = min((beta - step * step_size for step_size in (1, 0.5, 0.1)), key=loss)
    return loss(beta), beta
