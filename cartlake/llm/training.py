"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8_bytes
from cartlake.llm.workspace import Workspace
from cartlake.operators.joins import skew_safe_join

MAX_CLASSES = 500


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and text bytes held in memory during training."""

    rows: int = 10_000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Full texts and their labels. Each weight is the number of documents a text represents."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray
    metadata: list[list[int]] = field(default_factory=list)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based only on a hash of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    metadata: Column | None = None,
) -> Sample:
    """Return a deterministic stratified sample of the documents in ``labels`` (doc_id, label).

    Each class gets an equal share of ``limits``, so rare classes stay represented. Null ids and
    null labels are ignored, duplicate rows count once, and conflicting labels resolve to the
    maximum. Sampling runs on text sizes first, so only the selected texts are shuffled.
    """
    texts = documents.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("draw"),
        utf8_bytes(F.col("text")).alias("data"),
        (F.array().cast("array<long>") if metadata is None else metadata).alias(
            "metadata"
        ),
    )
    resolved_labels = (
        labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
    )
    text_sizes = skew_safe_join(
        texts.select("doc_id", "draw", F.length("data").alias("bytes")),
        resolved_labels,
        "doc_id",
    )
    with Workspace() as workspace:
        text_sizes = workspace.store(text_sizes.drop("doc_id").distinct())
        class_totals = (
            text_sizes.groupBy("label")
            .agg(F.count("*"), F.sum("bytes"))
            .take(MAX_CLASSES + 1)
        )
        if len(class_totals) > MAX_CLASSES:
            raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
        if not class_totals:
            return Sample([], np.empty(0), np.empty(0))
        sample_keys = _drawn(text_sizes, class_totals, limits)
    keys_df = F.broadcast(documents.sparkSession.createDataFrame(sample_keys))
    table = (
        texts.join(keys_df, "draw").dropDuplicates(["draw"]).toArrow().sort_by("draw")
    )
    sample_labels = table["label"].to_pylist()
    class_counts = {label: rows for label, rows, _ in class_totals}
    sample_counts = Counter(sample_labels)
    weights = np.array(
        [class_counts[label] / sample_counts[label] for label in sample_labels]
    )
    return Sample(
        table["data"].to_pylist(),
        np.array(sample_labels),
        weights,
        table["metadata"].to_pylist(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _drawn(text_sizes: DataFrame, class_totals: list, limits: SampleLimits) -> pa.Table:
    downsample_factors = [
        max(1.0, len(class_totals) * max(rows / limits.rows, size / limits.text_bytes))
        for _, rows, size in class_totals
    ]
    factor_by_label = F.map_from_arrays(
        F.lit([label for label, _, _ in class_totals]), F.lit(downsample_factors)
    )
    priority = (F.col("draw") / 2.0**64 + 0.5) * factor_by_label[F.col("label")]
    candidates = (
        text_sizes.filter(priority < 1)
        .orderBy(priority, "draw")
        .limit(limits.rows)
        .toArrow()
    )
    remaining_bytes = limits.text_bytes
    within_budget = []
    for size in candidates["bytes"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size if within_budget[-1] else 0
    return candidates.filter(pa.array(within_budget, pa.bool_())).select(
        ["draw", "label"]
    )
