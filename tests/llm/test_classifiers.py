"""Tests for the toxicity, quality and language classifiers: numerics, accuracy and edge cases."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import quality_model, queries
from cartlake.llm.language import fit_languages, identify_language
from cartlake.llm.piece_lattice import Lattice, Vocabulary
from cartlake.llm.quality_model import (
    QualityModel,
    features,
    fit_quality,
    score_quality,
)
from cartlake.llm.toxicity import fit_toxicity, score_toxicity
from cartlake.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    generate_text,
    check_passthrough_and_collect,
)
from tests.support import make_df, rows

EDGE_CASE_DOCS = [
    (None, generate_text(0)),
    (1, None),
    (2, ""),
    (3, "12 + 3"),
    (4, generate_text(0)),
    (4, generate_text(0)),
]
EDGE_CASE_DOCS += [(5, generate_text(1, 50_000)), (6, "z" * 300_000)]


def collect_holdout_predictions(
    spark, query, data_dir, table_name, label_col, prediction_col
):
    labels_df = queries.read_table(spark, data_dir, table_name)
    holdout_df = query(spark, data_dir).filter("held_out")
    return np.array(
        rows(holdout_df.join(labels_df, "doc_id"), label_col, prediction_col)
    )


def test_toxicity_holdout_recall_and_false_positive_rate(spark, data_root):
    args = f"{data_root}/sf0.1", "labels", "toxic", "predicted"
    y_true, y_pred = collect_holdout_predictions(
        spark, queries.toxicity_scores, *args
    ).T
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.01


def test_quality_holdout_recall_and_false_positive_rate(spark, data_root):
    args = f"{data_root}/sf0.01", "labels", "quality", "predicted"
    y_true, y_pred = collect_holdout_predictions(spark, queries.quality_scores, *args).T
    assert y_pred[y_true == 1].mean() > 0.97 and y_pred[y_true == 0].mean() < 0.1


def test_language_holdout_accuracy(spark, data_root):
    args = f"{data_root}/sf0.01", "documents", "lang", "lang_pred"
    y_true, y_pred = collect_holdout_predictions(
        spark, queries.predicted_languages, *args
    ).T
    assert (y_true == y_pred).mean() > 0.98


def test_detects_toxic_window_at_end_of_long_text(spark):
    # Synthetic toxic phrase.
    insult = "you worthless idiot"
    texts = [
        f"{generate_text(n, 10 + n * n // 8)} {insult * (n % 3 == 0)}"
        for n in range(2, 122)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(insult in text)) for n, text in enumerate(texts)]
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    long_text = f"{generate_text(1, 5000)} {insult.upper()}!"
    scored_df = score_toxicity(
        documents(spark, [*EDGE_CASE_DOCS, (7, long_text)]), model
    )
    *clean_scores, toxic_score = [
        score
        for _, score in check_passthrough_and_collect(scored_df, "doc_id", "toxicity")
    ]
    assert toxic_score > 0.7 and 0 <= min(clean_scores) <= max(clean_scores) < 0.3


def test_detects_unseen_toxic_word_form_by_stems(spark):
    def make_insults(suffix, stem="zorxit"):
        # Three variants of a synthetic insult.
        return " ".join(f"{stem}{suffix}{letter}" for letter in "abc")

    texts = [
        f"{generate_text(n, 80)} {make_insults(n) * (n % 10 == 0)}" for n in range(120)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(120)]
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    unseen_texts = [
        f"{generate_text(-1)} {suffix}"
        for suffix in ("", make_insults("w", stem="zorx"), make_insults("w"))
    ]
    scored_rows = check_passthrough_and_collect(
        score_toxicity(documents(spark, unseen_texts), model), "doc_id", "toxicity"
    )
    clean, short_stem, both_stems = (score for _, score in scored_rows)
    assert clean < 0.3 and clean < short_stem < both_stems and both_stems > 0.7


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights, factors = (
        rng.normal(size=(quality_model.TOTAL_SLOTS, *dims)) for dims in ((), (4,))
    )
    slots, values = features(generate_text(0, 30).encode(), [7, -9])
    active_features = list(zip(slots, values, strict=True))
    interactions = sum(
        factors[i] @ factors[j] * x * y
        for (i, x), (j, y) in combinations(active_features, 2)
    )
    expected = (
        0.5
        + sum(weights[slot] * value for slot, value in active_features)
        + interactions
    )
    assert QualityModel(0.5, weights, factors).logit(slots, values) == pytest.approx(
        expected
    )


def test_quality_model_learns_word_metadata_interaction(spark):
    docs_df = documents(spark, ["verse", "table"] * 100).withColumn(
        "kind", F.col("doc_id") % 4 < 2
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 in (0, 3))) for n in range(160)]
    )
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, labels_df, ["kind"])
    ).filter("doc_id >= 196")
    assert [
        round(score)
        for _, score in check_passthrough_and_collect(scored_df, "doc_id", "quality")
    ] == [1, 0, 0, 1]


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", b"b b", b"bb"])
    probs = np.random.default_rng(0).random(len(vocabulary.pieces))

    def iter_segmentations(suffix):
        if not suffix:
            yield []
        for piece_id, piece in enumerate(vocabulary.pieces):
            if suffix.startswith(piece):
                yield from (
                    [piece_id, *tail]
                    for tail in iter_segmentations(suffix[len(piece) :])
                )

    words = [b"ababab", b"b", b"bba\xff"]
    likelihoods = []
    expected_counts = np.zeros(len(probs))
    for word in words:
        segmentations = list(iter_segmentations(b" " + word))
        likelihoods.append(sum(probs[piece_ids].prod() for piece_ids in segmentations))
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                2 * probs[piece_ids].prod() / likelihoods[-1],
            )
    lattice = Lattice(vocabulary, words)
    arcs = list(lattice.arcs())
    assert np.exp(lattice.forward(np.log(probs), arcs)[lattice.ends]) == pytest.approx(
        likelihoods
    )
    assert lattice.expected_counts(np.log(probs), arcs, np.full(3, 2)) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize(
    "taught", [[], [(4, "xx"), (1, "yy"), (5, None), (None, "zz")]]
)
def test_language_identification_handles_edge_case_rows(spark, vocabulary, taught):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    model = fit_languages(
        docs_df, make_df(spark, "doc_id bigint, label string", taught), vocabulary
    )
    actual = check_passthrough_and_collect(
        identify_language(docs_df, model), "doc_id", "language", "language_score"
    )
    expected = "xx" if taught else "und"
    assert [row[1] for row in actual[:7]] == [
        expected,
        "und",
        "und",
        "und",
        expected,
        expected,
        expected,
    ]
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in actual
    )
    assert check_passthrough_and_collect(
        identify_language(docs_df.filter("doc_id = 2"), model), "language"
    ) == [("und",)]
    assert (
        check_passthrough_and_collect(
            identify_language(documents(spark, []), model), "language"
        )
        == []
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(1, 0), (4, 1), (4, 0), (5, None), (None, 1)]]
)
@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [
        (fit_toxicity, score_toxicity, "toxicity"),
        (fit_quality, score_quality, "quality"),
    ],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, fit, score, column, labels):
    model = fit(documents(spark, EDGE_CASE_DOCS), make_df(spark, LABELS_SCHEMA, labels))
    scores = [
        row[1]
        for row in check_passthrough_and_collect(
            score(documents(spark, EDGE_CASE_DOCS), model), "doc_id", column
        )
    ]
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= value <= 1 for value in scores
    )
    assert scores[0] == scores[4] == scores[5] and scores[1] == scores[2]
    assert (
        check_passthrough_and_collect(score(documents(spark, []), model), column) == []
    )


@pytest.mark.parametrize(
    "bound", [SampleLimits(rows=100), SampleLimits(text_bytes=1000)]
)
def test_sample_respects_limits_and_keeps_entire_minority_class(spark, bound):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 10)) for n in range(2000)])
    sample = sample_labelled_documents(
        documents(spark, ["ten bytes!"] * 3000), labels_df, bound
    )
    assert 40 < len(sample.texts) <= 100 and sample.labels.sum() == 10
    assert sample.weights.sum() == pytest.approx(2000)
