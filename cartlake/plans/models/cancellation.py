"""Logistic regression model that predicts order cancellation risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.rows import create_literal_df
from cartlake.plans.models.examples import (
    build_feature_hasher,
    split_orders,
    aggregate_training_examples,
    with_baseline,
    with_features,
)
from cartlake.plans.models.store import publish_model
from cartlake.plans.silver.tables import Tables
from cartlake.storage.lake import Lake
from cartlake.storage.scratch import checkpoint_reliably

MODEL_NAME = "cancellation_risk"

CATEGORICAL_COLUMNS = ("channel", "segment")

# L2 penalty, divided by the example count so that it weakens as the training set grows.
REGULARIZATION_STRENGTH = 5.0


def train_cancellation_risk(lake: Lake, tables: Tables, cutoff: datetime) -> DataFrame:
    """Train on orders delivered or cancelled before ``cutoff`` and score those placed since.

    The model is published with its ROC AUC on the returned orders, along with the AUC of a
    baseline: the training cancellation rate per channel and segment.
    """
    label = (F.col("status") == "cancelled").cast("double")
    splits = split_orders(tables, "status IN ('delivered', 'cancelled')", cutoff)
    train_df, test_df = (orders.withColumn("label", label) for orders in splits)
    model = fit(train_df)
    predictions = checkpoint_reliably(
        with_baseline(
            score(model, test_df), train_df, CATEGORICAL_COLUMNS, F.avg("label")
        )
    )
    metrics = {
        "model_auc": _compute_auc(predictions, "risk"),
        "baseline_auc": _compute_auc(predictions, "baseline"),
    }
    publish_model(lake, MODEL_NAME, model, metrics)
    return predictions.selectExpr(
        "source_row_id", "order_id", "label = 1 AS is_cancelled", "risk"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``label`` from orders joined with their customer state.

    One featureless example of each class is added as a prior, so that risks stay between 0 and 1
    even when the training set is empty or contains a single class.
    """
    prior_df = create_literal_df(
        train_df.sparkSession, [(0.0,), (1.0,)], "label double"
    )
    weighted_df, example_count = aggregate_training_examples(
        train_df.unionByName(prior_df, allowMissingColumns=True), CATEGORICAL_COLUMNS
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="risk",
        regParam=REGULARIZATION_STRENGTH / example_count,
        tol=0.01,
    )
    return Pipeline(stages=[build_feature_hasher(CATEGORICAL_COLUMNS), regression]).fit(
        weighted_df
    )


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``risk`` to orders that have ``channel``, ``segment`` and ``total``."""
    return model.transform(with_features(orders, CATEGORICAL_COLUMNS)).select(
        *orders.columns, "risk"
    )


def _compute_auc(predictions: DataFrame, score_column: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column)
    return evaluator.evaluate(predictions.dropna(subset=score_column))
