"""Regression model that predicts the hours from order placement to delivery.

A few deliveries take very long and some are dated before their order, so the model targets mean
absolute error to be robust to outliers. Examples are aggregated to a median per channel and
country. A ridge regression on those medians then lets rare and unseen pairs fall back on the
separate channel and country effects.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import SECONDS_PER_HOUR, elapsed_seconds
from cartlake.operators.rows import create_literal_df
from cartlake.plans.models.examples import (
    NUM_HASHED_FEATURES,
    split_orders,
    with_baseline,
)
from cartlake.plans.models.store import publish_model
from cartlake.plans.silver.tables import Tables
from cartlake.storage.lake import Lake
from cartlake.storage.scratch import checkpoint_reliably

MODEL_NAME = "cycle_time"

CATEGORICAL_COLUMNS = ("channel", "country")
WEIGHTED_EXAMPLE_SCHEMA = "channel string, country string, label double, weight bigint"

# L2 penalty, divided by the example count so that it weakens as the training set grows.
REGULARIZATION_STRENGTH = 1.0


def train_cycle_time(lake: Lake, tables: Tables, cutoff: datetime) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those placed since.

    The model is published with its mean absolute error (MAE) on the returned orders, along with
    the MAE of a baseline: the training median per channel and country.
    """
    actual_hours = elapsed_seconds("order_date", "updated_at") / SECONDS_PER_HOUR
    splits = split_orders(
        tables, "status = 'delivered' AND updated_at IS NOT NULL", cutoff
    )
    train_df, test_df = (
        orders.withColumn("actual_hours", actual_hours) for orders in splits
    )
    model = fit(train_df)
    predictions = score(model, test_df)
    evaluation_df = with_baseline(
        predictions,
        train_df,
        CATEGORICAL_COLUMNS,
        F.percentile_approx("actual_hours", 0.5),
    )
    metrics_df = evaluation_df.selectExpr(
        "avg(abs(predicted_hours - actual_hours)) AS model_mae",
        "avg(abs(baseline - actual_hours)) AS baseline_mae",
    )
    publish_model(lake, MODEL_NAME, model, metrics_df.first().asDict())
    return predictions.select(
        "source_row_id", "order_id", "actual_hours", "predicted_hours"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``actual_hours`` from orders joined with their customer state.

    If the training set is empty, the model predicts 24 hours.
    """
    median = F.percentile_approx("actual_hours", 0.5).alias("label")
    weighted_df = checkpoint_reliably(
        train_df.groupBy(*CATEGORICAL_COLUMNS).agg(median, F.count("*").alias("weight"))
    )
    example_count = weighted_df.select(F.sum("weight")).first()[0]
    if example_count is None:
        weighted_df = create_literal_df(
            weighted_df.sparkSession, [(None, None, 24.0, 1)], WEIGHTED_EXAMPLE_SCHEMA
        )
        example_count = 1
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_COLUMNS, "combination"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=REGULARIZATION_STRENGTH / example_count,
        standardization=False,
        solver="normal",
    )
    return Pipeline(stages=[hasher, regression]).fit(_with_feature_cross(weighted_df))


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to orders that have ``channel`` and ``country``."""
    predictions = model.transform(_with_feature_cross(orders))
    return predictions.select(
        *orders.columns, F.col("prediction").alias("predicted_hours")
    )


def _with_feature_cross(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "combination", F.array(*CATEGORICAL_COLUMNS).cast("string")
    )
