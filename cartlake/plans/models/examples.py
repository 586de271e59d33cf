"""Train/test split, feature engineering and baseline shared by the order models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join, semi_join_parent
from cartlake.plans.history.point_in_time import with_customer_state
from cartlake.plans.silver.cleaning import ORDERS
from cartlake.plans.silver.tables import Tables
from cartlake.storage.scratch import checkpoint_reliably

# Feature hashing bounds model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 512


def split_orders(
    tables: Tables, condition: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the published orders matching ``condition`` into training and test sets by time.

    The training set holds orders whose outcome was known before ``cutoff``, and the test set
    those placed at or after it. Both include the customer's state as of the order date.
    """
    clean_orders = ORDERS.clean(tables.bronze("orders")).filter(condition)
    orders = semi_join_parent(clean_orders, tables.silver("customers"), "user_id")
    examples = checkpoint_reliably(with_customer_state(orders, tables))
    placed_before_cutoff = F.col("order_date") < cutoff
    train_df = examples.filter(placed_before_cutoff & (F.col("updated_at") < cutoff))
    return train_df, examples.filter(~placed_before_cutoff)


def with_features(orders: DataFrame, categorical_columns: Sequence[str]) -> DataFrame:
    """Add the order total features and feature cross that :func:`build_feature_hasher` expects."""
    return orders.withColumns(
        {
            "log_total": F.expr("rint(10 * log1p(greatest(double(total), 0))) / 10"),
            "lacks_total": F.expr("double((total > 0) IS NOT TRUE)"),
            "combination": F.array(*categorical_columns).cast("string"),
        }
    )


def aggregate_training_examples(
    examples: DataFrame, categorical_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the mean ``label`` per distinct feature combination, and the total example count.

    Weighted by ``weight``, the aggregated rows give the same fit as the original examples.
    ``log_total`` is rounded to the nearest 0.1, so the result is small and this aggregation is
    the only full scan of the orders.
    """
    feature_columns = build_feature_hasher(categorical_columns).getInputCols()
    weighted_df = checkpoint_reliably(
        with_features(examples, categorical_columns)
        .groupBy(feature_columns)
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    return weighted_df, weighted_df.select(F.sum("weight")).first()[0]


def build_feature_hasher(categorical_columns: Sequence[str]) -> FeatureHasher:
    """Build the feature hasher used as the first stage of an order model's pipeline."""
    input_columns = [*categorical_columns, "combination", "log_total", "lacks_total"]
    return FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def with_baseline(
    df: DataFrame,
    train_df: DataFrame,
    categorical_columns: Sequence[str],
    statistic: Column,
) -> DataFrame:
    """Add ``baseline``: the training statistic per group, falling back to the global value."""
    group_baselines = train_df.groupBy(*categorical_columns).agg(
        statistic.alias("baseline")
    )
    global_baseline = train_df.agg(statistic).scalar()
    joined_df = skew_safe_join(
        df, group_baselines, categorical_columns, "left", null_matches=True
    )
    return joined_df.withColumn("baseline", F.coalesce("baseline", global_baseline))
