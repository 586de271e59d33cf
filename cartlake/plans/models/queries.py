"""Train each model using an archive's raw inputs as bronze, save it and return its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import utc
from cartlake.plans.models.cancellation import train_cancellation_risk
from cartlake.plans.models.clusters import train_customer_clusters
from cartlake.plans.models.cycle_time import train_cycle_time
from cartlake.plans.silver.tables import DerivedTables
from cartlake.storage.lake import Lake

TRAINING_CUTOFF = utc("2026-01-01")


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the cancellation risk and actual outcome of orders placed since the cutoff."""
    tables = DerivedTables.of_archive(spark, data_dir)
    return train_cancellation_risk(Lake.scratch(spark), tables, cutoff)


def order_cycle_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual hours to delivery of orders placed since the cutoff."""
    return train_cycle_time(
        Lake.scratch(spark), DerivedTables.of_archive(spark, data_dir), cutoff
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cluster alongside the segment assigned by the source system."""
    return train_customer_clusters(
        Lake.scratch(spark), DerivedTables.of_archive(spark, data_dir)
    )
