"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.plans.analytics.customers import lifetime_value
from cartlake.plans.models.store import publish_model
from cartlake.plans.silver.tables import Tables
from cartlake.storage.lake import Lake
from cartlake.storage.scratch import checkpoint_reliably

MODEL_NAME = "customer_clusters"

FEATURE_COLUMNS = ("order_count", "total_revenue", "idle_days")


def train_customer_clusters(
    lake: Lake, tables: Tables, num_clusters: int = 4
) -> DataFrame:
    """Cluster customers with positive revenue and publish the fitted scaler and centroids.

    ``idle_days`` is the number of days between a customer's last order and the most recent order
    across all of these customers.
    """
    buyers = lifetime_value(tables).filter(
        "total_revenue > 0 AND last_order_at IS NOT NULL"
    )
    buyers = checkpoint_reliably(buyers)
    max_order_date = buyers.select(F.to_date(F.max("last_order_at"))).first()[0]
    idle_days = F.datediff(F.lit(max_order_date), "last_order_at").alias("idle_days")
    customers = buyers.select(
        "user_id", "segment", "order_count", "total_revenue", idle_days
    )
    if max_order_date is None:
        return customers.withColumn("cluster_id", F.lit(None).cast("int"))
    model = fit(customers, num_clusters)
    publish_model(
        lake, MODEL_NAME, model, {"inertia": model.stages[-1].summary.trainingCost}
    )
    return assign_clusters(model, customers)


def fit(customers: DataFrame, num_clusters: int) -> PipelineModel:
    """Fit k-means on the log-transformed, standardized RFM features."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=100, tol=0.01, seed=0
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(customers))


def assign_clusters(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid to customers that have the RFM features."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "cluster_id"
    )


def _with_log_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )
