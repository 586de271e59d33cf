"""Tests comparing the models on holdout orders with simple baselines computed outside Spark."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.plans.analytics.sql import CUSTOMER_VALUE_BY_CUSTOMER
from cartlake.plans.gold.sql import seconds_between_sql
from cartlake.plans.history.sql import SCD2_CUSTOMERS_HISTORY
from cartlake.plans.models import cancellation, clusters, cycle_time, queries
from cartlake.plans.models.queries import TRAINING_CUTOFF
from cartlake.plans.models.store import load_model
from cartlake.plans.silver.sql import KEYED_CLEAN_ORDERS
from cartlake.plans.silver.tables import DerivedTables
from tests.support import make_df, discover_queries, rows, run_queries, run_sql, values

EXAMPLES_SQL = f"""
SELECT o.*, coalesce(channel, '?') AS via, coalesce(segment, '?') AS segment,
       coalesce(country, '?') AS country, status = 'cancelled' AS is_cancelled,
       {seconds_between_sql("order_date", "updated_at")} / 3600 AS actual_hours
FROM (FROM ({KEYED_CLEAN_ORDERS}) SEMI JOIN raw_customers USING (user_id)) AS o
ASOF LEFT JOIN ({SCD2_CUSTOMERS_HISTORY}) AS h
    ON o.user_id = h.user_id AND o.order_date >= h.valid_from
ORDER BY source_row_id
"""

EDGE_CASE_ORDERS = [
    (None, None, None, None),
    ("fax", "?", "Mu", "99999999.99"),
    ("", "", "", "-5"),
]
FEATURES_SCHEMA = "channel string, segment string, country string, total decimal(10,2)"


@pytest.fixture
def archive(data_root):
    return f"{data_root}/sf0.01"


def held_out(archive, condition, group_columns, target, statistic):
    """Return the holdout examples with a per-group baseline computed from the training set."""
    examples = run_sql(archive, f"FROM ({EXAMPLES_SQL}) WHERE {condition}").to_pandas()
    train = examples.query("order_date < '2026-01-01' and updated_at < '2026-01-01'")
    baselines = train.groupby(group_columns)[target].agg(statistic).rename("baseline")
    holdout = examples.query("order_date >= '2026-01-01'").join(
        baselines, on=group_columns
    )
    return holdout.fillna({"baseline": train[target].agg(statistic)}).sort_values(
        "source_row_id"
    )


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_cancellation_risk_holdout_auc_meets_baseline(spark, lake, archive):
    tables = DerivedTables.of_archive(spark, archive)
    scored_df = cancellation.train_cancellation_risk(lake, tables, TRAINING_CUTOFF)
    ids, _, labels, risks = map(list, zip(*rows(scored_df), strict=True))
    terminal_filter = "status IN ('delivered', 'cancelled')"
    holdout = held_out(
        archive, terminal_filter, ["via", "segment"], "is_cancelled", "mean"
    )
    assert (ids, labels) == (list(holdout.source_row_id), list(holdout.is_cancelled))
    metrics = {
        "model_auc": auc(risks, labels),
        "baseline_auc": auc(holdout.baseline, labels),
    }
    assert metrics["model_auc"] >= metrics["baseline_auc"] - 0.02
    reported_metrics = dict(
        rows(lake.read("models", cancellation.MODEL_NAME), "metric", "value")
    )
    assert reported_metrics == pytest.approx(metrics, abs=0.002)
    model = load_model(lake, cancellation.MODEL_NAME)
    edge_case_df = cancellation.score(
        model, make_df(spark, FEATURES_SCHEMA, EDGE_CASE_ORDERS)
    )
    assert all(0 <= risk <= 1 for risk in [*risks, *values(edge_case_df, "risk")])


def test_cycle_time_mae_meets_baseline_without_label_leakage(spark, lake, archive):
    tables = DerivedTables.of_archive(spark, archive)
    scored_df = cycle_time.train_cycle_time(lake, tables, TRAINING_CUTOFF)
    ids, _, actual, predicted = map(np.array, zip(*rows(scored_df), strict=True))
    delivered_filter = "status = 'delivered' AND actual_hours NOTNULL"
    holdout = held_out(
        archive, delivered_filter, ["via", "country"], "actual_hours", "median"
    )
    assert list(ids) == list(holdout.source_row_id) and np.allclose(
        actual, holdout.actual_hours
    )
    metrics = {
        "model_mae": abs(predicted - actual).mean(),
        "baseline_mae": abs(holdout.baseline - actual).mean(),
    }
    assert metrics["model_mae"] <= 1.05 * metrics["baseline_mae"]
    reported_metrics = dict(
        rows(lake.read("models", cycle_time.MODEL_NAME), "metric", "value")
    )
    assert reported_metrics == pytest.approx(metrics, rel=0.02)
    model = load_model(lake, cycle_time.MODEL_NAME)
    edge_case_df = cycle_time.score(
        model, make_df(spark, FEATURES_SCHEMA, EDGE_CASE_ORDERS)
    )
    assert np.isfinite(values(edge_case_df, "predicted_hours")).all()

    delayed = F.expr(
        "if(updated_at >= '2026-01-01', updated_at + INTERVAL 90 DAYS, updated_at)"
    )
    tables.use(
        "bronze", "orders", tables.bronze("orders").withColumn("updated_at", delayed)
    )
    rescored_rows = rows(cycle_time.train_cycle_time(lake, tables, TRAINING_CUTOFF))
    assert np.allclose([row[-1] for row in rescored_rows], predicted, rtol=1e-3)


def test_cycle_time_fits_channel_with_mostly_negative_durations(spark, lake, archive):
    tables = DerivedTables.of_archive(spark, archive)
    shifted = F.expr(
        "if(channel ILIKE '%store%', order_date + INTERVAL 20 DAYS, order_date)"
    )
    tables.use(
        "bronze", "orders", tables.bronze("orders").withColumn("order_date", shifted)
    )
    scored_df = cycle_time.train_cycle_time(lake, tables, TRAINING_CUTOFF)
    metrics = dict(rows(lake.read("models", cycle_time.MODEL_NAME), "metric", "value"))
    assert metrics["model_mae"] <= 1.05 * metrics["baseline_mae"]
    assert values(scored_df, "predicted_hours")[0] < -300


def test_clusters_converge_with_lower_inertia_than_revenue_quartiles(
    spark, lake, archive
):
    clustered = clusters.train_customer_clusters(
        lake, DerivedTables.of_archive(spark, archive)
    )
    customers = (
        clustered.toArrow().to_pandas().sort_values(["total_revenue", "user_id"])
    )
    expected_sql = f"""
    SELECT user_id, max(last_order_at::DATE) OVER () - last_order_at::DATE AS idle_days
    FROM ({CUSTOMER_VALUE_BY_CUSTOMER}) WHERE total_revenue > 0 AND last_order_at NOTNULL
    ORDER BY total_revenue, user_id
    """
    recency = customers[["user_id", "idle_days"]].to_dict("list")
    assert recency == run_sql(archive, expected_sql).to_pydict()
    features = np.log1p(customers[list(clusters.FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    row_indices = np.arange(len(features))

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[row_indices, labels].sum()

    cluster_ids = customers.cluster_id.to_numpy()
    quartiles = row_indices * 4 // len(features)
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(cluster_ids).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95
    assert compute_inertia(cluster_ids) <= compute_inertia(quartiles)
    model = load_model(lake, clusters.MODEL_NAME)
    assert rows(clusters.assign_clusters(model, clustered.drop("cluster_id"))) == rows(
        clustered
    )


def test_all_models_return_finite_predictions_for_edge_cases(spark, awkward_archive):
    for future in run_queries(
        spark, discover_queries(queries), awkward_archive
    ).values():
        predictions = future.result().columns[-1].to_numpy()
        assert len(predictions) and np.isfinite(predictions).all()
