"""Tests that results survive the loss of executors' shuffle output and cached blocks."""

import pytest
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.sequence import with_preceding_aggregates
from tests.support import sort_records


def simulate_executor_loss(spark):
    """Unregister all shuffle output and drop cached blocks, as Spark does for a lost executor."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


def numbered_in_slices(spark):
    hot_key_df = spark.range(5000).selectExpr("id DIV 5000 AS key", "id")
    numbered_df = with_preceding_aggregates(
        hot_key_df, "key", ["id"], totals={"before": F.lit(1)}, hot=[0]
    )
    return numbered_df, [(0, n, n) for n in range(5000)]


def contracted_chain(spark):
    edges = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    return connected_components(edges), [(node, 0, 21) for node in range(21)]


@pytest.mark.parametrize("build", [numbered_in_slices, contracted_chain])
def test_result_with_truncated_lineage_survives_executor_loss(spark, build):
    result_df, expected = build(spark)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert sort_records(map(tuple, result_df.collect())) == expected
