"""Tests for exact row counts and distinct ID counts of stored tables."""

from cartlake.plans.silver.sizes import publish_sizes
from tests.support import make_df, rows, task_metrics


def test_distinct_count_parallelism_scales_with_id_count(spark, lake, tmp_path):
    duplicates_df = make_df(spark, "id string", zip(["a", "a", None, "b"]))
    large_df = spark.range(40_000, numPartitions=2).selectExpr("string(id) AS id")
    ids_by_table = {
        "empty": duplicates_df.limit(0),
        "many": large_df,
        "repeats": duplicates_df,
    }
    with task_metrics(spark, tmp_path) as tasks:
        sizes = rows(publish_sizes(lake, ids_by_table, ids_per_task=1000))
    assert sizes == [("empty", 0, 0), ("many", 40_000, 40_000), ("repeats", 4, 2)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2000
    )
