"""Tests for the memory usage of opening a key index."""

from cartlake.storage.key_index import KEYS_PER_FILE, KeyIndex
from tests.support import make_df, task_metrics


def test_open_index_peak_memory_does_not_grow_with_key_count(spark, lake, tmp_path):
    lookup_keys = make_df(spark, "order_id string", [("7",)])

    def read_candidate_keys():
        index = KeyIndex(
            lake, ("silver", "orders"), "order_id", "order_ids", KEYS_PER_FILE
        )
        return index.around(lookup_keys)

    def measure_peak_memory(key_count):
        orders = spark.range(key_count).selectExpr("string(id) AS order_id")
        lake.table("silver", "orders").replace(orders)
        assert read_candidate_keys().count() == key_count
        with task_metrics(spark, tmp_path) as tasks:
            read_candidate_keys()
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(500_000) < 1.5 * measure_peak_memory(100)
