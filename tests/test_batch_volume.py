"""Tests for the shuffle and write volume of incremental batches and snapshot comparisons."""

from cartlake.entities import CUSTOMERS, ORDERS
from cartlake.functions.times import now
from cartlake.plans.audits.contents import compare_snapshots
from cartlake.plans.silver.incremental import BatchContext, update_silver
from tests.support import (
    make_df,
    rows,
    sum_shuffle_writes,
    task_metrics,
    make_wide_orders,
)


def test_new_rows_are_shuffled_once_by_key_and_once_by_month(spark, lake, tmp_path):
    customers = make_df(
        spark, CUSTOMERS.schema, [{"source_row_id": 1, "user_id": "ana"}]
    )
    with task_metrics(spark, tmp_path) as metrics:
        for batch_no in (1, 2):
            orders = make_wide_orders(spark, 1000).filter(
                f"source_row_id % 2 = {batch_no - 1}"
            )
            batch = {"customers": customers, "orders": orders}
            update_silver(BatchContext(lake, batch_no, now()), batch)
    assert lake.read("silver", "orders").count() == 1000
    assert sum_shuffle_writes(metrics, "Bytes") < 3 * 1000 * 1024


def test_event_log_rows_are_not_shuffled_or_stored_redundantly(spark, lake, tmp_path):
    parent_tables = {
        "customers": make_df(
            spark, CUSTOMERS.schema, [{"source_row_id": 1, "user_id": "ana"}]
        ),
        "orders": make_df(
            spark, ORDERS.schema, [{"order_id": "paid", "user_id": "ana"}]
        ),
    }
    events = make_wide_orders(spark, 2000).selectExpr(
        "order_id AS event_id",
        "order_id AS payment_id",
        "'paid' AS order_id",
        "status AS method",
        "total AS amount",
        "'pending' AS previous_status",
        "'approved' AS new_status",
        "order_date AS event_timestamp",
    )
    events_with_duplicate = events.union(events.filter("event_id = '7'"))
    with task_metrics(spark, tmp_path) as metrics:
        update_silver(
            BatchContext(lake, 1, now()),
            {**parent_tables, "payments": events_with_duplicate},
        )
    assert lake.read("silver", "payments").count() == 2000
    assert sum_shuffle_writes(metrics, "Bytes") < 2000 * 1024 / 4
    assert sum(task["Output Metrics"]["Records Written"] for task in metrics) < 5 * 2000


def test_snapshots_are_compared_row_by_row_only_for_changed_days(spark, tmp_path):
    def make_snapshot(*records):
        unchanged_df = spark.range(5000, numPartitions=2).selectExpr(
            "string(id) AS a", "'x' AS b", "TIMESTAMP '2026-01-01' AS at"
        )
        return {
            "t": unchanged_df.union(
                make_df(spark, "a string, b string, at timestamp", records)
            )
        }

    duplicate_row = ("k", "k", "2026-01-02")
    undated_row = ("u", "u", None)
    snapshots = [
        make_snapshot(
            duplicate_row, duplicate_row, ("v", None, "2026-01-03"), undated_row
        ),
        make_snapshot(
            duplicate_row,
            (None, "v", "2026-01-03"),
            undated_row,
            ("n", "n", "2026-01-04"),
        ),
        make_snapshot(),
    ]
    with task_metrics(spark, tmp_path) as metrics:
        actual = rows(
            compare_snapshots(snapshots),
            "moment",
            "row_count",
            "rows_added",
            "rows_removed",
        )
    assert actual == [(1, 5004, 5004, 0), (2, 5004, 2, 2), (3, 5000, 0, 4)]
    assert sum_shuffle_writes(metrics, "Records") < 500


def test_row_is_shuffled_once_when_compared_with_two_snapshots(spark, tmp_path):
    def make_snapshot(first_id):
        ids = spark.range(first_id, first_id + 5000, numPartitions=2)
        return {"t": ids.selectExpr("id", "TIMESTAMP '2026-01-01' AS at")}

    snapshots = [make_snapshot(0), make_snapshot(1), make_snapshot(3)]
    with task_metrics(spark, tmp_path) as metrics:
        actual = rows(
            compare_snapshots(snapshots), "moment", "rows_added", "rows_removed"
        )
    assert actual == [(1, 5000, 0), (2, 1, 1), (3, 2, 2)]
    assert sum_shuffle_writes(metrics, "Records") < 3 * 5000 + 500


def test_duplicate_and_null_rows_are_counted_per_table(spark, tmp_path):
    def make_null_rows(count):
        return spark.range(count, numPartitions=2).selectExpr("string(NULL) AS note")

    snapshots = [
        {"b": make_null_rows(5000), "a": make_null_rows(0)},
        {"a": make_null_rows(2), "b": make_null_rows(4998)},
        {"b": make_null_rows(5000)},
    ]
    with task_metrics(spark, tmp_path) as metrics:
        actual = rows(compare_snapshots(snapshots).drop("amount"))
    assert actual == [
        (1, "a", 0, 0, 0),
        (1, "b", 5000, 5000, 0),
        (2, "a", 2, 2, 0),
        (2, "b", 4998, 0, 2),
        (3, "a", 0, 0, 2),
        (3, "b", 5000, 2, 0),
    ]
    assert sum_shuffle_writes(metrics, "Records") < 500
