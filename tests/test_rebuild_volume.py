"""Tests for the scan and shuffle volume of bronze deletes and the subsequent rebuild."""

from cartlake.entities import CUSTOMERS, ORDERS, PAYMENTS
from cartlake.plans.bronze.deletions import apply_source_deletes
from cartlake.plans.bronze.specs import ORDERS_LOAD
from cartlake.plans.silver.job import publish_tables
from cartlake.plans.silver.tables import DerivedTables
from tests.support import (
    DataFrameSource,
    make_df,
    sum_shuffle_writes,
    task_metrics,
    values,
    make_wide_orders,
)


def test_delete_detection_shuffles_only_keys(spark, lake, tmp_path):
    orders = make_wide_orders(spark, 1000)
    lake.table("bronze", "orders", ORDERS_LOAD.periods).replace(orders)
    source = DataFrameSource(orders=orders.filter("source_row_id % 100 != 0"))
    with task_metrics(spark, tmp_path) as tasks:
        assert apply_source_deletes(lake, source, [ORDERS_LOAD]) == {"orders": 10}
    assert sum_shuffle_writes(tasks, "Bytes") < 1000 * 1024 / 4


def test_foreign_key_checks_do_not_shuffle_rows_with_one_parent(spark, lake, tmp_path):
    orphans = [
        {"source_row_id": -1, "order_id": "unknown", "user_id": "ben"},
        {"source_row_id": -2, "order_id": "anonymous"},
    ]
    bronze = {
        "customers": make_df(
            spark, CUSTOMERS.schema, [{"source_row_id": 1, "user_id": "ana"}]
        ),
        "orders": make_wide_orders(spark, 1000).unionByName(
            make_df(spark, ORDERS.schema, orphans)
        ),
    }
    cleaning_stage = [("silver", "customers"), ("silver", "orders_clean")]
    fk_check_stage = [("silver", "orders"), ("quarantine", "orders_invalid_fk")]
    with task_metrics(spark, tmp_path) as tasks:
        publish_tables(lake, DerivedTables(bronze.get), cleaning_stage, fk_check_stage)
    assert lake.read("silver", "orders").count() == 1000
    quarantined_df = lake.read("quarantine", "orders_invalid_fk")
    assert values(quarantined_df, "order_id") == ["anonymous", "unknown"]
    assert sum_shuffle_writes(tasks, "Bytes") < 2 * 1000 * 1024


def test_silver_and_quarantine_share_one_parent_lookup(spark, lake, tmp_path):
    empty_customers = make_df(spark, CUSTOMERS.schema, [])
    customer_keys = spark.range(5000).selectExpr(
        "id AS source_row_id", "string(id) AS user_id"
    )
    orders = [
        {"source_row_id": 1, "order_id": "known", "user_id": "7"},
        {"source_row_id": 2, "order_id": "unknown", "user_id": "ben"},
    ]
    bronze = {
        "customers": empty_customers.unionByName(
            customer_keys, allowMissingColumns=True
        ),
        "orders": make_df(spark, ORDERS.schema, orders),
    }
    cleaning_stage = [("silver", "customers"), ("silver", "orders_clean")]
    fk_check_stage = [("silver", "orders"), ("quarantine", "orders_invalid_fk")]
    with task_metrics(spark, tmp_path) as tasks:
        publish_tables(lake, DerivedTables(bronze.get), cleaning_stage, fk_check_stage)
    assert values(lake.read("silver", "orders"), "order_id") == ["known"]
    assert values(lake.read("quarantine", "orders_invalid_fk"), "order_id") == [
        "unknown"
    ]
    # Allow three customer scans: to clean them, find potentially invalid keys and look those up.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 3 * 5000 + 100


def test_silver_and_quarantine_handle_duplicate_null_and_unknown_parent_ids(
    spark, lake
):
    orders = [
        {"source_row_id": row_id, "order_id": order_id, "user_id": "ana"}
        for row_id, order_id in enumerate(["once", "twice", "twice", None])
    ]
    events = [
        {"event_id": str(fk), "order_id": fk} for fk in ("once", "twice", "never", None)
    ]
    bronze = {
        "customers": make_df(
            spark, CUSTOMERS.schema, [{"source_row_id": 1, "user_id": "ana"}]
        ),
        "orders": make_df(spark, ORDERS.schema, orders),
        "payments": make_df(spark, PAYMENTS.schema, events),
    }
    input_stage = [("silver", "orders"), ("silver", "payments_clean")]
    fk_check_stage = [("silver", "payments"), ("quarantine", "payments_invalid_fk")]
    publish_tables(lake, DerivedTables(bronze.get), input_stage, fk_check_stage)
    assert values(lake.read("silver", "payments"), "order_id") == [
        "once",
        "twice",
        "twice",
    ]
    assert values(lake.read("quarantine", "payments_invalid_fk"), "order_id") == [
        None,
        "never",
    ]
