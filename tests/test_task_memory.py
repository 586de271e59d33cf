"""Tests for task memory usage when writing a batch to month partitions."""

from pyspark.sql import functions as F

from cartlake.operators.merge import BatchKeys, replace_rows
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.table import Table
from tests.support import (
    at,
    make_df,
    sort_records,
    rows,
    task_metrics,
    make_wide_orders,
)

TIMESTAMPED_SCHEMA = "id int, at timestamp"


def test_rows_clustered_by_month_are_written_without_buffering(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, str(tmp_path / "orders"), TimePartitioning("order_date"))
    orders_df = make_wide_orders(session, 2000).withColumn(
        "order_date", F.timestamp_seconds("source_row_id")
    )
    with task_metrics(session, tmp_path) as tasks:
        replace_rows(
            table, BatchKeys(orders_df.limit(0), ["source_row_id"]), orders_df, {}
        )
    assert table.read().count() == 2000
    assert max(task["Peak Execution Memory"] for task in tasks) < 1000 * 1024 / 4
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_null_date_duplicate_and_unsorted_rows_are_partitioned_by_month(spark, lake):
    months = [
        None,
        *(f"{year}-{month:02d}" for year in range(2021, 2026) for month in range(1, 7)),
    ]
    records = [(key, month) for key in (1, None, 2, 2) for month in months]
    batch_df = make_df(
        spark,
        TIMESTAMPED_SCHEMA,
        [(key, month and f"{month}-01") for key, month in records],
    )
    table = lake.table("silver", "t", TimePartitioning("at"))
    empty_df = batch_df.limit(0)
    replace_rows(table, BatchKeys(empty_df, ["id"]), batch_df.coalesce(1), {})
    replace_rows(table, BatchKeys(empty_df, ["id"]), empty_df, {})
    replace_rows(table, BatchKeys(batch_df.filter("id = 1"), ["id"]), empty_df, {})
    assert rows(table.read_with_period()) == sort_records(
        (key, month and at(f"{month}-01"), month) for key, month in records if key != 1
    )
