"""Run all or part of the gold job, using an archive's raw inputs as the bronze layer.

Queries that publish tables write to a new lake in the shared directory and return the stored
rows without the run timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.functions.money import zero_if_null
from cartlake.functions.times import now
from cartlake.operators.rows import union_with_labels
from cartlake.plans.audits.contents import compare_snapshots, read_derived_tables
from cartlake.plans.bronze.ingest import load_tables
from cartlake.plans.bronze.specs import ALL_LOADS
from cartlake.plans.gold import dashboard, incremental, job, kpis
from cartlake.plans.refresh import apply_bronze_batch, refresh_all
from cartlake.plans.silver.job import publish_tables
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import (
    CHANGE_TIME_COLUMNS,
    HALF_YEARLY_RUNS,
    LAST_QUARTER_AND_DAY,
    Archive,
)
from cartlake.storage.lake import GOLD, SILVER, Lake, drop_run_timestamps


def gold_revenue_by_period_channel_country(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return weekly sales, revenue and average order value by channel and customer country."""
    return _publish_and_read(
        job.REVENUE_TABLE, _compute_weekly_revenue(spark, data_dir)
    )


def gold_order_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order volume, cancellation rate and average order-to-delivery hours."""
    return _publish_and_read(
        job.ORDER_HEALTH_TABLE, _compute_order_health(spark, data_dir)
    )


def gold_customer_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, purchase frequency, revenue and average order value by segment."""
    segments = kpis.customer_value_by_segment(
        *_get_orders_and_customers(spark, data_dir)
    )
    return _publish_and_read(job.SEGMENT_TABLE, segments)


def gold_payment_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval rate and cash collected by payment method for published orders."""
    payments = DerivedTables.of_archive(spark, data_dir).published_once("payments")
    return _publish_and_read(
        job.PAYMENT_APPROVAL_TABLE, kpis.payment_approval(payments)
    )


def gold_aggregate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from stored silver and return each table's row count, order count and revenue."""
    lake = Lake.scratch(spark)
    tables = DerivedTables.of_archive(spark, data_dir)
    publish_tables(lake, tables, [(SILVER, "customers")], [(SILVER, "orders")])
    job.refresh_gold(lake, job.ORDER_KPIS)

    def summarize_table(name: str) -> DataFrame:
        df = lake.read(GOLD, name).withColumnRenamed("total_orders", "order_count")
        revenue = (
            F.sum("total_revenue") if "total_revenue" in df.columns else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            zero_if_null(F.sum("order_count")).alias("order_count"),
            revenue.cast("decimal(31,2)").alias("total_revenue"),
        )

    return union_with_labels(
        "table_name", {name: summarize_table(name) for name in job.ORDER_KPIS}
    )


def gold_revenue_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = HALF_YEARLY_RUNS
) -> DataFrame:
    """Apply orders in batches and return a snapshot of weekly revenue after each batch."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    customers = DerivedTables(archive.read).silver("customers")
    snapshots = {}
    for batch_no, batch in enumerate(archive.batches(cutoffs), start=1):
        incremental.apply_order_batch(lake, batch.read("orders"), customers)
        snapshots[batch_no] = drop_run_timestamps(
            incremental.read_incremental_revenue(lake)
        )
    return union_with_labels("batch_no", snapshots)


def refresh_all_layers(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = HALF_YEARLY_RUNS
) -> DataFrame:
    """Replay the earlier bronze loads, refresh every layer and return the weekly revenue."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    for run_time in run_times:
        load_tables(lake, archive.as_of(run_time), ALL_LOADS)
    refresh_all(lake, archive)
    return drop_run_timestamps(lake.read(GOLD, job.REVENUE_TABLE))


def refresh_from_changes(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = LAST_QUARTER_AND_DAY,
) -> DataFrame:
    """Refresh the layers incrementally and return a summary of changes per batch and table."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir, visible_from=CHANGE_TIME_COLUMNS)
    snapshots = []
    for batch_no, batch in enumerate(archive.batches(cutoffs), start=1):
        apply_bronze_batch(
            lake, {entity: batch.read(entity) for entity in ENTITIES}, batch_no
        )
        snapshots.append(read_derived_tables(lake))
    return compare_snapshots(snapshots).withColumnRenamed("moment", "batch_no")


def dash_monthly_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by channel, rolled up from weekly revenue."""
    return dashboard.monthly_revenue_by_channel(
        _compute_weekly_revenue(spark, data_dir)
    )


def dash_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer country, rolled up from weekly revenue."""
    return dashboard.revenue_by_country(_compute_weekly_revenue(spark, data_dir))


def dash_cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cancellation rate."""
    return dashboard.cancellation_trend(_compute_order_health(spark, data_dir))


def dash_cycle_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average order-to-delivery time in hours."""
    return dashboard.cycle_time_trend(_compute_order_health(spark, data_dir))


def _get_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return clean orders and customers. Orphan orders are left for the KPI's join to drop."""
    tables = DerivedTables.of_archive(spark, data_dir)
    return tables.silver("orders_clean"), tables.silver("customers")


def _compute_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_by_period_channel_country(
        *_get_orders_and_customers(spark, data_dir)
    )


def _compute_order_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.order_health(DerivedTables.of_archive(spark, data_dir).silver("orders"))


def _publish_and_read(name: str, df: DataFrame) -> DataFrame:
    return drop_run_timestamps(
        Lake.scratch(df.sparkSession).publish(GOLD, name, df, now())
    )
