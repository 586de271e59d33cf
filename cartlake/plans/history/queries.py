"""Build SCD Type 2 histories from an archive's raw inputs and run the reports that use them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.history import activity, feed, point_in_time, reports
from cartlake.plans.history.versions import HISTORY_SPECS
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import HALF_YEARLY_RUNS, Archive
from cartlake.storage.lake import Lake, drop_run_timestamps


def scd2_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all customer versions with their validity intervals."""
    return _build_history(spark, data_dir, "customers")


def scd2_support_tickets_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all ticket versions with their validity intervals."""
    return _build_history(spark, data_dir, "support_tickets")


def scd2_orders_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = HALF_YEARLY_RUNS
) -> DataFrame:
    """Merge order versions into the history table in batches and return the result."""
    return _build_history(spark, data_dir, "orders", cutoffs)


def change_feed_orders(
    spark: SparkSession, data_dir: str, since: datetime = HALF_YEARLY_RUNS[-1]
) -> DataFrame:
    """Publish and return the inserts, updates and deletes of clean orders since a given time."""
    archive = Archive(spark, data_dir)
    old_bronze = archive.as_of(since).read("orders")
    new_bronze = archive.read("orders")
    return drop_run_timestamps(
        feed.publish_order_changes(Lake.scratch(spark), old_bronze, new_bronze)
    )


def point_in_time_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published order with the customer's segment and country at order time."""
    return point_in_time.orders_with_customer_state(
        DerivedTables.of_archive(spark, data_dir)
    )


def point_in_time_payment_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean payment event with the order's status and total at event time."""
    return point_in_time.payments_with_order_state(
        DerivedTables.of_archive(spark, data_dir)
    )


def point_in_time_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published order with the customer's prior orders and then-open tickets."""
    return activity.orders_with_customer_activity(
        DerivedTables.of_archive(spark, data_dir)
    )


def order_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often orders enter each status and how long they remain in it."""
    return reports.time_in_status(DerivedTables.of_archive(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and elapsed time of direct transitions between order statuses."""
    return reports.status_transitions(DerivedTables.of_archive(spark, data_dir))


def customer_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer transitions between segments."""
    return reports.segment_transitions(DerivedTables.of_archive(spark, data_dir))


def support_ticket_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly SLA metrics for support tickets."""
    return reports.ticket_service_levels(DerivedTables.of_archive(spark, data_dir))


def _build_history(
    spark: SparkSession, data_dir: str, entity: str, cutoffs: Sequence[datetime] = ()
) -> DataFrame:
    lake = Lake.scratch(spark)
    spec = HISTORY_SPECS[entity]
    for batch in Archive(spark, data_dir).batches(cutoffs):
        spec.merge(lake, batch.read(entity))
    return spec.read(lake)
