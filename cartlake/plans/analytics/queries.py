"""Run the analytical reports over an archive's raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.analytics import customers, funnel, purchasing, sales
from cartlake.plans.bronze.erp import get_current_purchase_orders, get_current_vendors
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import Archive
from cartlake.streaming.clickstream import parse_messages


def revenue_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units sold and line item revenue per product category."""
    return sales.revenue_by_category(DerivedTables.of_archive(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and channel, with subtotals and a grand total."""
    return sales.distinct_buyers(DerivedTables.of_archive(spark, data_dir))


def approx_cycle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per month and channel."""
    return sales.cycle_time_percentiles(DerivedTables.of_archive(spark, data_dir))


def customer_value_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime order count, revenue and revenue rank."""
    return customers.ranked_lifetime_value(DerivedTables.of_archive(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue per customer cohort (month of first purchase)."""
    return customers.cohort_retention(DerivedTables.of_archive(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected by shared email addresses or phone numbers."""
    return customers.identity_groups(DerivedTables.of_archive(spark, data_dir))


def clickstream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion funnel of app sessions, from product view to purchase."""
    messages = Archive(spark, data_dir).delivery("clickstream_messages")
    return funnel.daily_funnel(parse_messages(messages))


def vendor_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered and outstanding purchase value per vendor."""
    archive = Archive(spark, data_dir)
    return purchasing.purchases_by_vendor(
        get_current_purchase_orders(archive.delivery("erp_purchase_orders")),
        get_current_vendors(archive.delivery("erp_vendor_exports")),
        DerivedTables(archive.read).silver("products"),
    )
