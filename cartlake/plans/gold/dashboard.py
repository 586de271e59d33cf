"""Datasets for the revenue and order health dashboard, derived from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import month_start


def monthly_revenue_by_channel(weekly_revenue: DataFrame) -> DataFrame:
    """Sum revenue by month and channel. Each week is assigned to the month of its Monday."""
    grouped = weekly_revenue.groupBy(
        month_start("period_week").alias("period_month"), "channel"
    )
    return grouped.agg(F.sum("total_revenue").alias("total_revenue"))


def revenue_by_country(weekly_revenue: DataFrame) -> DataFrame:
    """Sum revenue by country across all weeks and channels."""
    return weekly_revenue.groupBy("country").agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def cancellation_trend(order_health: DataFrame) -> DataFrame:
    """Return the monthly cancellation rate."""
    return order_health.select("period_month", "cancellation_rate_pct")


def cycle_time_trend(order_health: DataFrame) -> DataFrame:
    """Return the monthly average order-to-delivery time in hours."""
    return order_health.select("period_month", "avg_cycle_time_hours")
