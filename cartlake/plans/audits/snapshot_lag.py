"""Measure the impact of snapshotting customers daily while orders load throughout the day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import zero_if_null, percentage
from cartlake.functions.times import month_start
from cartlake.operators.joins import skew_safe_join
from cartlake.plans.gold.kpis import filter_sales
from cartlake.plans.silver.tables import Tables


def sales_held_back(
    tables: Tables, snapshot_time: timedelta = timedelta(0)
) -> DataFrame:
    """Aggregate by month the sales placed before their customer first appears in a daily snapshot.

    Snapshots are taken ``snapshot_time`` after midnight UTC. Until its customer is loaded, an
    order is quarantined and excluded from revenue.
    """
    signup_day = F.date_trunc("day", F.col("signup_date") - snapshot_time)
    first_snapshot = (signup_day + (timedelta(days=1) + snapshot_time)).alias(
        "first_snapshot"
    )
    customers = tables.silver("customers").select("user_id", first_snapshot)
    is_delayed = F.col("order_date") < F.col("first_snapshot")
    return (
        skew_safe_join(
            filter_sales(tables.silver("orders_clean")), customers, "user_id"
        )
        .groupBy(month_start("order_date").alias("period_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_delayed).alias("held_orders"),
            percentage(F.count_if(is_delayed), F.count("*")).alias("held_pct"),
            zero_if_null(F.sum(F.when(is_delayed, F.col("total")))).alias(
                "held_revenue"
            ),
        )
    )
