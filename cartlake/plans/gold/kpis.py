"""Aggregations for the gold KPI tables.

Revenue is the sum of all non-cancelled order totals, regardless of payment status. Cash collected
is a separate KPI, derived from payment events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import mean_amount, zero_if_null, percentage, ratio
from cartlake.functions.times import elapsed_hours, month_start, week_of
from cartlake.operators.dedupe import first_per_key
from cartlake.operators.joins import skew_safe_join

REVENUE_GRAIN = ("period_week", "channel", "country")


def filter_sales(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue, excluding those with a null or cancelled status."""
    return orders.filter(F.col("status") != "cancelled")


def get_latest_payment_events(payments: DataFrame) -> DataFrame:
    """Return the latest event for each payment, which determines its current status."""
    newest_first = [F.desc("event_timestamp"), F.desc("event_id")]
    return first_per_key(
        payments.dropna(subset="payment_id"), ["payment_id"], newest_first
    )


def revenue_by_period_channel_country(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute sales, revenue and average order value by week, channel and customer country."""
    sales = skew_safe_join(
        filter_sales(orders), customers.select("user_id", "country"), "user_id"
    )
    sales_with_week = sales.withColumn("period_week", week_of("order_date"))
    totals = sales_with_week.groupBy(*REVENUE_GRAIN).agg(*_order_agg_exprs())
    return with_average_order_value(totals).drop("priced_orders")


def order_health(orders: DataFrame) -> DataFrame:
    """Compute order, cancellation and delivery metrics by order month.

    Cycle time runs from the order date to the last update and only applies to delivered orders.
    """
    status = F.col("status")
    cycle_hours = F.when(
        status == "delivered", elapsed_hours("order_date", "updated_at")
    )
    monthly = orders.groupBy(month_start("order_date").alias("period_month")).agg(
        F.count("*").alias("total_orders"),
        *(
            F.count_if(status == final_status).alias(f"{final_status}_orders")
            for final_status in ("cancelled", "delivered")
        ),
        F.avg(cycle_hours).alias("mean_cycle"),
    )
    return monthly.select(
        "period_month",
        "total_orders",
        "cancelled_orders",
        percentage(monthly.cancelled_orders, monthly.total_orders).alias(
            "cancellation_rate_pct"
        ),
        "delivered_orders",
        F.round("mean_cycle", 2).alias("avg_cycle_time_hours"),
    )


def customer_value_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, purchase frequency and revenue by segment, including non-buyers.

    Sales are pre-aggregated by customer, so the join is one-to-one.
    """
    customer_totals = filter_sales(orders).groupBy("user_id").agg(*_order_agg_exprs())
    segments = (
        customers.join(customer_totals, "user_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            zero_if_null(F.sum("order_count")).alias("order_count"),
            ratio(zero_if_null(F.sum("order_count")), F.count("*")).alias(
                "avg_orders_per_customer"
            ),
            F.sum("total_revenue").cast("decimal(21,2)").alias("total_revenue"),
            F.sum("priced_orders").alias("priced_orders"),
        )
    )
    return with_average_order_value(segments).drop("priced_orders")


def payment_approval(payments: DataFrame) -> DataFrame:
    """Compute approval rate and cash collected by method. Refunded payments count as unapproved."""
    is_approved = F.col("new_status") == "approved"
    return (
        get_latest_payment_events(payments)
        .groupBy("method")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_approved).alias("approved_payments"),
            percentage(F.count_if(is_approved), F.count("*")).alias(
                "approval_rate_pct"
            ),
            F.sum(F.when(is_approved, F.col("amount"))).alias("collected_amount"),
        )
    )


def with_average_order_value(totals: DataFrame) -> DataFrame:
    """Add ``avg_order_value``, averaged over ``priced_orders`` (orders with a non-null total)."""
    avg_order_value = mean_amount(F.col("total_revenue"), F.col("priced_orders"))
    return totals.withColumn("avg_order_value", avg_order_value)


def _order_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("order_count"),
        F.sum("total").alias("total_revenue"),
        F.count("total").alias("priced_orders"),
    ]
