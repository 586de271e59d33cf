"""Reconcile order totals against line items and payments.

Child rows are aggregated per order ID before the join, so duplicate IDs cannot inflate the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import line_amount, zero_if_null
from cartlake.operators.joins import skew_safe_join, semi_join_parent
from cartlake.operators.quality import first_matching_reason
from cartlake.plans.gold.kpis import get_latest_payment_events
from cartlake.plans.silver.tables import Tables


def reconcile_lines(tables: Tables) -> DataFrame:
    """Reconcile published order totals with published lines; rejected lines cause a difference."""
    line_items = semi_join_parent(
        tables.silver("order_items_clean"), tables.silver("products"), "sku"
    )
    line_totals = line_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("lines_total")
    )
    difference = F.col("total") - zero_if_null("lines_total")
    outcome_conditions = {
        "no_total": F.isnull("total"),
        "no_lines": F.isnull("line_count"),
        "match": difference == 0,
        "mismatch": difference != 0,
    }
    return skew_safe_join(
        tables.silver("orders"), line_totals, "order_id", "left"
    ).select(
        "order_id",
        "total",
        zero_if_null("line_count").alias("line_count"),
        zero_if_null("lines_total").alias("lines_total"),
        difference.alias("difference"),
        first_matching_reason(outcome_conditions).alias("outcome"),
    )


def reconcile_payments(tables: Tables) -> DataFrame:
    """Reconcile the amount due on each published order with its currently approved payments."""
    approved_payments = get_latest_payment_events(
        tables.published_once("payments")
    ).filter("new_status = 'approved'")
    payment_totals = approved_payments.groupBy("order_id").agg(
        F.count("*").alias("approved_payments"), F.sum("amount").alias("collected")
    )
    amount_due = (
        F.when(F.col("status") == "cancelled", 0)
        .otherwise(F.col("total"))
        .cast("decimal(10,2)")
    )
    balance = zero_if_null("collected") - amount_due
    outcome_conditions = {
        "unknown": balance.isNull(),
        "settled": balance == 0,
        "underpaid": balance < 0,
        "overpaid": balance > 0,
    }
    return skew_safe_join(
        tables.silver("orders"), payment_totals, "order_id", "left"
    ).select(
        "order_id",
        "status",
        zero_if_null("approved_payments").alias("approved_payments"),
        zero_if_null("collected").alias("collected"),
        amount_due.alias("due"),
        balance.alias("balance"),
        first_matching_reason(outcome_conditions).alias("outcome"),
    )
