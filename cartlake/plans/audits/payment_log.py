"""Detect suspicious sequences in the payment event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join
from cartlake.operators.sequence import (
    find_hot_keys,
    with_preceding_aggregates,
    with_trailing_count,
)
from cartlake.plans.silver.tables import Tables
from cartlake.storage.scratch import checkpoint_reliably


def broken_transitions(tables: Tables) -> DataFrame:
    """Find events whose ``previous_status`` differs from the payment's preceding ``new_status``."""
    events = tables.silver("payments_clean").dropna(subset="payment_id")
    sequenced_events = with_preceding_aggregates(
        events,
        "payment_id",
        ["event_timestamp", "event_id"],
        last={"previous": F.struct("new_status")},
        totals={"events_before": F.lit(1)},
        hot=find_hot_keys(
            tables.bronze("payments").dropna(subset="payment_id"), "payment_id"
        ),
    )
    return sequenced_events.selectExpr(
        "payment_id",
        "int(events_before + 1) AS event_no",
        "event_id",
        "event_timestamp",
        "previous_status",
        "previous.new_status AS expected_status",
        "new_status",
    ).filter("previous_status IS DISTINCT FROM expected_status")


def rejection_bursts(tables: Tables, min_rejections: int = 5) -> DataFrame:
    """Find rejections where the customer has at least ``min_rejections`` in the trailing hour.

    These may indicate fraud. A rejection counts once for each customer linked to its order ID.
    """
    rejections = tables.silver("payments_clean").filter(
        "new_status = 'rejected' AND event_timestamp IS NOT NULL"
    )
    order_customers = tables.silver("orders").select("order_id", "user_id").distinct()
    customer_rejections = skew_safe_join(
        rejections, order_customers, "order_id"
    ).select("user_id", "event_id", "order_id", "event_timestamp")
    # Hot customer keys are only known after the join, so checkpoint it for a second pass.
    rolling_counts = with_trailing_count(
        checkpoint_reliably(customer_rejections),
        "user_id",
        "event_timestamp",
        F.lit(timedelta(hours=1)),
        "rejections_last_hour",
    )
    return rolling_counts.filter(F.col("rejections_last_hour") >= min_rejections)
