"""Duration and state transition reports that require an entity's SCD2 history."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import SECONDS_PER_HOUR, elapsed_seconds, month_start
from cartlake.operators.sequence import with_preceding_aggregates
from cartlake.plans.silver.tables import Tables

OPEN_TICKET_STATUSES = ("open", "in_progress")
RESOLVED_TICKET_STATUSES = ("resolved", "closed")


def time_in_status(tables: Tables) -> DataFrame:
    """Return the count and duration of order status intervals for each status.

    An interval spans consecutive versions with the same status. An order's last interval is
    open-ended and has a null duration.
    """
    intervals = _get_status_intervals(tables)
    return intervals.groupBy("status").agg(
        F.count("seconds").alias("closed_spells"),
        F.count_if(F.isnull("seconds")).alias("open_spells"),
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
        (F.avg("seconds") / SECONDS_PER_HOUR).alias("avg_hours"),
    )


def status_transitions(tables: Tables) -> DataFrame:
    """Return the count and average elapsed time of each direct order status transition.

    Useful for finding bottlenecks, statuses that ingestion never captures, and backward
    transitions.
    """
    transitions = _get_status_intervals(tables).dropna(subset="seconds")
    return transitions.groupBy(
        F.col("status").alias("from_status"), F.col("next.status").alias("to_status")
    ).agg(
        F.count("*").alias("move_count"),
        (F.avg("seconds") / SECONDS_PER_HOUR).alias("avg_hours"),
    )


def segment_transitions(tables: Tables) -> DataFrame:
    """Count customer segment transitions per month, treating null as its own segment."""
    history, hot_keys = tables.history("customers")
    transitions = _find_transitions(history, "user_id", "segment", hot_keys).dropna(
        subset="previous"
    )
    return transitions.groupBy(
        month_start("valid_from").alias("period_month"),
        F.col("previous.segment").alias("from_segment"),
        F.col("segment").alias("to_segment"),
    ).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("user_id").alias("customer_count"),
    )


def ticket_service_levels(tables: Tables) -> DataFrame:
    """Return open, resolved and 48-hour SLA metrics for published tickets by creation month.

    A ticket counts as resolved from its first resolved or closed version, even if it reopened.
    """
    history, _ = tables.history("support_tickets")
    resolutions = (
        history.filter(F.col("status").isin(*RESOLVED_TICKET_STATUSES))
        .groupBy("ticket_id")
        .agg(F.min("valid_from").alias("resolved_at"))
    )
    tickets = tables.published_once("support_tickets").join(
        resolutions, "ticket_id", "left"
    )
    resolution_seconds = elapsed_seconds("created_at", "resolved_at")
    return tickets.groupBy(month_start("created_at").alias("period_month")).agg(
        F.count("*").alias("ticket_count"),
        F.count_if(F.col("status").isin(*OPEN_TICKET_STATUSES)).alias("open_tickets"),
        F.count("resolved_at").alias("resolved_tickets"),
        F.count_if(resolution_seconds <= 48 * SECONDS_PER_HOUR).alias(
            "resolved_within_48h"
        ),
        (F.avg(resolution_seconds) / SECONDS_PER_HOUR).alias("avg_resolution_hours"),
    )


def _get_status_intervals(tables: Tables) -> DataFrame:
    """Return each order status interval with its duration in ``seconds`` and the ``next`` one."""
    history, hot_keys = tables.history("orders")
    interval_starts = _find_transitions(history, "source_row_id", "status", hot_keys)
    lead_columns = {"next": F.struct("status", "valid_from")}
    intervals = with_preceding_aggregates(
        interval_starts,
        "source_row_id",
        [F.desc("valid_from")],
        last=lead_columns,
        hot=hot_keys,
    )
    return intervals.withColumn(
        "seconds", elapsed_seconds("valid_from", "next.valid_from")
    )


def _find_transitions(
    history: DataFrame, key: str, column: str, hot_keys: Collection[Any]
) -> DataFrame:
    """Return each key's first version and every version in which ``column`` changes.

    The old value is in the struct ``previous``, which is null in a key's first version.
    """
    value = F.struct(column)
    versions = history.select(key, column, "valid_from")
    lagged_df = with_preceding_aggregates(
        versions, key, ["valid_from"], last={"previous": value}, hot=hot_keys
    )
    return lagged_df.filter(~value.eqNullSafe(F.col("previous")))
