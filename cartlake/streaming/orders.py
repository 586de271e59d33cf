"""Streaming jobs that maintain the current state of each order and track unpaid orders."""

from __future__ import annotations

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.entities import ORDERS
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.merge import BatchKeys, upsert
from cartlake.plans.bronze.specs import ORDERS_LOAD
from cartlake.storage.lake import BRONZE, GOLD, Lake
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.streaming.runner import BatchId, append_idempotent, run_stream

UNPAID_TABLE = "unpaid_orders"
APPROVALS_TABLE = f"{UNPAID_TABLE}/approvals"

PAYMENT_TERM = timedelta(hours=24)


def upsert_orders(
    lake: Lake, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of order versions into bronze, as an alternative to a cursor-based load.

    There is no lateness limit, and an out-of-order version never overwrites a newer one.
    """
    spec = ORDERS_LOAD

    def process_batch(batch_df: DataFrame, _batch_id: BatchId) -> None:
        table = lake.table(BRONZE, spec.destination, spec.periods)
        upsert(table, batch_df, spec.keys, [spec.cursor], batch_wins_ties=False)

    progress_dir = lake.progress_folder(BRONZE, spec.destination)
    return run_stream(
        versions.select(ORDERS.columns), progress_dir, process_batch, interval
    )


def track_unpaid_orders(
    lake: Lake,
    versions: DataFrame,
    payments: DataFrame,
    interval: str | None = None,
    term: timedelta = PAYMENT_TERM,
    grain: Literal["month", "day"] = "day",
) -> StreamingQuery:
    """Maintain a table of orders with no payment approval within ``term`` of being placed.

    Either input may arrive arbitrarily late, which would require unbounded state in a
    stream-stream join. Instead, approvals are also stored, and both tables are partitioned by
    ``grain``. A new order reads only the approvals in its payment term, and a new approval only the
    unpaid orders it could clear, so a late row scans its own partitions rather than all later ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        approvals_table = lake.table(
            GOLD, APPROVALS_TABLE, TimePartitioning("approved_at", grain)
        )
        unpaid_table = lake.table(
            GOLD, UNPAID_TABLE, TimePartitioning("order_date", grain)
        )
        with landed(lake.spark, batch_df) as staged_df:
            new_approvals = staged_df.select("order_id", "approved_at").dropna()
            append_idempotent(approvals_table, new_approvals, batch_id)
            deadline = (F.col("order_date") + term).alias("deadline")
            new_orders = staged_df.select("order_id", "order_date", deadline).dropna()
            approval_partitions = approvals_table.periods.spanned_by(
                new_orders, F.col("order_date"), F.col("deadline")
            )
            stored_approvals = BatchKeys(new_orders, ["order_id"]).within(
                approvals_table.read(approval_partitions)
            )
            unpaid_df = without_approval(new_orders, stored_approvals, term)

            earliest = F.coalesce("order_date", F.col("approved_at") - term)
            latest = F.coalesce("order_date", "approved_at")
            affected_partitions = unpaid_table.periods.spanned_by(
                staged_df, earliest, latest
            )
            if unpaid_table.exists:
                unpaid_df = unpaid_df.unionByName(
                    without_approval(
                        unpaid_table.read(affected_partitions), new_approvals, term
                    )
                )
            unpaid_table.replace_periods(unpaid_df.distinct(), affected_partitions)

    approved = payments.filter("new_status = 'approved'")
    combined = versions.select("order_id", "order_date").unionByName(
        approved.selectExpr("order_id", "event_timestamp AS approved_at"),
        allowMissingColumns=True,
    )
    progress_dir = lake.progress_folder(GOLD, UNPAID_TABLE)
    return run_stream(
        combined.dropna(subset="order_id"), progress_dir, process_batch, interval
    )


def without_approval(
    placements: DataFrame, approvals: DataFrame, term: timedelta
) -> DataFrame:
    """Return the order placements with no approval between ``order_date`` and ``deadline``.

    Timestamps are bucketed by ``term``, so a payment term spans the end of the placement's bucket
    and the start of the next. Only the last approval in the former and the first in the latter
    are needed, which avoids a many-to-many join on a hot order ID.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / int(term.total_seconds()))

    approval_bucket = time_bucket("approved_at")
    approved_at = F.col("approved_at")
    approval_bounds = (
        approvals.withColumn(
            "slot", F.explode(F.array(approval_bucket, approval_bucket - 1))
        )
        .groupBy("order_id", "slot")
        .agg(
            F.max(F.when(F.col("slot") == approval_bucket, approved_at)).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("slot") != approval_bucket, approved_at)).alias(
                "first_in_next"
            ),
        )
    )
    bucketed_orders = placements.withColumn("slot", time_bucket("order_date"))
    joined = skew_safe_join(
        bucketed_orders, approval_bounds, ["order_id", "slot"], "left"
    )
    unpaid_df = joined.filter(
        "(last_in_slot >= order_date OR first_in_next <= deadline) IS NOT TRUE"
    )
    return unpaid_df.select(placements.columns)
