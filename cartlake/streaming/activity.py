"""Streaming aggregates of valid clickstream events: hourly counts and customer visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.merge import BatchKeys, merge
from cartlake.storage.lake import GOLD, Lake
from cartlake.storage.layout import PARTITION_DATE_FORMATS, TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table
from cartlake.streaming.clickstream import (
    DEFAULT_DEDUP_CONFIG,
    Memory,
    start_event_stream,
)
from cartlake.streaming.runner import BatchId

HOURLY_TABLE = "clickstream_hourly_activity"
VISITS_TABLE = "clickstream_visits"

HOURLY_GRAIN = ("hour_start", "event_type")

VISIT_GAP = timedelta(minutes=30)


def count_hourly_activity(
    lake: Lake,
    messages: DataFrame,
    interval: str | None = None,
    memory: Memory = DEFAULT_DEDUP_CONFIG,
) -> StreamingQuery:
    """Maintain event counts per hour and event type, including the current hour.

    Each micro-batch adds its counts to the stored totals; no aggregates are kept in the state store.
    """

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("event_count", "anonymous_count")]
        return existing.unionByName(incoming).groupBy(*HOURLY_GRAIN).agg(*sums)

    def process_batch(
        events: DataFrame, _rejected: DataFrame, batch_id: BatchId
    ) -> None:
        table = lake.table(GOLD, HOURLY_TABLE, TimePartitioning("hour_start"))
        if batch_id.is_in(table):
            return
        events_with_hour = events.withColumn(
            "hour_start", F.date_trunc("hour", "event_timestamp")
        )
        counts = events_with_hour.groupBy(*HOURLY_GRAIN).agg(
            F.count("*").alias("event_count"),
            F.count_if(F.isnull("user_id")).alias("anonymous_count"),
        )
        with landed(lake.spark, counts) as staged_df:
            merge(
                table,
                staged_df,
                BatchKeys(staged_df, HOURLY_GRAIN),
                merge_counts,
                batch_id.state,
            )

    return start_event_stream(
        lake, messages, GOLD, f"{HOURLY_TABLE}/events", process_batch, interval, memory
    )


def track_visits(
    lake: Lake,
    messages: DataFrame,
    interval: str | None = None,
    memory: Memory = DEFAULT_DEDUP_CONFIG,
    gap: timedelta = VISIT_GAP,
) -> StreamingQuery:
    """Sessionize each customer's events into visits, split by inactivity longer than ``gap``.

    Open visits have a null ``closed_at`` and their own partition, usually the only one a
    micro-batch reads. A visit closes once the watermark passes its timeout; only events from a
    lagging topic partition can update closed visits. Spark's session windows are not used, because
    they do not emit open visits and send all events for a hot key to one task.
    """

    def process_batch(
        events: DataFrame, _rejected: DataFrame, batch_id: BatchId
    ) -> None:
        table = lake.table(GOLD, VISITS_TABLE, TimePartitioning("closed_at", "day"))
        if not batch_id.is_in(table):
            with landed(
                lake.spark,
                _aggregate_partial_visits(events.dropna(subset="user_id"), gap),
            ) as partial_visits:
                _upsert_visits(table, partial_visits, gap, memory, batch_id)

    return start_event_stream(
        lake, messages, GOLD, f"{VISITS_TABLE}/events", process_batch, interval, memory
    )


def _upsert_visits(
    table: Table,
    partial_visits: DataFrame,
    gap: timedelta,
    memory: Memory,
    batch_id: BatchId,
) -> None:
    """Merge partial visits with stored visits within ``gap``, and close those that timed out."""
    closed_until = F.timestamp_micros(
        F.lit(table.state.get("closed_until")).cast("bigint")
    )
    start = F.min("visit_start")
    end = F.max("visit_end")
    earliest_start, first_reopened_day, watermark = partial_visits.agg(
        F.unix_micros(start),
        F.when(
            start < closed_until,
            F.date_format(start, PARTITION_DATE_FORMATS[table.periods.grain]),
        ),
        F.unix_micros(F.greatest(end - memory.delay, closed_until)),
    ).first()
    if table.exists and earliest_start is None:
        return
    days = {table.periods.of_folder(folder) for folder in table.folders} - {None}
    affected_partitions = [
        None,
        *(day for day in days if first_reopened_day and day >= first_reopened_day),
    ]
    candidates = partial_visits.withColumn("closed_at", F.lit(None).cast("timestamp"))
    if table.exists:
        candidates = candidates.unionByName(table.read(affected_partitions))
    is_mergeable = F.isnull("closed_at") | (
        F.unix_micros("closed_at") >= F.lit(earliest_start)
    )
    timeout = F.col("visit_end") + gap
    closed_at = F.when(F.unix_micros(timeout) < F.lit(watermark), timeout)
    visits = _merge_partial_visits(candidates.filter(is_mergeable), gap).withColumn(
        "closed_at", closed_at
    )
    state = {**batch_id.state, "closed_until": watermark}
    table.replace_periods(
        visits.unionByName(candidates.filter(~is_mergeable)), affected_partitions, state
    )


def _aggregate_partial_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events by customer and time bucket of width ``gap``.

    A customer's events in one bucket always belong to the same visit. Even a hot key yields only
    one row per bucket.
    """
    bucket = F.floor(
        F.unix_seconds("event_timestamp") / int(gap.total_seconds())
    ).alias("slot")
    return (
        events.groupBy("user_id", bucket)
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
        )
        .drop("slot")
    )


def _merge_partial_visits(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's partial visits that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    previous_timeout = (
        F.max("visit_end").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    flagged = partial_visits.withColumn(
        "is_new", F.col("visit_start") > previous_timeout
    )
    return (
        flagged.withColumn("visit_no", F.count_if("is_new").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("visit_no")
    )
