"""Parse clickstream messages into bronze, and validate and deduplicate them into silver."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.parsing import iso_instant, with_json_fields
from cartlake.functions.times import now
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.merge import BatchKeys
from cartlake.operators.quality import REJECTION_REASON, first_matching_reason
from cartlake.storage.lake import BRONZE, QUARANTINE, SILVER, Lake, add_run_timestamp
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table
from cartlake.streaming.runner import BatchId, append_idempotent, run_stream

EVENTS_TABLE = "clickstream_events"

EVENT_FIELDS = (
    "event_id",
    "event_timestamp",
    "user_id",
    "session_id",
    "event_type",
    "sku",
)
KAFKA_POSITION_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")

# How far event time may be behind or ahead of the broker timestamp.
MAX_LATENESS = timedelta(minutes=60)
MAX_CLOCK_SKEW = timedelta(minutes=5)


@dataclass(frozen=True)
class Memory:
    """Watermark and state store settings for streaming deduplication.

    Attributes:
        drift: expected read lag between topic partitions. A message that lags further triggers
            a lookup against the stored events, but is never lost.
        partitions: number of state store partitions, fixed when the stream first starts.
    """

    drift: timedelta = timedelta(minutes=10)
    partitions: int | None = None

    @property
    def delay(self) -> timedelta:
        """The watermark delay: how far a valid event can trail the latest event time seen."""
        return MAX_CLOCK_SKEW + MAX_LATENESS + self.drift


DEFAULT_DEDUP_CONFIG = Memory()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the event fields of each message, keeping its Kafka position and raw payload.

    If the payload is not a complete JSON object, all event fields are null. An unparseable
    timestamp nulls only that field.
    """
    raw_df = messages.select(*KAFKA_POSITION_COLUMNS, "message_value")
    parsed_df = with_json_fields(raw_df, "message_value", EVENT_FIELDS)
    return parsed_df.withColumn(
        "event_timestamp", iso_instant(F.col("event_timestamp"))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``rejection_reason``, which is null for valid events."""
    event_time = F.col("event_timestamp")
    broker_time = F.col("kafka_timestamp")
    reason = first_matching_reason(
        {
            "event_id nulo": F.isnull("event_id"),
            "event_timestamp nulo o ilegible": event_time.isNull(),
            "evento demasiado antiguo": event_time < broker_time - MAX_LATENESS,
            "evento con fecha futura": event_time > broker_time + MAX_CLOCK_SKEW,
        }
    )
    return parse_messages(messages).withColumn(REJECTION_REASON, reason)


def ingest_clickstream(
    lake: Lake, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append every message to bronze as flat columns, including late and duplicate messages."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_idempotent(lake.table(BRONZE, EVENTS_TABLE), batch_df, batch_id)

    events = parse_messages(messages).drop("message_value")
    return run_stream(
        events, lake.progress_folder(BRONZE, EVENTS_TABLE), process_batch, interval
    )


def dedupe_clickstream(
    lake: Lake,
    messages: DataFrame,
    interval: str | None = None,
    memory: Memory = DEFAULT_DEDUP_CONFIG,
) -> StreamingQuery:
    """Append deduplicated valid events to silver, and rejected messages to quarantine."""

    def quarantine_rejected(
        _events: DataFrame, rejected: DataFrame, batch_id: BatchId
    ) -> None:
        quarantine_df = add_run_timestamp(rejected, QUARANTINE, now())
        append_idempotent(lake.table(QUARANTINE, EVENTS_TABLE), quarantine_df, batch_id)

    return start_event_stream(
        lake, messages, SILVER, EVENTS_TABLE, quarantine_rejected, interval, memory
    )


def start_event_stream(
    lake: Lake,
    messages: DataFrame,
    layer: str,
    table_name: str,
    batch_handler: Callable[[DataFrame, DataFrame, BatchId], None],
    interval: str | None,
    memory: Memory,
) -> StreamingQuery:
    """Pass each batch's new events and rejected messages to ``batch_handler``, then store the events.

    Recent duplicates are removed using state that expires with the watermark. Only valid events
    advance the watermark, so a far-future timestamp cannot evict other events. Spark drops rows
    behind the watermark, so every message also takes a stateless bypass branch, and late events
    are deduplicated against the stored ones.
    """
    event_micros = F.unix_micros("event_timestamp")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with landed(lake.spark, batch_df) as staged_df:
            table = lake.table(
                layer, table_name, TimePartitioning("event_timestamp", "day")
            )
            if batch_id.is_in(table):
                return
            valid_df = staged_df.filter(F.isnull(REJECTION_REASON))
            min_time, max_time = valid_df.agg(
                F.min(event_micros), F.max(event_micros)
            ).first()
            events = valid_df.filter("is_deduplicated").select(*EVENT_FIELDS)
            expiry_cutoff = _get_state_expiry_cutoff(table, batch_id, memory)
            if None not in (min_time, expiry_cutoff) and min_time <= expiry_cutoff:
                late_events = (
                    valid_df.filter(event_micros <= expiry_cutoff)
                    .select(*EVENT_FIELDS)
                    .distinct()
                )
                events = events.filter(event_micros > expiry_cutoff).union(
                    _drop_stored_events(late_events, table)
                )
            batch_handler(
                events,
                staged_df.dropna(subset=REJECTION_REASON).drop("is_deduplicated"),
                batch_id,
            )
            max_times = [
                ts for ts in (max_time, table.state.get("newest")) if ts is not None
            ]
            watermark_state = {
                "newest": max(max_times, default=None),
                "forgotten": expiry_cutoff,
            }
            append_idempotent(
                table,
                add_run_timestamp(events, layer, now()),
                batch_id,
                **watermark_state,
            )

    validated = validate_messages(messages)
    deduplicated = (
        validated.filter(F.isnull(REJECTION_REASON))
        .select(*EVENT_FIELDS)
        .withWatermark("event_timestamp", f"{memory.delay.total_seconds()} seconds")
        .dropDuplicates()
        .withColumn("is_deduplicated", F.lit(True))
    )
    payload = F.when(F.isnotnull(REJECTION_REASON), F.col("message_value"))
    bypass = validated.withColumns(
        {"message_value": payload, "is_deduplicated": F.lit(False)}
    )
    combined = bypass.unionByName(deduplicated, allowMissingColumns=True)
    progress_dir = lake.progress_folder(layer, table_name)
    return run_stream(
        combined, progress_dir, process_batch, interval, memory.partitions
    )


def _get_state_expiry_cutoff(
    table: Table, batch_id: BatchId, memory: Memory
) -> int | None:
    """Return the time, in epoch microseconds, up to which deduplication state may be missing."""
    max_event_time = table.state.get("newest")
    previous_cutoff = table.state.get("forgotten")
    if max_event_time is None or not batch_id.follows_on(table):
        return max_event_time
    watermark = max_event_time - memory.delay // timedelta(microseconds=1)
    return watermark if previous_cutoff is None else max(watermark, previous_cutoff)


def _drop_stored_events(events: DataFrame, table: Table) -> DataFrame:
    """Anti-join ``events`` against the table, scanning only their partitions and time range."""
    join_keys = sorted(EVENT_FIELDS, key=lambda name: name != "event_timestamp")
    stored = BatchKeys(events, join_keys).within(
        table.read(table.periods.found_in(events))
    )
    return skew_safe_join(
        events, stored.select(join_keys), join_keys, "left_anti", null_matches=True
    )
