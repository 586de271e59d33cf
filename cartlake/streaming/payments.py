"""Streaming jobs that route payment events to silver or quarantine and track payment status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.entities import PAYMENTS
from cartlake.functions.times import now
from cartlake.operators.dedupe import first_per_key, tiebreak_order
from cartlake.operators.joins import with_parent_count
from cartlake.operators.merge import BatchKeys, merge
from cartlake.operators.quality import rejected
from cartlake.plans.silver.checks import UNKNOWN_ORDER
from cartlake.sources.archive import ARRIVED_AT
from cartlake.storage.key_index import KEYS_PER_FILE, KeyIndex
from cartlake.storage.lake import QUARANTINE, SILVER, Lake, add_run_timestamp
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.streaming.runner import BatchId, run_stream

ROUTED_TABLE = "payments_streamed"
HELD_TABLE = f"{ROUTED_TABLE}/held"
ORDER_IDS_TABLE = f"{ROUTED_TABLE}/order_ids"
STATUS_TABLE = "payment_status"

# Columns of a payment's latest event, listed in the sort precedence used to select that event.
LATEST_EVENT_COLUMNS = (
    "last_event_at",
    "event_id",
    "order_id",
    "method",
    "amount",
    "previous_status",
    "current_status",
)


def route_payments(
    lake: Lake,
    events: DataFrame,
    interval: str | None = None,
    ids_per_file: int = KEYS_PER_FILE,
) -> StreamingQuery:
    """Route each event's first occurrence to silver if its order exists, otherwise to quarantine.

    ``events`` must be ordered by ``arrived_at``. The next micro-batch may contain more rows with
    the latest timestamp, so those rows are buffered until a later one arrives or the run ends.
    """
    order_index = KeyIndex(
        lake, (SILVER, "orders"), "order_id", ORDER_IDS_TABLE, ids_per_file
    )

    def route_or_buffer(pending_df: DataFrame, is_ready: Column) -> None:
        _route_payments(lake, pending_df.filter(is_ready), order_index)
        lake.table(SILVER, HELD_TABLE).replace(pending_df.filter(~is_ready))

    def process_batch(batch: DataFrame, _batch_id: BatchId) -> None:
        buffer_table = lake.table(SILVER, HELD_TABLE)
        with landed(lake.spark, batch) as staged_df:
            pending_df = (
                staged_df.unionByName(buffer_table.read())
                if buffer_table.exists
                else staged_df
            )
            arrival_micros = F.unix_micros(ARRIVED_AT)
            route_or_buffer(
                pending_df,
                ~arrival_micros.eqNullSafe(
                    pending_df.agg(F.max(arrival_micros)).first()[0]
                ),
            )

    stream_df = events.select(*PAYMENTS.columns, ARRIVED_AT)
    query = run_stream(
        stream_df, lake.progress_folder(SILVER, ROUTED_TABLE), process_batch, interval
    )
    if not interval and (buffer_table := lake.table(SILVER, HELD_TABLE)).exists:
        route_or_buffer(buffer_table.read(), F.lit(True))
    return query


def track_payment_status(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each payment's latest event and first event timestamp.

    There is no lateness limit, and an out-of-order event never overwrites a newer status.
    """

    def process_batch(batch: DataFrame, _batch_id: BatchId) -> None:
        table = lake.table(SILVER, STATUS_TABLE, TimePartitioning("first_event_at"))
        merge(table, batch, BatchKeys(batch, ["payment_id"]), _merge_payment_status)

    renamed_df = events.dropna(subset="payment_id").withColumnsRenamed(
        {"event_timestamp": "last_event_at", "new_status": "current_status"}
    )
    stream_df = renamed_df.select(
        "payment_id",
        *LATEST_EVENT_COLUMNS,
        F.col("last_event_at").alias("first_event_at"),
    )
    return run_stream(
        stream_df, lake.progress_folder(SILVER, STATUS_TABLE), process_batch, interval
    )


def read_payment_status(lake: Lake) -> DataFrame:
    """Read payment statuses, excluding the columns used only as tiebreakers."""
    output_columns = (
        "order_id",
        "method",
        "amount",
        "current_status",
        "first_event_at",
        "last_event_at",
    )
    return lake.read(SILVER, STATUS_TABLE).select("payment_id", *output_columns)


def _route_payments(lake: Lake, events: DataFrame, order_index: KeyIndex) -> None:
    """Append events to silver or quarantine, skipping IDs in either so retries are idempotent."""
    silver, quarantine = (
        lake.table(layer, ROUTED_TABLE) for layer in (SILVER, QUARANTINE)
    )
    arrival_order = [
        F.asc(ARRIVED_AT),
        *tiebreak_order(events, ["event_id", ARRIVED_AT]),
    ]
    new_events = first_per_key(events, ["event_id"], arrival_order).drop(ARRIVED_AT)
    batch_keys = BatchKeys(events, ["event_id"])
    if quarantine.exists and batch_keys.is_empty:
        return
    for table in (silver, quarantine):
        new_events = batch_keys.not_yet_in(new_events, table)
    with_order_count = with_parent_count(
        new_events, order_index.around(events), "order_id", "_orders"
    )
    run_time = now()
    with landed(lake.spark, with_order_count) as staged_df:
        has_order = F.col("_orders") > 0
        silver.append(
            add_run_timestamp(
                staged_df.filter(has_order).drop("_orders"), SILVER, run_time
            )
        )
        orphaned = rejected(staged_df, {UNKNOWN_ORDER: ~has_order}).drop("_orders")
        quarantine.append(add_run_timestamp(orphaned, QUARANTINE, run_time))


def _merge_payment_status(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.unionByName(batch)
        .groupBy("payment_id")
        .agg(
            F.max(F.struct(*LATEST_EVENT_COLUMNS)).alias("latest"),
            F.min("first_event_at").alias("first_event_at"),
        )
        .select("payment_id", "latest.*", "first_event_at")
    )
