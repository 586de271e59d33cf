"""Run streaming queries that write micro-batches to tables with ``foreachBatch``."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.storage.files import Location
from cartlake.storage.table import Table

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class BatchId:
    """A micro-batch ID. Includes the stream ID because numbering resets with a new checkpoint."""

    stream: str
    number: int

    @property
    def state(self) -> dict[str, object]:
        """The table state to commit with this batch's rows."""
        return {"stream_id": self.stream, "batch_no": self.number}

    def follows_on(self, table: Table) -> bool:
        """Return whether the table's last committed stream ID matches this one or is unset."""
        return table.state.get("stream_id", self.stream) == self.stream

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table, so a retry must skip it."""
        if not self.follows_on(table):
            log.warning(
                "%s is fed from a new checkpoint, which may offer old rows", table.path
            )
            return False
        return self.number <= table.state.get("batch_no", -1)


def run_stream(
    rows: DataFrame,
    progress_dir: str,
    batch_handler: Callable[[DataFrame, BatchId], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``batch_handler``, checkpointing in ``progress_dir``.

    After a restart, Spark replays the unfinished batch with the same ID, so ``batch_handler``
    must be idempotent.

    A stateful stream commits every state partition in every batch, and the partition count is
    fixed for the life of the checkpoint. About one per core works best, far fewer than batch jobs
    use, so ``state_partitions`` can override the session's shuffle partitions.
    """

    @cache
    def get_stream_id() -> str:
        metadata = Location(rows.sparkSession, f"{progress_dir}/checkpoint/metadata")
        return json.loads(metadata.read_text())["id"]

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(batch_df, BatchId(get_stream_id(), batch_number))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _override_shuffle_partitions(rows.sparkSession, state_partitions):
        query = writer.start(checkpointLocation=f"{progress_dir}/checkpoint")
    if not interval:
        query.awaitTermination()
    return query


def append_idempotent(
    table: Table, rows: DataFrame, batch_id: BatchId, **state: object
) -> None:
    """Append a micro-batch unless it is already committed to the table."""
    if not batch_id.is_in(table):
        table.append(rows, {**batch_id.state, **state})


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override shuffle partitions while a query starts and copies the session config."""
    with _QUERY_START_LOCK:
        original_count = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_count)
