"""End-to-end jobs that run from the source through bronze, silver and quarantine to gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartlake.functions.times import now
from cartlake.plans.bronze.deletions import apply_source_deletes
from cartlake.plans.bronze.ingest import load_tables
from cartlake.plans.bronze.specs import ALL_LOADS
from cartlake.plans.gold.from_changes import update_gold
from cartlake.plans.gold.job import ORDER_KPIS, refresh_gold
from cartlake.plans.silver.incremental import BatchContext, update_silver
from cartlake.plans.silver.job import refresh_silver
from cartlake.sources.base import Source
from cartlake.storage.lake import GOLD, Lake


def refresh_all(
    lake: Lake,
    source: Source,
    run_no: int | None = None,
    record_all_losses: bool = False,
) -> None:
    """Ingest the six entities into bronze, then fully refresh every downstream layer.

    Safe to rerun after a failure at any point: bronze resumes from its saved cursors, and the
    other layers are rebuilt from the stored tables.
    """
    load_tables(lake, source, ALL_LOADS, run_no)
    refresh_silver(lake, record_all_losses=record_all_losses)
    refresh_gold(lake)


def apply_bronze_batch(
    lake: Lake,
    batch: Mapping[str, DataFrame],
    batch_no: int,
    deleted_keys: Mapping[str, DataFrame] | None = None,
) -> None:
    """Incrementally apply a bronze batch to silver, quarantine and the three order KPIs.

    The result matches a full refresh over all rows received so far. Batches are numbered from 1
    and are idempotent: reapplying an interrupted batch completes it, and reapplying a completed
    one is a no-op. Do not mix incremental batches and full refreshes on the same lake.

    ``deleted_keys`` maps each entity to the keys deleted at the source. Their rows from earlier
    batches are removed, but a row in this batch reinserts its key. Null delete keys are ignored.
    """
    context = BatchContext(lake, batch_no, now())
    # Check every KPI table up front to reject the batch if any of them lacks the previous one.
    if any([context.is_due(lake.table(GOLD, name)) for name in ORDER_KPIS]):
        update_silver(context, batch, deleted_keys)
        update_gold(context)


def propagate_deletes(lake: Lake, source: Source) -> dict[str, int]:
    """Apply source deletes to bronze, then fully refresh every downstream layer.

    Returns the number of rows deleted per table. Safe to rerun after a failure at any point.
    """
    deleted_counts = apply_source_deletes(lake, source)
    refresh_silver(lake)
    refresh_gold(lake)
    return deleted_counts
