"""Detect and apply source hard deletes, which cursor-based loads do not capture.

Deletes are detected by comparing keys, so only the source's key columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.functions.times import now
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.merge import BatchKeys, merge
from cartlake.operators.rows import union_with_labels, union_by_name
from cartlake.plans.bronze.specs import INCREMENTAL_LOADS, LoadSpec
from cartlake.sources.base import Source
from cartlake.storage.lake import BRONZE, Lake
from cartlake.storage.scratch import landed

DELETION_SCHEMA = (
    "removal struct<target_table string, removed_at timestamp, rows_removed bigint>"
)


def find_deleted_keys(lake: Lake, source: Source) -> DataFrame:
    """Return keys in the four incremental bronze tables that no longer exist in the source."""
    deleted_by_table = {
        spec.destination: _find_missing_in_source(
            lake.read(BRONZE, spec.destination), source, spec
        )
        .withColumn("record_key", F.concat_ws(",", *spec.keys))
        .select("record_key", "order_id", F.col(spec.cursor).alias("cursor_value"))
        for spec in INCREMENTAL_LOADS
    }
    return union_with_labels("table_name", deleted_by_table)


def apply_source_deletes(
    lake: Lake, source: Source, specs: Sequence[LoadSpec] = INCREMENTAL_LOADS
) -> dict[str, int]:
    """Delete bronze rows whose keys are missing from the source and return the count per table.

    Rows with a null key are retained and cursors are unchanged. Each table's deletes are
    committed atomically with their audit record, so an interrupted run is safe to retry.
    """

    def apply_deletes(spec: LoadSpec) -> tuple[str, int]:
        table = lake.table(BRONZE, spec.destination)
        target_keys = table.read().select(*spec.keys)
        empty_df = table.read().limit(0)
        with landed(
            lake.spark, _find_missing_in_source(target_keys, source, spec)
        ) as deleted_keys:
            deleted_count = deleted_keys.count()
            audit_record = {
                "target_table": spec.destination,
                "removed_at": now().isoformat(),
            }
            state = {"removal": {**audit_record, "rows_removed": deleted_count}}
            merge(
                table,
                empty_df,
                BatchKeys(deleted_keys, spec.keys),
                lambda _, incoming: incoming,
                state,
            )
        return spec.destination, deleted_count

    return dict(run_concurrently(lake.spark, apply_deletes, specs))


def read_removals(lake: Lake) -> DataFrame:
    """Return the target table, timestamp and row count of every recorded delete operation."""
    versions = union_by_name(
        table.versions(DELETION_SCHEMA) for table in lake.tables(BRONZE).values()
    )
    return versions.select("state.removal.*").dropna().distinct()


def _find_missing_in_source(
    target_df: DataFrame, source: Source, spec: LoadSpec
) -> DataFrame:
    source_keys = source.read(spec.source).select(*spec.keys).distinct()
    return skew_safe_join(
        target_df.dropna(subset=spec.keys), source_keys, spec.keys, "left_anti"
    )
