"""Incrementally update silver and quarantine for a bronze batch's keys and their child rows.

Each table is updated in two steps: its change feed is written to the changes layer, then merged
into the table. Both steps record the batch number, so a restart reuses the feed it has already
computed, and the downstream layer can read the feed whenever it runs.

Orders keep their ``source_row_id`` in these tables because it is the merge key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.entities import ENTITIES
from cartlake.operators.changes import (
    build_partitioned_change_feed,
    merge_changes,
    compute_net_weights,
    get_postimages,
    get_preimages,
    with_change_weights,
)
from cartlake.operators.dedupe import latest, split_duplicate_candidates
from cartlake.operators.joins import (
    skew_safe_join,
    with_parent_count,
    split_by_bloom_filter,
)
from cartlake.operators.merge import BatchKeys, replace_rows, merge
from cartlake.operators.projection import cast_columns
from cartlake.operators.quality import (
    REJECTION_REASON,
    enforce_rules,
    passes_rules,
    rejected,
)
from cartlake.operators.rows import replicate_rows, union_by_name
from cartlake.plans.silver.checks import (
    FOREIGN_KEYS,
    QUARANTINE_CHECKS,
    ForeignKey,
    OrphanCheck,
    ValueCheck,
)
from cartlake.plans.silver.cleaning import CLEANING_SPECS
from cartlake.plans.silver.references import get_parent_ids, split_by_references
from cartlake.plans.silver.tables import get_clean_table_name
from cartlake.storage.lake import (
    CHANGES,
    QUARANTINE,
    SILVER,
    Lake,
    add_run_timestamp,
    drop_run_timestamps,
)
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table

# Row multiplicity in the change feeds of FK-validated tables. Duplicate order ids increase it.
COPY_COUNT_COLUMN = "copies"

# Each entity's tables are partitioned by month of this column, so a batch rewrites few partitions.
DATE_COLUMNS = {
    "customers": "signup_date",
    "products": "created_at",
    "orders": "order_date",
    "order_items": "created_at",
    "payments": "event_timestamp",
    "support_tickets": "created_at",
}

# Entities that are append-only at the source, so duplicate keys come only from redelivery.
APPEND_ONLY_ENTITIES = ("order_items", "payments")


@dataclass(frozen=True)
class BatchContext:
    """The target lake, batch number and run time of one incremental batch."""

    lake: Lake
    batch_no: int
    run_time: datetime

    @property
    def state(self) -> dict[str, int]:
        return {"increment": self.batch_no}

    def is_due(self, table: Table) -> bool:
        """Return whether the table still needs this batch. All earlier batches must be applied."""
        last_batch_no = table.state.get("increment", 0)
        if table.exists and not last_batch_no:
            raise ValueError(f"{table.path} is rebuilt in full and cannot take changes")
        if last_batch_no < self.batch_no - 1:
            raise ValueError(
                f"{table.path} needs batch {last_batch_no + 1} before batch {self.batch_no}"
            )
        return last_batch_no < self.batch_no

    def changes(self, layer: str, name: str) -> DataFrame:
        """Read the change feed of a table that this batch has already been applied to."""
        return self.lake.read(CHANGES, f"{layer}_{name}")


def update_silver(
    increment: BatchContext,
    batch: Mapping[str, DataFrame],
    deleted_keys: Mapping[str, DataFrame] | None = None,
) -> None:
    """For each entity, remove ``deleted_keys`` and then upsert the new bronze rows.

    ``batch`` must have an entry for every entity stored in the lake.
    """
    spark = increment.lake.spark

    def clean_entity(entity: str) -> None:
        bronze_df = batch[entity]
        _clean(
            increment,
            entity,
            bronze_df,
            (deleted_keys or {}).get(entity, bronze_df.limit(0)),
        )

    run_concurrently(spark, clean_entity, list(batch))
    child_entities = [
        entity for entity in batch if entity in FOREIGN_KEYS and entity != "orders"
    ]
    if "orders" in batch:
        _validate_foreign_keys(increment, "orders")
    run_concurrently(
        spark, lambda entity: _validate_foreign_keys(increment, entity), child_entities
    )


def _clean(
    increment: BatchContext, entity: str, bronze_df: DataFrame, deleted_df: DataFrame
) -> None:
    """Apply a batch to an entity's clean table and quarantine rows that fail value checks.

    The latest raw row per key is retained even if invalid, because it supersedes older rows that
    arrive late. If the clean table stores valid rows verbatim, only invalid ones are retained
    separately.
    """
    lake = increment.lake
    spec = CLEANING_SPECS[entity]
    keys = [spec.key]
    incoming_df = cast_columns(bronze_df, spec.entity.types)
    partitioning = TimePartitioning(DATE_COLUMNS[entity])
    latest_raw_table = lake.table(
        SILVER, f"{get_clean_table_name(entity)}/chosen", partitioning
    )
    deleted_keys_df = deleted_df.select(*keys).dropna().distinct()
    deleted_keys = BatchKeys(deleted_keys_df, keys)
    affected_keys = BatchKeys(incoming_df.select(*keys).union(deleted_keys_df), keys)

    def get_latest_records(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        remaining_df = skew_safe_join(existing_df, deleted_keys_df, keys, "left_anti")
        return _deduplicate_and_sort_by_period(entity, new_df.unionByName(remaining_df))

    def get_raw_rows_to_retain(df: DataFrame) -> DataFrame:
        return df.filter(~passes_rules(spec.rules)) if spec.is_verbatim else df

    def standardise_and_validate(df: DataFrame) -> DataFrame:
        columns = dict.fromkeys([*keys, *spec.columns])
        return enforce_rules(spec.standardise(df), spec.rules).select(*columns)

    def update_clean_table(old_df: DataFrame, new_df: DataFrame) -> None:
        _write_and_merge_changes(
            increment,
            entity,
            SILVER,
            get_clean_table_name(entity),
            standardise_and_validate(old_df),
            standardise_and_validate(new_df),
        )

    if increment.batch_no == 1:
        if increment.is_due(
            lake.table(SILVER, get_clean_table_name(entity))
        ) or increment.is_due(latest_raw_table):
            initial_df = _deduplicate_and_sort_by_period(entity, incoming_df)
            latest_raw_table.replace(
                get_raw_rows_to_retain(initial_df), increment.state
            )
            update_clean_table(
                incoming_df.limit(0),
                initial_df if spec.is_verbatim else latest_raw_table.read(),
            )
    elif increment.is_due(latest_raw_table):
        existing_df = get_raw_rows_to_retain(latest_raw_table.read())
        if spec.is_verbatim:
            existing_df = existing_df.unionByName(
                drop_run_timestamps(lake.read(SILVER, get_clean_table_name(entity)))
            )
        with landed(
            lake.spark, affected_keys.within(existing_df, screen=True)
        ) as old_df:
            with landed(
                lake.spark,
                get_latest_records(old_df, incoming_df).drop(partitioning.name),
            ) as new_df:
                update_clean_table(old_df, new_df)
                stale_keys = BatchKeys(get_raw_rows_to_retain(old_df), keys)
                replace_rows(
                    latest_raw_table,
                    stale_keys,
                    get_raw_rows_to_retain(new_df),
                    increment.state,
                )
    for name, check in QUARANTINE_CHECKS.items():
        if isinstance(check, ValueCheck) and check.entity == entity:
            if increment.is_due(table := lake.table(QUARANTINE, name)):
                rejected_df = add_run_timestamp(
                    rejected(incoming_df, check.reasons()),
                    QUARANTINE,
                    increment.run_time,
                )
                if deleted_keys.is_empty:
                    table.append(rejected_df, increment.state)
                else:
                    merge(
                        table,
                        rejected_df,
                        deleted_keys,
                        lambda _, new_df: new_df,
                        increment.state,
                    )


def _deduplicate_and_sort_by_period(entity: str, df: DataFrame) -> DataFrame:
    """Return the latest row per key with its period column, sorted by period within partitions.

    Append-only entities have few duplicates, so their rows with unique keys skip the shuffle.
    """
    spec = CLEANING_SPECS[entity]
    partitioning = TimePartitioning(DATE_COLUMNS[entity])
    keys = [spec.key]
    candidates_df, unique_df = (
        split_duplicate_candidates(df, keys)
        if entity in APPEND_ONLY_ENTITIES
        else (df, df.limit(0))
    )
    latest_df = partitioning.arranged(latest(candidates_df, keys, spec.newest))
    return latest_df.unionByName(partitioning.tagged(unique_df)).sortWithinPartitions(
        partitioning.name, *keys
    )


def _validate_foreign_keys(increment: BatchContext, entity: str) -> None:
    """Validate changed rows and children of changed parents once for both silver and quarantine."""
    lake = increment.lake
    keys = [CLEANING_SPECS[entity].key]
    clean = drop_run_timestamps(lake.read(SILVER, get_clean_table_name(entity)))
    partitioning = TimePartitioning(DATE_COLUMNS[entity])
    parent_counts = [F.col(parent) for _, parent in FOREIGN_KEYS[entity]]
    columns_by_target = {
        (SILVER, entity): {COPY_COUNT_COLUMN: reduce(mul, parent_counts)}
    }
    for name, check in QUARANTINE_CHECKS.items():
        if isinstance(check, OrphanCheck) and check.entity == entity:
            is_orphan = F.col(check.foreign_key.parent) == 0
            columns_by_target[QUARANTINE, name] = {
                REJECTION_REASON: F.lit(check.reason),
                COPY_COUNT_COLUMN: is_orphan.cast("long"),
            }

    def update_target(
        target: tuple[str, str], validated_df: DataFrame, stale_keys: BatchKeys
    ) -> None:
        if not increment.is_due(table := lake.table(*target)):
            return
        extra_columns = [
            value.alias(name) for name, value in columns_by_target[target].items()
        ]
        new_df = validated_df.select(*clean.columns, *extra_columns).filter(
            F.col(COPY_COUNT_COLUMN) > 0
        )
        old_rows_context = nullcontext(new_df.limit(0))
        if table.exists:
            grouped_rows = stale_keys.within(table.read(), screen=True).groupBy(
                new_df.drop(COPY_COUNT_COLUMN).columns
            )
            old_rows_context = landed(
                lake.spark, grouped_rows.agg(F.count("*").alias(COPY_COUNT_COLUMN))
            )
        with old_rows_context as old_df:
            _write_and_merge_changes(increment, entity, *target, old_df, new_df)

    with _get_rows_to_validate(increment, entity, clean) as (affected_df, stale_keys):

        def read_parent_ids(foreign_key: ForeignKey) -> DataFrame:
            return _get_published_parent_ids(
                lake, foreign_key, affected_df if increment.batch_no > 1 else None
            )

        with split_by_references(affected_df, entity, read_parent_ids) as (
            matched_df,
            unverified_df,
        ):
            single_parent_counts = {
                parent: F.lit(1).cast("long") for _, parent in FOREIGN_KEYS[entity]
            }
            counts_df = partitioning.gathered(
                _with_parent_counts(lake, entity, unverified_df), keys
            )
            with landed(lake.spark, counts_df) as staged_counts_df:
                validated_df = matched_df.withColumns(single_parent_counts).unionByName(
                    staged_counts_df
                )
                run_concurrently(
                    lake.spark,
                    lambda target: update_target(target, validated_df, stale_keys),
                    list(columns_by_target),
                )


@contextmanager
def _get_rows_to_validate(
    increment: BatchContext, entity: str, clean: DataFrame
) -> Iterator[tuple[DataFrame, BatchKeys]]:
    """Yield clean rows that changed or whose parents did, and keys whose validation is stale."""
    keys = [CLEANING_SPECS[entity].key]
    changes_df = increment.changes(SILVER, get_clean_table_name(entity))
    if increment.batch_no == 1:
        yield clean, BatchKeys(clean, keys)
        return
    spark = increment.lake.spark
    changed_keys_df = changes_df.select(*keys)
    with landed(
        spark, _find_affected_child_keys(increment, entity, clean, changed_keys_df)
    ) as child_keys_df:
        children_df, _ = BatchKeys(child_keys_df, keys).split(clean)
        with landed(
            spark, TimePartitioning(DATE_COLUMNS[entity]).gathered(children_df, keys)
        ) as staged_children_df:
            stale_keys_df = get_preimages(changes_df).select(*keys).union(child_keys_df)
            yield staged_children_df.unionByName(get_postimages(changes_df)), BatchKeys(
                stale_keys_df, keys
            )


def _find_affected_child_keys(
    increment: BatchContext, entity: str, clean: DataFrame, changed_keys_df: DataFrame
) -> DataFrame:
    """Return the keys of unchanged rows whose number of matching parent rows has changed."""
    key = CLEANING_SPECS[entity].key
    candidate_dfs = [changed_keys_df.withColumn("_changed", F.lit(True))]
    for column, parent in FOREIGN_KEYS[entity]:
        parent_id = ENTITIES[parent].id_column
        parent_deltas_df = compute_net_weights(
            with_change_weights(increment.changes(SILVER, parent)), [parent_id]
        )
        # The few Bloom filter false positives are harmless: revalidation gives the same result.
        children_df, _ = split_by_bloom_filter(
            clean, parent_deltas_df.withColumnRenamed(parent_id, column), [column]
        )
        candidate_dfs.append(children_df.select(key, F.lit(False).alias("_changed")))
    flagged_df = (
        union_by_name(candidate_dfs)
        .groupBy(key)
        .agg(F.max("_changed").alias("_changed"))
    )
    return flagged_df.filter("NOT _changed").select(key)


def _with_parent_counts(lake: Lake, entity: str, df: DataFrame) -> DataFrame:
    """Add a column named after each parent, counting its published rows that match the FK."""
    result_df = df
    for foreign_key in FOREIGN_KEYS[entity]:
        result_df = with_parent_count(
            result_df, _get_published_parent_ids(lake, foreign_key, df), *foreign_key
        )
    return result_df


def _get_published_parent_ids(
    lake: Lake, foreign_key: ForeignKey, children_df: DataFrame | None
) -> DataFrame:
    """Return all parent ids or, if ``children_df`` is given, a superset of those it references."""
    ids_df = get_parent_ids(lake.read(SILVER, foreign_key.parent), foreign_key)
    return (
        ids_df
        if children_df is None
        else split_by_bloom_filter(ids_df, children_df, [foreign_key.column])[0]
    )


def _write_and_merge_changes(
    increment: BatchContext,
    entity: str,
    layer: str,
    name: str,
    old_df: DataFrame,
    new_df: DataFrame,
) -> None:
    """Write the change feed from ``old_df`` to ``new_df`` and merge it into the target table."""
    keys = [CLEANING_SPECS[entity].key]
    partitioning = TimePartitioning(DATE_COLUMNS[entity])
    table = increment.lake.table(layer, name, partitioning)
    if not increment.is_due(table):
        return
    change_feed = increment.lake.table(CHANGES, f"{layer}_{name}")
    if increment.is_due(change_feed):
        change_feed.replace(
            build_partitioned_change_feed(old_df, new_df, keys, partitioning),
            increment.state,
        )

    def prepare_for_write(df: DataFrame) -> DataFrame:
        if COPY_COUNT_COLUMN in df.columns:
            replicated_df = partitioning.gathered(
                replicate_rows(
                    df.filter(F.col(COPY_COUNT_COLUMN) > 1), COPY_COUNT_COLUMN
                ),
                keys,
            )
            df = (
                df.filter(F.col(COPY_COUNT_COLUMN) == 1)
                .drop(COPY_COUNT_COLUMN)
                .unionByName(replicated_df)
            )
        return add_run_timestamp(df, layer, increment.run_time)

    merge_changes(
        table,
        change_feed.read(),
        keys,
        increment.state,
        prepare_for_write,
        by_period=True,
    )
