"""Compute and apply change data feeds between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join, split_by_bloom_filter
from cartlake.operators.merge import BatchKeys, replace_rows, merge
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.table import Table

CHANGE_TYPE = "change_type"
WEIGHT = "weight"
ADDED_CHANGE_TYPES = ("insert", "update_postimage")
REMOVED_CHANGE_TYPES = ("delete", "update_preimage")


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and update pre/postimages from ``old_df`` to ``new_df``.

    Keys must be unique in both snapshots. Unchanged rows are omitted. Both keys and values are
    compared with null-safe equality.
    """
    value_columns = [column for column in new_df.columns if column not in keys]
    before, after = F.col("_before"), F.col("_after")
    key = F.struct(*keys).alias("_key")
    joined = old_df.select(key, F.struct(*value_columns).alias("_before")).join(
        new_df.select(key, F.struct(*value_columns).alias("_after")),
        "_key",
        "full_outer",
    )

    def build_change(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias(CHANGE_TYPE), row.alias("_row"))

    changes = (
        F.when(before.isNull(), F.array(build_change("insert", after)))
        .when(after.isNull(), F.array(build_change("delete", before)))
        .otherwise(
            F.array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            )
        )
    )
    changed = joined.filter(~before.eqNullSafe(after)).select(
        "_key.*", F.inline(changes)
    )
    return changed.select(CHANGE_TYPE, *keys, "_row.*")


def build_partitioned_change_feed(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    partitioning: TimePartitioning,
) -> DataFrame:
    """Like :func:`build_change_feed`, but preserve the time partitioning of ``new_df``.

    A Bloom filter lets most inserts skip the shuffle. Both snapshots are read more than once, so
    pass file-backed DataFrames.
    """
    candidates, inserts = (
        (new_df.limit(0), new_df)
        if old_df.isEmpty()
        else split_by_bloom_filter(new_df, old_df, keys)
    )
    changes = partitioning.gathered(build_change_feed(old_df, candidates, keys), keys)
    return changes.unionByName(inserts.withColumn(CHANGE_TYPE, F.lit("insert")))


def apply_changes(old_df: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to ``old_df`` and return the resulting snapshot."""
    removed_keys = feed.filter(F.col(CHANGE_TYPE).isin(*REMOVED_CHANGE_TYPES)).select(
        *keys
    )
    return skew_safe_join(
        old_df, removed_keys, keys, "left_anti", null_matches=True
    ).unionByName(get_postimages(feed))


def merge_changes(
    table: Table,
    feed: DataFrame,
    keys: Sequence[str],
    state: Mapping[str, Any],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    by_period: bool = False,
) -> None:
    """Merge a materialized change feed into a table, rewriting only the affected partitions.

    Set ``by_period`` if the feed is already partitioned by period. It is then written without
    repartitioning or checking inserts against existing keys, so it must be applied only once.
    """
    postimages = transform(get_postimages(feed))
    if by_period:
        replace_rows(table, BatchKeys(get_preimages(feed), keys), postimages, state)
    else:
        merge(
            table,
            postimages,
            BatchKeys(feed, keys),
            lambda _, incoming: incoming,
            state,
        )


def get_preimages(feed: DataFrame) -> DataFrame:
    """Return the feed's deleted rows and update preimages."""
    return feed.filter(F.col(CHANGE_TYPE).isin(*REMOVED_CHANGE_TYPES)).drop(CHANGE_TYPE)


def get_postimages(feed: DataFrame) -> DataFrame:
    """Return the feed's inserted rows and update postimages."""
    return feed.filter(F.col(CHANGE_TYPE).isin(*ADDED_CHANGE_TYPES)).drop(CHANGE_TYPE)


def with_change_weights(feed: DataFrame) -> DataFrame:
    """Replace the change type with a ``weight`` of 1 for added rows and -1 for removed rows."""
    weight = F.when(F.col(CHANGE_TYPE).isin(*ADDED_CHANGE_TYPES), 1).otherwise(-1)
    return feed.withColumn(WEIGHT, weight).drop(CHANGE_TYPE)


def compute_net_weights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum weights by ``columns`` and drop zero totals, so changes to other columns cancel out."""
    net_weights = df.groupBy(*columns).agg(F.sum(WEIGHT).cast("int").alias(WEIGHT))
    return net_weights.filter(F.col(WEIGHT) != 0)
