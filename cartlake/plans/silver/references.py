"""Prefilter on ids so that rows with exactly one match per foreign key skip validation joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.operators.joins import with_bloom_filter_flag
from cartlake.plans.silver.checks import FOREIGN_KEYS, ForeignKey
from cartlake.storage.scratch import landed


def get_parent_ids(parent_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Return published parent ids, including duplicates, aliased to the foreign key column."""
    return parent_df.select(
        F.col(ENTITIES[foreign_key.parent].id_column).alias(foreign_key.column)
    )


@contextmanager
def split_by_references(
    rows: DataFrame, entity: str, ids_of: Callable[[ForeignKey], DataFrame]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield stored rows known to have exactly one parent per foreign key, and the unverified rest.

    Only ids are shuffled. Both DataFrames are valid for the duration of the ``with`` block.
    """
    spark = rows.sparkSession
    flagged_df = rows
    flag_columns = []
    with ExitStack() as stack:
        for foreign_key in FOREIGN_KEYS[entity]:
            ids_df = _find_missing_or_duplicate_ids(
                rows, ids_of(foreign_key), foreign_key.column
            )
            staged_ids_df = stack.enter_context(landed(spark, ids_df))
            flag_columns.append(f"_doubts_{foreign_key.column}")
            flagged_df = with_bloom_filter_flag(
                flagged_df, staged_ids_df, [foreign_key.column], flag_columns[-1]
            )
        needs_validation = F.expr(" OR ".join(flag_columns))
        with landed(
            spark, flagged_df.filter(needs_validation).drop(*flag_columns)
        ) as unverified_df:
            yield flagged_df.filter(~needs_validation).drop(
                *flag_columns
            ), unverified_df


def _find_missing_or_duplicate_ids(
    rows: DataFrame, parent_ids_df: DataFrame, column: str
) -> DataFrame:
    """Return ids that are missing from the parent table (including null) or duplicated in it."""
    child_keys_df = rows.select(column, F.lit(0).alias("_holders"))
    parent_keys_df = parent_ids_df.dropna().withColumn("_holders", F.lit(1))
    counts_df = (
        child_keys_df.unionByName(parent_keys_df)
        .groupBy(column)
        .agg(F.sum("_holders").alias("_holders"))
    )
    return counts_df.filter("_holders != 1").select(column)
