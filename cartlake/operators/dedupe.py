"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.joins import split_by_bloom_filter


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order. Null keys form one group.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def tiebreak_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Return a tie-breaking sort order on the columns not in ``exclude``, descending, nulls last."""
    return [F.desc(column) for column in df.columns if column not in exclude]


def latest(df: DataFrame, keys: Sequence[str], *sequence: str) -> DataFrame:
    """Return the latest row per key, ordered by the ``sequence`` columns.

    Ties are broken by the remaining columns in descending order, so the result is deterministic
    regardless of input order or task retries.
    """
    order_by = [*map(F.desc, sequence), *tiebreak_order(df, [*keys, *sequence])]
    return first_per_key(df, keys, order_by) if order_by else df.distinct()


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is definitely unique.

    Only keys are shuffled, and rows with the same key stay together. The input is read more than
    once.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return split_by_bloom_filter(df, key_counts.filter("_rows > 1"), keys)
