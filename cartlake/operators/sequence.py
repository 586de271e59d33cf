"""Skew-safe window aggregates over the preceding rows of each key.

A window processes all rows of a key in one task, which is the cheapest plan for ordinary keys.
Hot keys are instead range-partitioned into slices that run in parallel, and each slice is joined
to a one-row aggregate of the preceding slices. Both plans produce the same result.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from cartlake.functions.money import zero_if_null
from cartlake.operators.joins import skew_safe_join
from cartlake.storage.scratch import checkpoint_reliably

HOT_ROWS_SETTING = "spark.cartlake.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# Outside the 1,000 most frequent keys, no key holds more than about 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the ``key`` values estimated to have more rows than an average shuffle partition.

    A key with fewer rows than ``spark.cartlake.hotKeyRows`` is never hot. The estimate only
    selects between two plans that both process every row, so it never affects results.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    observation = Observation()
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    counts = counts.observe(observation, F.sum("count").alias("rows"))
    candidates = counts.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return [
        value
        for value, count in candidates.take(MAX_HOT_KEYS)
        if count * num_partitions > observation.get["rows"]
    ]


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    last: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    hot: Collection[Any] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    Args:
        last: output column -> expression to take the last non-null value of; null if none.
        totals: output column -> exact numeric expression to sum; zero if there are no values.
        hot: hot keys precomputed from a cheaper table; detected from ``df`` if omitted.
    """
    last, totals = last or {}, totals or {}
    hot = find_hot_keys(df, key) if hot is None else hot
    input_df = df.withColumns({**last, **totals})
    window = Window.partitionBy(key).orderBy(*order_by)
    if not hot:
        return _scan(input_df, window, last, totals)
    is_hot = _null_safe_isin(key, hot)
    hot_result = _scan_in_slices(input_df.filter(is_hot), key, order_by, last, totals)
    return _scan(input_df.filter(~is_hot), window, last, totals).unionByName(hot_result)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the global descending rank of ``value_col``. Ties share a rank; nulls get a null rank."""
    df = checkpoint_reliably(df)
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .count()
        .withColumn("_all", F.lit(0))
    )
    running_counts = with_preceding_aggregates(
        value_counts,
        "_all",
        [F.desc(value_col)],
        totals={"_ahead": F.col("count")},
        hot=[0],
    )
    return skew_safe_join(
        df,
        running_counts.select(value_col, (F.col("_ahead") + 1).alias(output_col)),
        value_col,
        "left",
    )


def with_trailing_count(
    df: DataFrame,
    key: str,
    time_col: str,
    duration: Column,
    output_col: str,
    hot: Collection[Any] | None = None,
) -> DataFrame:
    """Add a per-key row count over a trailing window of ``duration``, inclusive at both ends.

    Each row increments a running total at its timestamp and decrements it after ``duration``, so
    the cost does not grow with the number of rows in the window. Timestamps must not be null.
    """

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("_at"), F.lit(delta).alias("_change"))

    increment = build_event(F.col(time_col), 1)
    probe = build_event(F.col(time_col), 0)
    decrement = build_event(F.col(time_col) + duration, -1)
    events = df.select("*", F.inline(F.array(increment, probe, decrement)))
    order_by = ["_at", F.desc("_change")]
    running_counts = with_preceding_aggregates(
        events, key, order_by, totals={output_col: F.col("_change")}, hot=hot
    )
    return running_counts.filter("_change = 0").drop("_at", "_change")


def _null_safe_isin(key: str, values: Collection[Any]) -> Column:
    in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.col(key).isNull(), None in values).otherwise(in_values)


def _scan(
    df: DataFrame, window: WindowSpec, last: Collection[str], totals: Collection[str]
) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(preceding) for name in last}
        | {name: zero_if_null(F.sum(name).over(preceding)) for name in totals}
    )


def _slice(df: DataFrame, key: str, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into evenly sized slices and add each row's slice ID and position.

    Range bounds are sampled, so the result is checkpointed to keep the IDs stable across reads.
    The input partition ID is the last range column, which distributes rows tied on ``order_by``.
    """
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(key, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(key, *order_by)
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint_reliably(partitioned.withColumns(id_columns))


def _scan_in_slices(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    last: Collection[str],
    totals: Collection[str],
) -> DataFrame:
    sliced = _slice(df, key, order_by)
    slice_aggregates = sliced.groupBy(key, "_slice").agg(
        *(
            F.max_by(name, F.nvl2(name, "_position", F.lit(None))).alias(name)
            for name in last
        ),
        *(F.sum(name).alias(name) for name in totals),
    )
    prefix_aggregates = _scan(
        slice_aggregates, Window.partitionBy(key).orderBy("_slice"), last, totals
    ).select(key, "_slice", F.struct(*last, *totals).alias("_before"))
    # Safe to broadcast: one row per slice and hot key, so the size does not grow with the data.
    joined = skew_safe_join(
        sliced, F.broadcast(prefix_aggregates), [key, "_slice"], null_matches=True
    )
    repartitioned = joined.repartitionById(
        max(1, sliced.rdd.getNumPartitions()), "_slice"
    )
    windowed = _scan(
        repartitioned,
        Window.partitionBy(key, "_slice").orderBy("_position"),
        last,
        totals,
    )
    prefix = F.col("_before")
    return windowed.withColumns(
        {name: F.coalesce(name, prefix[name]) for name in last}
        | {name: F.col(name) + prefix[name] for name in totals}
    ).drop("_slice", "_position", "_before")
