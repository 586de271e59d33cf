"""Audit rows missed by strict-cursor incremental loads, using the archive's arrival timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join
from cartlake.operators.quality import first_matching_reason
from cartlake.operators.rows import union_with_labels
from cartlake.plans.bronze.specs import INCREMENTAL_LOADS, LoadSpec
from cartlake.sources.archive import ARRIVED_AT, Archive

MISS_CONDITIONS = {
    "null_cursor": "saved IS NOT NULL AND position IS NULL",
    "equal_cursor": "position = saved",
    "late": "position < saved",
}


def missed_rows(
    archive: Archive,
    run_times: Sequence[datetime],
    specs: Sequence[LoadSpec] = INCREMENTAL_LOADS,
) -> DataFrame:
    """Count the rows and keys that no run loads, per table and reason.

    Assumes a run at each of ``run_times`` and a final run after the last row has arrived.
    """
    reason = first_matching_reason(
        {name: F.expr(sql) for name, sql in MISS_CONDITIONS.items()}
    )
    classified_rows = _with_saved_cursor(archive, run_times, specs).withColumn(
        "reason", reason
    )
    key_stats = classified_rows.groupBy("table_name", "key").agg(
        F.bool_or(F.isnull("reason")).alias("is_taken"),
        *(F.count_if(F.col("reason") == name).alias(name) for name in MISS_CONDITIONS),
    )
    miss_counts = key_stats.unpivot(
        ["table_name", "key", "is_taken"], [*MISS_CONDITIONS], "reason", "rows"
    )
    return (
        miss_counts.filter("rows > 0")
        .groupBy("table_name", "reason")
        .agg(
            F.sum("rows").alias("missed_rows"),
            F.count(F.when(~F.col("is_taken"), F.col("key"))).alias("lost_keys"),
        )
    )


def count_lookback_recoveries(
    archive: Archive,
    run_times: Sequence[datetime],
    lookback_days: Sequence[int],
    specs: Sequence[LoadSpec] = INCREMENTAL_LOADS,
) -> DataFrame:
    """Count the missed rows that each candidate lookback window would recover, per table."""
    missed_df = _with_saved_cursor(archive, run_times, specs).filter(
        " OR ".join(f"({sql})" for sql in MISS_CONDITIONS.values())
    )
    candidates = missed_df.withColumn(
        "lookback_days", F.explode(F.lit(list(lookback_days)))
    )
    is_recovered = F.col("position") > F.col("saved") - F.make_dt_interval(
        "lookback_days"
    )
    return candidates.groupBy("table_name", "lookback_days").agg(
        F.count_if(is_recovered).alias("recovered_rows"),
        (F.count("*") - F.count_if(is_recovered)).alias("still_missed_rows"),
    )


def _with_saved_cursor(
    archive: Archive, run_times: Sequence[datetime], specs: Sequence[LoadSpec]
) -> DataFrame:
    """Return each row's cursor value and the cursor ``saved`` before the first run that sees it.

    That run determines whether the row is ever loaded, because the cursor never decreases.
    Each run loads every row above the saved cursor, so that cursor is the high-water mark of
    all rows visible to earlier runs.
    """
    run_index = sum(
        (F.col(ARRIVED_AT) >= run_time).cast("int") for run_time in run_times
    )
    tables = {
        spec.destination: archive.arrivals(spec.source).select(
            F.col(spec.keys[0]).cast("string").alias("key"),
            F.col(spec.cursor).alias("position"),
            F.lit(run_index).alias("run"),
        )
        for spec in specs
    }
    source_rows = union_with_labels("table_name", tables)
    prior_runs_window = (
        Window.partitionBy("table_name")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    saved_cursors = source_rows.groupBy("table_name", "run").agg(
        F.max(F.max("position")).over(prior_runs_window).alias("saved")
    )
    # Safe to broadcast: one row per table and run, regardless of table size.
    return skew_safe_join(
        source_rows, F.broadcast(saved_cursors), ["table_name", "run"]
    )
