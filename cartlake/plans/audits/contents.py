"""Summarise and diff point-in-time snapshots of the tables downstream of bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.rows import union_with_labels, create_literal_df, union_by_name
from cartlake.plans.gold.job import ORDER_KPIS
from cartlake.plans.gold.running import drop_state_columns
from cartlake.plans.silver.checks import QUARANTINE_CHECKS, ValueCheck
from cartlake.plans.silver.tables import SILVER_TABLES
from cartlake.storage.lake import GOLD, QUARANTINE, SILVER, Lake, drop_run_timestamps

AMOUNT_COLUMNS = ("price", "unit_price", "total", "amount", "total_revenue")

# The two 64-bit halves of a row's digest.
DIGEST_COLUMNS = ("digest_high", "digest_low")

TableSnapshots = Mapping[str, DataFrame]


def read_derived_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the business columns of the current silver, quarantine and order KPI tables."""
    tables = {
        f"silver_{name}": lake.read(SILVER, name).drop("source_row_id")
        for name in SILVER_TABLES
    }
    for name, check in QUARANTINE_CHECKS.items():
        metadata_columns = [] if isinstance(check, ValueCheck) else ["source_row_id"]
        tables[f"quarantine_{name}"] = lake.read(QUARANTINE, name).drop(
            *metadata_columns
        )
    tables |= {name: drop_state_columns(lake.read(GOLD, name)) for name in ORDER_KPIS}
    return {name: drop_run_timestamps(df) for name, df in tables.items()}


def compare_snapshots(snapshots: list[TableSnapshots]) -> DataFrame:
    """Return the row count, total amount, and rows added and removed per snapshot and table.

    ``moment`` is the 1-based snapshot number. An updated row counts as both removed and added,
    duplicates are counted, and the first snapshot is compared with an empty baseline.
    Spark prunes the diff from the plan if the caller selects only row counts and amounts.
    """
    snapshot_ids = range(1, len(snapshots) + 1)
    # Use integer table IDs, since a table name would take more task memory than a row's digest.
    table_ids = {
        name: index for index, name in enumerate(sorted(set().union(*snapshots)))
    }
    hashed_snapshots = (
        union_with_labels(
            "table_no",
            {table_ids[name]: _compute_row_hashes(df) for name, df in snapshot.items()},
        )
        for snapshot in snapshots
    )
    row_hashes = union_with_labels(
        "moment", dict(zip(snapshot_ids, hashed_snapshots, strict=True))
    )
    table_totals = row_hashes.groupBy("moment", "table_no").agg(
        F.count("*").alias("row_count"),
        F.sum("amount").cast("decimal(31,2)").alias("amount"),
    )
    spine_rows = [
        (snapshot_id, table_ids[name], name)
        for snapshot_id in snapshot_ids
        for name in snapshots[0]
    ]
    spine_df = create_literal_df(
        row_hashes.sparkSession,
        spine_rows,
        "moment int, table_no int, table_name string",
    )
    join_keys = ["moment", "table_no"]
    count_columns = ["row_count", "rows_added", "rows_removed"]
    joined = spine_df.join(table_totals, join_keys, "left").join(
        _diff_snapshots(row_hashes, len(snapshots)), join_keys, "left"
    )
    return joined.select("moment", "table_name", *count_columns, "amount").fillna(
        0, count_columns
    )


def _diff_snapshots(row_hashes: DataFrame, num_snapshots: int) -> DataFrame:
    """Count rows added and removed, running a row-level diff only for days that need it.

    A day with matching checksums in consecutive snapshots is unchanged. A day present in only
    one of them was added or removed in full.
    """
    # Each row has weight +1 in its own snapshot and -1 in the next.
    weight = F.col("weight")
    day_keys = ["moment", "table_no", "day"]
    weighted_rows = row_hashes.withColumn("weight", F.explode(F.lit([1, -1])))
    weighted_rows = weighted_rows.withColumn(
        "moment", F.col("moment") + (weight < 0).cast("int")
    )
    weighted_rows = weighted_rows.filter(F.col("moment") <= num_snapshots)
    high_differs, low_differs = (
        F.sum(F.col(digest_column).cast("decimal(20,0)") * weight) != 0
        for digest_column in DIGEST_COLUMNS
    )
    daily_diffs = weighted_rows.groupBy(*day_keys).agg(
        F.sum(weight).alias("net"),
        (F.min(weight) != F.max(weight)).alias("in_both"),
        (high_differs | low_differs).alias("differs"),
    )
    # Safe to broadcast: the size depends on the number of calendar days, not the row count.
    changed_days = F.broadcast(
        daily_diffs.filter("in_both AND (differs OR net != 0)").select(*day_keys)
    )
    row_diffs = _compute_net_row_weights(
        weighted_rows.join(changed_days, day_keys), num_snapshots
    )
    net_changes = union_by_name(
        df.select(*day_keys[:2], "net")
        for df in (row_diffs, daily_diffs.filter("NOT in_both"))
    )
    return net_changes.groupBy(*day_keys[:2]).agg(
        _sum_positive(F.col("net")).alias("rows_added"),
        _sum_positive(-F.col("net")).alias("rows_removed"),
    )


def _compute_net_row_weights(weighted_rows: DataFrame, num_snapshots: int) -> DataFrame:
    """Compute the ``net`` weight of each distinct row per snapshot, omitting zero weights.

    Snapshots are pivoted into columns, so a task holds each row once even though it contributes
    to two snapshots.
    """
    snapshot_ids = range(1, num_snapshots + 1)
    net_exprs = [
        F.sum(F.when(F.col("moment") == n, F.col("weight"))).alias(str(n))
        for n in snapshot_ids
    ]
    pivoted = (
        weighted_rows.groupBy("table_no", *DIGEST_COLUMNS)
        .agg(*net_exprs)
        .drop(*DIGEST_COLUMNS)
    )
    net_weights = pivoted.unpivot("table_no", None, "moment", "net").filter("net != 0")
    return net_weights.withColumn("moment", F.col("moment").cast("int"))


def _compute_row_hashes(df: DataFrame) -> DataFrame:
    """Return each row's digest, amount and the epoch day of its first timestamp column."""
    amount_sql = next((name for name in AMOUNT_COLUMNS if name in df.columns), "NULL")
    timestamp_sql = next(
        (f"`{name}`" for name, dtype in df.dtypes if dtype == "timestamp"), "NULL"
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"isnull(`{name}`), `{name}`" for name in df.columns)
    return df.selectExpr(
        *(
            f"xxhash64('{digest_column}', {hash_inputs}) AS {digest_column}"
            for digest_column in DIGEST_COLUMNS
        ),
        f"CAST({amount_sql} AS decimal(21,2)) AS amount",
        f"coalesce(unix_seconds({timestamp_sql}) DIV 86400, 0) AS day",
    )


def _sum_positive(column: Column) -> Column:
    return F.sum(F.greatest(column, F.lit(0)))
