"""Replay bronze loads from an archive, giving each run a point-in-time view of the source.

Each query loads into a new scratch lake in the shared directory and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.functions.times import utc
from cartlake.operators.merge import upsert
from cartlake.operators.rows import union_with_labels
from cartlake.plans.bronze import catalogue, specs
from cartlake.plans.bronze.ingest import load_tables, read_load_history
from cartlake.plans.bronze.specs import LoadSpec
from cartlake.sources.archive import CHANGE_TIME_COLUMNS, HALF_YEARLY_RUNS, Archive
from cartlake.storage.lake import BRONZE, QUARANTINE, Lake

YEAR_END_SNAPSHOT = (utc("2026-01-01"),)
LAST_MONTH_BATCH = (utc("2026-06-01"),)


def replay_loads(
    archive: Archive,
    load_specs: Sequence[LoadSpec],
    run_times: Sequence[datetime] = HALF_YEARLY_RUNS,
) -> Lake:
    """Return a new lake loaded as of each of ``run_times``, then from the current source state."""
    lake = Lake.scratch(archive.spark)
    for run_no, source in enumerate(archive.states(run_times), start=1):
        load_tables(lake, source, load_specs, run_no)
    return lake


def bronze_ingest_reference_data(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = YEAR_END_SNAPSHOT,
) -> DataFrame:
    """Snapshot customers and products and return table statistics after each run."""
    lake = Lake.scratch(spark)
    load_specs = specs.LOAD_GROUPS["reference_data"]

    def profile_table(name: str) -> DataFrame:
        key = F.col(ENTITIES[name].id_column)
        return lake.read(BRONZE, name).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.count_if(key.isNull()).alias("null_key_rows"),
            F.max(CHANGE_TIME_COLUMNS[name]).alias("latest_change"),
        )

    stats_by_run = {}
    archive = Archive(spark, data_dir, visible_from=CHANGE_TIME_COLUMNS)
    for run_no, source in enumerate(archive.states(run_times), start=1):
        table_names = [
            run.target_table for run in load_tables(lake, source, load_specs, run_no)
        ]
        stats_by_run[run_no] = union_with_labels(
            "table_name", {name: profile_table(name) for name in table_names}
        )
    return union_with_labels("run_no", stats_by_run)


def bronze_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load orders and order items in one job and return the current bronze orders."""
    lake = replay_loads(Archive(spark, data_dir), specs.LOAD_GROUPS["orders"])
    return lake.read(BRONZE, "orders")


def bronze_ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append order items by creation time, deduplicating on id."""
    return _replay_table_load(spark, data_dir, specs.ORDER_ITEMS_LOAD)


def bronze_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append payment events by event time, deduplicating replayed events."""
    return _replay_table_load(spark, data_dir, specs.PAYMENTS_LOAD)


def bronze_ingest_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert support tickets, keeping the latest version of each."""
    return _replay_table_load(spark, data_dir, specs.SUPPORT_TICKETS_LOAD)


def cursor_lookback_ingest(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Append payment events, using a lookback window to capture late-arriving events."""
    return _replay_table_load(
        spark, data_dir, replace(specs.PAYMENTS_LOAD, lookback=lookback)
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, row count and cursor range for each run of the four incremental loads."""
    history = read_load_history(
        replay_loads(Archive(spark, data_dir), specs.INCREMENTAL_LOADS)
    )
    cursors = [
        F.col(name).cast("timestamp") for name in ("cursor_before", "cursor_after")
    ]
    return history.select(
        "target_table", "run_no", "source_table", "rows_taken", *cursors
    )


def upsert_touched_months(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LAST_MONTH_BATCH
) -> DataFrame:
    """Upsert batches into month-partitioned orders and return each row with its partition month."""
    spec = specs.ORDERS_LOAD
    table = Lake.scratch(spark).table(BRONZE, spec.destination, spec.periods)
    for batch in Archive(spark, data_dir).batches(cutoffs):
        upsert(table, batch.read(spec.source), spec.keys, [spec.cursor])
    return table.read_with_period()


def csv_scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue CSV lines and return both the parsed rows and the malformed lines."""
    lake = Lake.scratch(spark)
    lines = Archive(spark, data_dir).delivery("product_csv_lines")
    catalogue.load_catalogue(lake, catalogue.filter_data_lines(lines))
    malformed_df = lake.read(QUARANTINE, catalogue.MALFORMED_LINES_TABLE)
    return lake.read(BRONZE, catalogue.CATALOGUE_TABLE).unionByName(
        malformed_df.select("file_name", "rejected_line"), allowMissingColumns=True
    )


def _replay_table_load(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    return replay_loads(Archive(spark, data_dir), [spec]).read(BRONZE, spec.destination)
