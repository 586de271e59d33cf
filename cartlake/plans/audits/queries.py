"""Run the audits using an archive's raw inputs as the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import ENTITIES
from cartlake.plans.audits import (
    amounts,
    cursors,
    payment_log,
    profile,
    releases,
    row_flow,
)
from cartlake.plans.audits.snapshot_lag import sales_held_back
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import HALF_YEARLY_RUNS, Archive
from cartlake.storage.lake import SILVER, Lake, drop_run_timestamps
from cartlake.storage.scratch import checkpoint_reliably

CANDIDATE_LOOKBACK_DAYS = (1, 7, 30, 90)


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superseded, dropped, orphaned, fanned-out and published bronze rows per entity."""
    return row_flow.reconcile_rows(_materialize_parent_ids(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rejected rows in all nine quarantine tables by reason."""
    return row_flow.summarise_quarantine(_materialize_parent_ids(spark, data_dir))


def silent_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rows dropped from silver without a quarantine record."""
    tables = DerivedTables.of_archive(spark, data_dir)
    return drop_run_timestamps(
        row_flow.publish_silent_drops(Lake.scratch(spark), tables)
    )


def orphan_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why orphaned line items, payment events and tickets have no published order."""
    return row_flow.orphan_causes(DerivedTables.of_archive(spark, data_dir))


def repeated_order_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate published order IDs and the extra child rows caused by join fan-out."""
    return row_flow.repeated_order_ids(DerivedTables.of_archive(spark, data_dir))


def ticket_ownership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published tickets that reference another customer's order."""
    return row_flow.misattributed_tickets(DerivedTables.of_archive(spark, data_dir))


def quarantine_release_payments(
    spark: SparkSession, data_dir: str, first_refresh: datetime = HALF_YEARLY_RUNS[-1]
) -> DataFrame:
    """Return payment events quarantined by one refresh and whether the next releases them."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    releases.refresh_payments(lake, DerivedTables(archive.as_of(first_refresh).read))
    return releases.release_payments(lake, DerivedTables(archive.read))


def cursor_missed_rows(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = HALF_YEARLY_RUNS
) -> DataFrame:
    """Count rows that strict-cursor loads miss due to late arrival or a tied or null cursor."""
    return cursors.missed_rows(Archive(spark, data_dir), run_times)


def cursor_lookback_gains(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = HALF_YEARLY_RUNS,
    lookback_days: Sequence[int] = CANDIDATE_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the rows missed by strict cursors that each candidate lookback window would recover."""
    return cursors.count_lookback_recoveries(
        Archive(spark, data_dir), run_times, lookback_days
    )


def snapshot_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales quarantined until the next daily snapshot adds their new customer."""
    return sales_held_back(DerivedTables.of_archive(spark, data_dir))


def order_items_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published order's total with the sum of its published line items."""
    return amounts.reconcile_lines(DerivedTables.of_archive(spark, data_dir))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount due on each published order with the amount collected."""
    return amounts.reconcile_payments(DerivedTables.of_archive(spark, data_dir))


def payment_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment events whose previous status does not match the preceding event's new status."""
    return payment_log.broken_transitions(DerivedTables.of_archive(spark, data_dir))


def payment_rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment rejections where the customer has five or more in the trailing hour."""
    return payment_log.rejection_bursts(DerivedTables.of_archive(spark, data_dir))


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, padded value and approximate distinct counts for every bronze column."""
    return profile.profile_bronze(DerivedTables.of_archive(spark, data_dir))


def approx_hot_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up roughly 1% or more of a bronze foreign key column."""
    return profile.hot_foreign_keys(DerivedTables.of_archive(spark, data_dir))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw country and channel values and whether the silver alias maps cover them."""
    return profile.category_spellings(DerivedTables.of_archive(spark, data_dir))


def _materialize_parent_ids(spark: SparkSession, data_dir: str) -> DerivedTables:
    """Return tables with checkpointed, ID-only parents, for audits that check many child tables."""
    tables = DerivedTables.of_archive(spark, data_dir)
    for parent in ("customers", "orders"):
        parent_ids = tables.silver(parent).select(ENTITIES[parent].id_column)
        tables.use(SILVER, parent, checkpoint_reliably(parent_ids))
    return tables
