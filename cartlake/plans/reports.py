"""Registry of the reports that can run on a lake's stored tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartlake.plans.analytics import customers, funnel, purchasing, sales
from cartlake.plans.audits import amounts, payment_log, profile, row_flow, snapshot_lag
from cartlake.plans.bronze import erp
from cartlake.plans.bronze.deletions import read_removals
from cartlake.plans.bronze.ingest import read_load_history
from cartlake.plans.gold import dashboard
from cartlake.plans.gold.job import ORDER_HEALTH_TABLE, REVENUE_TABLE
from cartlake.plans.history import activity, point_in_time
from cartlake.plans.history import reports as history
from cartlake.plans.silver.job import read_rule_counts
from cartlake.plans.silver.tables import StoredTables, Tables
from cartlake.storage.lake import BRONZE, GOLD, REPORTS, SILVER, Lake
from cartlake.streaming.clickstream import EVENTS_TABLE

Report = Callable[[Lake], DataFrame]


def _make_multi_table_report(report: Callable[[Tables], DataFrame]) -> Report:
    return lambda lake: report(StoredTables(lake))


def _make_single_table_report(
    report: Callable[[DataFrame], DataFrame], layer: str, table_name: str
) -> Report:
    return lambda lake: report(lake.read(layer, table_name))


def _build_vendor_purchases_report(lake: Lake) -> DataFrame:
    vendors = lake.read(BRONZE, erp.VENDORS_TABLE)
    products = lake.read(SILVER, "products")
    return purchasing.purchases_by_vendor(
        erp.read_purchase_orders(lake), vendors, products
    )


LAKE_REPORTS: dict[str, Report] = {
    "revenue_by_channel": _make_single_table_report(
        dashboard.monthly_revenue_by_channel, GOLD, REVENUE_TABLE
    ),
    "revenue_by_country": _make_single_table_report(
        dashboard.revenue_by_country, GOLD, REVENUE_TABLE
    ),
    "cancellation_trend": _make_single_table_report(
        dashboard.cancellation_trend, GOLD, ORDER_HEALTH_TABLE
    ),
    "cycle_time_trend": _make_single_table_report(
        dashboard.cycle_time_trend, GOLD, ORDER_HEALTH_TABLE
    ),
    "revenue_by_category": _make_multi_table_report(sales.revenue_by_category),
    "distinct_buyers": _make_multi_table_report(sales.distinct_buyers),
    "cycle_time_percentiles": _make_multi_table_report(sales.cycle_time_percentiles),
    "customer_value": _make_multi_table_report(customers.ranked_lifetime_value),
    "cohort_retention": _make_multi_table_report(customers.cohort_retention),
    "identity_groups": _make_multi_table_report(customers.identity_groups),
    "app_funnel": _make_single_table_report(funnel.daily_funnel, BRONZE, EVENTS_TABLE),
    "vendor_purchases": _build_vendor_purchases_report,
    "orders_with_customer_state": _make_multi_table_report(
        point_in_time.orders_with_customer_state
    ),
    "payments_with_order_state": _make_multi_table_report(
        point_in_time.payments_with_order_state
    ),
    "orders_with_customer_activity": _make_multi_table_report(
        activity.orders_with_customer_activity
    ),
    "time_in_status": _make_multi_table_report(history.time_in_status),
    "status_transitions": _make_multi_table_report(history.status_transitions),
    "segment_transitions": _make_multi_table_report(history.segment_transitions),
    "ticket_service_levels": _make_multi_table_report(history.ticket_service_levels),
    "load_history": read_load_history,
    "removal_history": read_removals,
    "rule_counts": read_rule_counts,
    "row_reconciliation": _make_multi_table_report(row_flow.reconcile_rows),
    "quarantine_summary": _make_multi_table_report(row_flow.summarise_quarantine),
    "silent_drops": _make_multi_table_report(row_flow.silent_drops),
    "orphan_causes": _make_multi_table_report(row_flow.orphan_causes),
    "repeated_order_ids": _make_multi_table_report(row_flow.repeated_order_ids),
    "misattributed_tickets": _make_multi_table_report(row_flow.misattributed_tickets),
    "sales_held_back": _make_multi_table_report(snapshot_lag.sales_held_back),
    "line_reconciliation": _make_multi_table_report(amounts.reconcile_lines),
    "payment_reconciliation": _make_multi_table_report(amounts.reconcile_payments),
    "broken_transitions": _make_multi_table_report(payment_log.broken_transitions),
    "rejection_bursts": _make_multi_table_report(payment_log.rejection_bursts),
    "bronze_profile": _make_multi_table_report(profile.profile_bronze),
    "hot_foreign_keys": _make_multi_table_report(profile.hot_foreign_keys),
    "category_spellings": _make_multi_table_report(profile.category_spellings),
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Run a report, overwrite its table in the reports layer and return the stored rows."""
    table = lake.table(REPORTS, name)
    table.replace(LAKE_REPORTS[name](lake))
    return table.read()
