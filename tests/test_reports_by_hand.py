"""Tests for audit and analytics reports against hand-computed results. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from cartlake.entities import ENTITIES, PAYMENTS
from cartlake.functions.times import utc
from cartlake.plans.analytics import customers, funnel, purchasing, sales
from cartlake.plans.audits import (
    amounts,
    cursors,
    payment_log,
    profile,
    releases,
    row_flow,
)
from cartlake.plans.audits.snapshot_lag import sales_held_back
from cartlake.plans.bronze.specs import PAYMENTS_LOAD
from cartlake.plans.history import reports
from cartlake.plans.history.activity import MEASURES, orders_with_customer_activity
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import Archive, get_arrival_schema
from tests.small_shop import MONDAY, SHOP, SUNDAY, TUESDAY
from tests.support import at, make_df, rows

JANUARY = at("2026-01-01")


@pytest.fixture
def shop(spark):
    """Return a factory for the sample shop's tables, with optional per-entity row overrides."""

    def build_tables(**overrides):
        records = {**SHOP, **overrides}
        return DerivedTables(
            lambda name: make_df(spark, ENTITIES[name].schema, records[name])
        )

    return build_tables


def version(row_id, status, updated_at, total="1.00", placed=SUNDAY, user="ana"):
    return row_id, f"o{row_id}", user, placed, "web", status, total, updated_at


def test_row_reconciliation_accounts_for_every_bronze_row(shop):
    assert rows(row_flow.reconcile_rows(shop())) == [
        ("customers", 4, 1, 1, 0, 0, 2),
        ("order_items", 5, 0, 1, 2, 1, 3),
        ("orders", 9, 2, 1, 1, 0, 5),
        ("payments", 6, 2, 0, 1, 2, 5),
        ("products", 4, 1, 2, 0, 0, 1),
        ("support_tickets", 2, 0, 0, 1, 0, 1),
    ]


def test_quarantine_percentage_is_relative_to_entity_raw_row_count(shop):
    summary = row_flow.summarise_quarantine(shop())
    assert rows(summary, "table_name", "row_count", "share_pct") == [
        ("quarantine_customers", 1, 25),
        ("quarantine_customers", 1, 25),
        ("quarantine_order_items_invalid_fk", 1, 20),
        ("quarantine_order_items_invalid_values", 1, 20),
        ("quarantine_orders_invalid_fk", 1, Decimal("11.11")),
        ("quarantine_orders_null_id", 1, Decimal("11.11")),
        ("quarantine_payments_invalid_fk", 1, Decimal("16.67")),
        ("quarantine_products", 1, 25),
        ("quarantine_support_tickets_invalid_customer_fk", 1, 50),
        ("quarantine_support_tickets_invalid_order_fk", 1, 50),
    ]


def test_silent_drops_reports_rows_dropped_without_quarantine(shop):
    assert rows(
        row_flow.silent_drops(shop(support_tickets=[{"order_id": "sold"}] * 2))
    ) == [
        ("order_items", "unknown_sku", "unlisted", "sold"),
        ("payments", "null_id", None, "sold"),
        ("products", "null_value", "unpriced", None),
        *[("support_tickets", "null_id", None, "sold")] * 2,
    ]


def test_each_orphan_has_one_root_cause(shop):
    orphans = [{"event_id": event_id, "order_id": "SOLD"} for event_id in ("x", "y")]
    assert rows(row_flow.orphan_causes(shop(payments=SHOP["payments"] + orphans))) == [
        ("order_items", "customer_rejected", 1, 1),
        ("payments", "id_superseded", 1, 1),
        ("payments", "never_seen", 2, 1),
        ("support_tickets", "null_reference", 1, 0),
    ]


def test_duplicate_order_id_is_reported_with_join_fanout(shop):
    assert rows(row_flow.repeated_order_ids(shop())) == [
        ("twice", 2, Decimal("0.03"), 1, 2, 0)
    ]


def test_detects_ticket_referencing_another_customers_order(shop):
    valid_ticket = {"ticket_id": "own", "order_id": "twice", "customer_id": "ana"}
    tables = shop(support_tickets=[*SHOP["support_tickets"], valid_ticket])
    assert rows(row_flow.misattributed_tickets(tables)) == [
        ("asked", "sold", "ben", None, None)
    ]


def test_late_arriving_order_releases_quarantined_payments(shop, lake):
    releases.refresh_payments(lake, shop(orders=SHOP["orders"][:2]))
    report = releases.release_payments(lake, shop())
    assert rows(report, "event_id", "is_released") == [
        (None, True),
        ("e2", True),
        ("e3", False),
    ]


def test_cursor_misses_late_tied_and_null_timestamps_and_lookback_recovers_some(
    spark, tmp_path
):
    records = [("a", SUNDAY, SUNDAY), ("a", SUNDAY, TUESDAY), ("new", TUESDAY, TUESDAY)]
    records += [("late", "2026-01-01", TUESDAY)] * 2 + [("undated", None, TUESDAY)]
    events = [
        dict(zip(("event_id", "event_timestamp", "arrived_at"), row)) for row in records
    ]
    arrivals = make_df(spark, get_arrival_schema(PAYMENTS), events)
    arrivals.write.parquet(f"{tmp_path}/raw_payments.parquet")
    archive = Archive(spark, str(tmp_path))
    run_times = [utc(MONDAY)]
    assert rows(cursors.missed_rows(archive, run_times, [PAYMENTS_LOAD])) == [
        ("payments", "equal_cursor", 1, 0),
        ("payments", "late", 2, 1),
        ("payments", "null_cursor", 1, 1),
    ]
    recoveries = cursors.count_lookback_recoveries(
        archive, run_times, [3, 4], [PAYMENTS_LOAD]
    )
    assert rows(recoveries) == [("payments", 3, 1, 3), ("payments", 4, 3, 1)]


def test_order_total_reconciliation_counts_each_line_item_once(shop):
    assert rows(amounts.reconcile_lines(shop())) == [
        ("sold", 10, 1, 10, 0, "match"),
        ("twice", Decimal("0.01"), 1, 5, Decimal("-4.99"), "mismatch"),
        ("twice", Decimal("0.02"), 1, 5, Decimal("-4.98"), "mismatch"),
        ("unclear", 99, 0, 0, 99, "no_lines"),
        ("undone", 99, 0, 0, 99, "no_lines"),
    ]


def test_refunded_order_is_underpaid_and_cancelled_order_is_settled(shop):
    assert rows(
        amounts.reconcile_payments(shop()), "order_id", "collected", "due", "outcome"
    ) == [
        ("sold", 10, 10, "settled"),
        ("twice", 0, Decimal("0.01"), "underpaid"),
        ("twice", 0, Decimal("0.02"), "underpaid"),
        ("unclear", 0, 99, "underpaid"),
        ("undone", 0, 0, "settled"),
    ]


def test_missing_payment_event_is_reported_as_broken_transition(shop):
    events = [
        ("1", "p", "sold", None, None, None, "pending", SUNDAY),
        ("3", "p", "sold", None, None, "approved", "refunded", TUESDAY),
        ("4", "q", "sold", None, None, None, "pending", MONDAY),
        ("5", "q", "sold", None, None, "pending", "approved", MONDAY),
    ]
    broken_df = payment_log.broken_transitions(shop(payments=events))
    assert rows(broken_df) == [
        ("p", 2, "3", at(TUESDAY), "approved", "pending", "refunded")
    ]


def test_fifth_rejection_within_one_hour_is_flagged_as_burst(shop):
    times = ("10:00:00", "10:00:00", "10:30:00", "10:45:00", "11:00:00", "11:00:01")
    events = [
        (str(n), "p", "twice", None, None, None, "rejected", f"{MONDAY} {time}")
        for n, time in enumerate(times)
    ]
    bursts = payment_log.rejection_bursts(shop(payments=events))
    assert rows(bursts) == [("ana", "4", "twice", at(f"{MONDAY} 11:00"), 5)]


def test_duplicate_order_id_does_not_double_count_category_revenue(shop):
    assert rows(sales.revenue_by_category(shop())) == [(JANUARY, None, 2, 1, 3, 15)]


def test_vendor_summary_counts_unreceived_lines_as_outstanding(spark, shop):
    schema = "po_number int, vendor_id bigint, sku string, quantity int, unit_cost decimal(10,2)"
    lines = [(1, 7, "mug", 2, "3.00", "received"), (1, 7, "relisted", 1, "4.00", None)]
    lines = make_df(
        spark,
        f"{schema}, status string",
        [*lines, (2, None, None, None, "9.00", "new")],
    )
    vendors = make_df(
        spark, "vendor_id bigint, vendor_name string", [(7, "Loza"), (8, "Idle")]
    )
    summary = purchasing.purchases_by_vendor(lines, vendors, shop().silver("products"))
    assert rows(summary) == [
        (None, False, None, 1, 1, 1, 0, 0),
        (7, True, "Loza", 1, 2, 1, 10, 4),
    ]


def test_funnel_requires_session_steps_in_order(spark):
    steps = list(funnel.PURCHASE_STEPS)
    events = [("whole", step, SUNDAY if step == steps[0] else MONDAY) for step in steps]
    events += [("backwards", steps[0], MONDAY), ("backwards", steps[1], SUNDAY)]
    events += [("skips", step, MONDAY) for step in steps if step != "checkout"]
    events += [("blind", steps[1], MONDAY)]
    clicks = make_df(
        spark, "session_id string, event_type string, event_timestamp timestamp", events
    )
    expected = [(date(2026, 1, 4), 1, 1, 1, 1), (date(2026, 1, 5), 2, 1, 0, 0)]
    assert rows(funnel.daily_funnel(clicks)) == expected


def test_status_interval_ends_only_when_status_changes(shop):
    orders = [version(1, "pending", SUNDAY), version(1, "PENDING", MONDAY)]
    orders += [version(1, "shipped", TUESDAY), version(2, "pending", SUNDAY)]
    tables = shop(
        orders=[*orders, version(2, "shipped", MONDAY), version(2, "pending", TUESDAY)]
    )
    assert rows(reports.time_in_status(tables)) == [
        ("pending", 2, 1, 3 * 86400, 2 * 86400, 36),
        ("shipped", 1, 1, 86400, 86400, 24),
    ]
    transitions = rows(reports.status_transitions(tables))
    assert transitions == [("pending", "shipped", 2, 36), ("shipped", "pending", 1, 24)]


def test_segment_transitions_are_sequenced_by_change_time(shop):
    assert rows(reports.segment_transitions(shop())) == [
        (JANUARY, "vip", "nuevo", 1, 1)
    ]


def test_reopened_ticket_counts_as_both_open_and_resolved(shop):
    updates = [("a", "resolved", TUESDAY), ("a", "Open", "2026-02-01")]
    updates += [("b", "closed", "2026-01-08")]
    tickets = [
        (key, "twice", None, None, status, "ana", SUNDAY, t)
        for key, status, t in updates
    ]
    service_levels = reports.ticket_service_levels(shop(support_tickets=tickets))
    assert rows(service_levels) == [(JANUARY, 2, 1, 2, 1, 72)]


def test_category_spellings_lists_raw_and_normalised_values(shop):
    fax_order = {"source_row_id": 9, "channel": " Fax"}
    assert rows(
        profile.category_spellings(shop(orders=[*SHOP["orders"][:2], fax_order]))
    ) == [
        ("customers.country", "mx", "México", True, 1),
        ("orders.channel", " Fax", "fax", False, 1),
        ("orders.channel", "webb", "web", True, 2),
    ]


def test_signup_day_sale_is_delayed_by_snapshot_lag(shop):
    assert rows(sales_held_back(shop())) == [(JANUARY, 3, 1, Decimal("33.33"), 10)]


def test_cohort_is_assigned_by_first_non_cancelled_order(shop):
    orders = [
        version(1, "cancelled", SUNDAY, placed="2025-12-01"),
        version(2, "shipped", SUNDAY),
    ]
    orders += [
        version(3, "pending", SUNDAY, None, "2026-03-31"),
        version(4, "x", None, user="ben"),
    ]
    retention = customers.cohort_retention(shop(orders=orders))
    assert rows(retention) == [
        (JANUARY, 0, 2, 2, 100, 2, 2),
        (JANUARY, 2, 2, 1, 50, 1, None),
    ]


def test_customer_activity_is_point_in_time_correct(shop):
    orders = [
        version(1, "pending", SUNDAY, "10.00"),
        version(1, "cancelled", MONDAY, "10.00"),
    ]
    orders += [version(2, "pending", MONDAY, "4.00", MONDAY)]
    orders += [version(3, "x", SUNDAY, placed=TUESDAY)]
    updates = (("open", SUNDAY), ("closed", MONDAY))
    tickets = [
        ("t", None, None, None, status, "ana", SUNDAY, time) for status, time in updates
    ]
    activity = orders_with_customer_activity(
        shop(orders=orders, support_tickets=tickets)
    )
    expected = [("o1", 0, 0, 0, 0), ("o2", 2, 0, 11, 1), ("o3", 2, 1, 4, 0)]
    assert rows(activity, "order_id", *MEASURES) == expected
