"""The gold job. It only reads persisted silver tables, so it can be scheduled independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from cartlake.concurrency import run_concurrently
from cartlake.functions.times import now
from cartlake.plans.gold import kpis
from cartlake.plans.silver.tables import StoredTables
from cartlake.storage.lake import GOLD, Lake

REVENUE_TABLE = "revenue_by_period_channel_country"
ORDER_HEALTH_TABLE = "order_health"
SEGMENT_TABLE = "customer_value_by_segment"
PAYMENT_APPROVAL_TABLE = "payment_approval"

# Maps each gold table to its transformation and its silver input tables.
KPIS = {
    REVENUE_TABLE: (kpis.revenue_by_period_channel_country, ("orders", "customers")),
    ORDER_HEALTH_TABLE: (kpis.order_health, ("orders",)),
    SEGMENT_TABLE: (kpis.customer_value_by_segment, ("orders", "customers")),
    PAYMENT_APPROVAL_TABLE: (kpis.payment_approval, ("payments",)),
}

ORDER_KPIS = (REVENUE_TABLE, ORDER_HEALTH_TABLE, SEGMENT_TABLE)


def refresh_gold(
    lake: Lake,
    table_names: Sequence[str] = tuple(KPIS),
    run_time: datetime | None = None,
) -> None:
    """Rebuild the given gold tables from a single snapshot of each silver table."""
    run_time = run_time or now()
    tables = StoredTables(lake)
    results = {}
    for name in table_names:
        compute, inputs = KPIS[name]
        results[name] = compute(*map(tables.silver, inputs))
    run_concurrently(
        lake.spark,
        lambda name: lake.publish(GOLD, name, results[name], run_time),
        table_names,
    )
