"""Point-in-time joins of facts to their parent's history, preventing future data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.sequence import find_hot_keys
from cartlake.operators.temporal import VERSION, as_of_join, interval_join
from cartlake.plans.silver.tables import Tables

CUSTOMER_STATE_COLUMNS = ("segment", "country", "valid_from")


def with_customer_state(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the customer's segment and country as of each order's ``order_date``."""
    history, history_hot_keys = tables.history("customers")
    hot_keys = {*history_hot_keys, *find_hot_keys(tables.bronze("orders"), "user_id")}
    joined = as_of_join(
        orders, history, "user_id", "order_date", CUSTOMER_STATE_COLUMNS, hot_keys
    )
    return joined.select(*orders.columns, f"{VERSION}.*")


def orders_with_customer_state(tables: Tables) -> DataFrame:
    """Return each published order with the customer's segment and country at order time."""
    orders = tables.silver("orders").select(
        "order_id", "user_id", "order_date", "total"
    )
    return with_customer_state(orders, tables)


def payments_with_order_state(tables: Tables) -> DataFrame:
    """Return each clean payment event with the order's status and total at event time.

    If several source rows share the order ID at that time, the highest ``source_row_id`` is used.
    """
    events = tables.silver("payments_clean").select(
        "event_id", "order_id", "new_status", "event_timestamp"
    )
    history, _ = tables.history("orders")
    joined = interval_join(
        events,
        history,
        "order_id",
        "event_timestamp",
        "source_row_id",
        ["status", "total"],
    )
    version = F.col(VERSION)
    return joined.select(
        *events.columns,
        version.status.alias("order_status"),
        version.total.alias("order_total"),
        version.valid_from.alias("valid_from"),
    )
