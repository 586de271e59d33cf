"""Change data feed for clean orders, so downstream consumers can avoid a full table scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cartlake.functions.times import now
from cartlake.operators.changes import build_change_feed
from cartlake.plans.silver.cleaning import ORDERS
from cartlake.storage.lake import SILVER, Lake

ORDER_CHANGES_TABLE = "orders_changes"


def publish_order_changes(
    lake: Lake,
    old_bronze: DataFrame,
    new_bronze: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish and return the changes to clean orders between two bronze snapshots.

    Orders are matched on ``source_row_id``. An order whose ``order_id`` becomes null is a delete.
    """
    feed = build_change_feed(
        ORDERS.clean(old_bronze), ORDERS.clean(new_bronze), [ORDERS.key]
    )
    return lake.publish(SILVER, ORDER_CHANGES_TABLE, feed, run_time or now())
