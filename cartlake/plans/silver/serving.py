"""Publish serving copies of silver tables, partitioned or clustered for their access patterns.

Serving is a separate layer so that the hourly silver job avoids a shuffle for data layout and
every table has a single writer.
"""

from __future__ import annotations

from cartlake.concurrency import run_concurrently
from cartlake.plans.silver.tables import Tables
from cartlake.storage.lake import SERVING, Lake
from cartlake.storage.layout import TimePartitioning, cluster_by_keys

# Date columns used to partition the tables that are queried by time range.
PARTITION_DATE_COLUMNS = {"orders": "order_date", "order_items": "created_at"}

# Lookup keys used to sort those tables within each monthly partition.
PARTITION_SORT_KEYS = {"orders": "user_id", "order_items": "sku"}

# Clustering columns that co-locate related rows in the tables that are queried by key.
CLUSTER_KEYS = {
    "customers": ("user_id",),
    "products": ("sku",),
    "payments": ("order_id", "event_timestamp"),
    "support_tickets": ("order_id", "created_at"),
}


def publish_by_month(lake: Lake, tables: Tables, num_files: int | None = None) -> None:
    """Overwrite the serving orders and order items, partitioned by month and clustered by key."""

    def publish(name: str) -> None:
        partitioning = TimePartitioning(PARTITION_DATE_COLUMNS[name])
        df = partitioning.tagged(tables.silver(name))
        sort_columns = [partitioning.name, PARTITION_SORT_KEYS[name]]
        lake.table(SERVING, name, partitioning).replace(
            cluster_by_keys(df, sort_columns, num_files)
        )

    run_concurrently(lake.spark, publish, list(PARTITION_DATE_COLUMNS))


def publish_clustered(lake: Lake, tables: Tables, num_files: int | None = None) -> None:
    """Overwrite the unpartitioned serving tables, clustered so each file has a narrow key range."""

    def publish(name: str) -> None:
        lake.table(SERVING, name).replace(
            cluster_by_keys(tables.silver(name), CLUSTER_KEYS[name], num_files)
        )

    run_concurrently(lake.spark, publish, list(CLUSTER_KEYS))
