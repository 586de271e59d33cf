"""Incrementally update the three order KPIs from the silver order and customer change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.operators.changes import WEIGHT, compute_net_weights, with_change_weights
from cartlake.operators.joins import skew_safe_join, split_by_bloom_filter
from cartlake.plans.gold import running
from cartlake.plans.gold.job import ORDER_HEALTH_TABLE, REVENUE_TABLE, SEGMENT_TABLE
from cartlake.plans.silver.incremental import BatchContext
from cartlake.storage.lake import GOLD, SILVER
from cartlake.storage.scratch import landed

CUSTOMER_COLUMNS = ("user_id", "country", "segment")
SALE_COLUMNS = ("user_id", "order_date", "channel", "status", "total")


def update_gold(context: BatchContext) -> None:
    """Update the KPI groups affected by a batch that has already been applied to silver.

    Changed orders are first attributed to the customer's previous country and segment. If either
    attribute changed, the customer's orders are then moved from the old group to the new one.
    """
    lake = context.lake
    order_changes = with_change_weights(context.changes(SILVER, "orders"))
    customer_changes = compute_net_weights(
        with_change_weights(context.changes(SILVER, "customers")), CUSTOMER_COLUMNS
    )

    def read_current(
        name: str, columns: tuple[str, ...], users: DataFrame
    ) -> DataFrame:
        # Bloom filter false positives are dropped by the subsequent join.
        candidates, _ = split_by_bloom_filter(
            lake.read(SILVER, name).select(*columns), users, ["user_id"]
        )
        return candidates.withColumn(WEIGHT, F.lit(1))

    if context.batch_no == 1:
        # On the initial load, all customers and orders are new, so there is nothing to reassign.
        sales = _join_weighted_customers(order_changes, customer_changes)
    else:
        reversals = customer_changes.withColumn(WEIGHT, -F.col(WEIGHT))
        order_deltas = _join_weighted_customers(
            order_changes,
            read_current("customers", CUSTOMER_COLUMNS, order_changes).unionByName(
                reversals
            ),
        )
        sales = order_deltas.unionByName(
            _join_weighted_customers(
                read_current("orders", SALE_COLUMNS, customer_changes), customer_changes
            )
        )
    with landed(
        lake.spark, running.preaggregate_revenue_deltas(sales)
    ) as revenue_deltas:
        updates = {
            REVENUE_TABLE: (running.WEEKLY_REVENUE, revenue_deltas),
            ORDER_HEALTH_TABLE: (
                running.ORDER_HEALTH,
                running.compute_health_deltas(order_changes),
            ),
            SEGMENT_TABLE: (
                running.SEGMENT_VALUE,
                running.compute_segment_deltas(revenue_deltas, customer_changes),
            ),
        }

        def update_table(name: str) -> None:
            kpi, deltas = updates[name]
            if context.is_due(table := lake.table(GOLD, name, kpi.periods)):
                kpi.add(table, deltas, context.run_time, context.state)

        run_concurrently(lake.spark, update_table, list(updates))


def _join_weighted_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    deltas = running.compute_revenue_deltas(orders.select(*SALE_COLUMNS, WEIGHT))
    joined = skew_safe_join(
        deltas, customers.withColumnRenamed(WEIGHT, "buyer_weight"), "user_id"
    )
    return joined.withColumn(WEIGHT, F.col(WEIGHT) * F.col("buyer_weight")).drop(
        "buyer_weight"
    )
