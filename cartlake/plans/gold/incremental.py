"""Maintain weekly revenue incrementally from order changes, without a full recompute.

The latest raw version of each order is stored with the country it is attributed to. Each batch
produces a change feed with the before and after images of its orders. The feed is persisted
first, then applied exactly once to both the orders table and the weekly aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import now
from cartlake.operators.changes import (
    build_change_feed,
    merge_changes,
    with_change_weights,
)
from cartlake.operators.dedupe import latest
from cartlake.operators.joins import skew_safe_join, semi_join_parent
from cartlake.operators.merge import BatchKeys
from cartlake.operators.projection import cast_columns
from cartlake.operators.quality import enforce_rules
from cartlake.plans.gold.running import (
    WEEKLY_REVENUE,
    compute_revenue_deltas,
    drop_state_columns,
)
from cartlake.plans.silver.cleaning import ORDERS
from cartlake.storage.lake import CHANGES, GOLD, SILVER, Lake
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table

COUNTED_ORDERS_TABLE = "orders_counted"
INCREMENTAL_REVENUE_TABLE = "revenue_incremental"


def apply_order_batch(
    lake: Lake, batch: DataFrame, customers: DataFrame, run_time: datetime | None = None
) -> None:
    """Apply a batch of raw order versions to the incremental revenue table.

    Orders with an unknown customer stay pending until the first batch in which that customer
    exists. Neither a failure between writes nor a replayed batch causes double counting.
    """
    run_time = run_time or now()
    orders = lake.table(SILVER, COUNTED_ORDERS_TABLE, TimePartitioning("counted_date"))
    feed = lake.table(CHANGES, COUNTED_ORDERS_TABLE)
    _apply_change_feed(lake, feed, orders, run_time)
    versions = cast_columns(batch, ORDERS.entity.types)
    if orders.exists:
        # Pending orders have a null counted_date, so only the null partition needs to be read.
        pending = orders.read([None]).filter("buyer IS NULL").select(versions.columns)
        versions = versions.unionByName(semi_join_parent(pending, customers, "user_id"))
    with landed(lake.spark, versions) as staged:
        feed.replace(_build_order_change_feed(orders, staged, customers))
    _apply_change_feed(lake, feed, orders, run_time)


def read_incremental_revenue(lake: Lake) -> DataFrame:
    """Read weekly revenue as of the last batch, with the same columns as a full refresh."""
    return drop_state_columns(lake.read(GOLD, INCREMENTAL_REVENUE_TABLE))


def _build_order_change_feed(
    orders: Table, versions: DataFrame, customers: DataFrame
) -> DataFrame:
    country_lookup = customers.select("user_id", F.struct("country").alias("buyer"))

    def with_country(df: DataFrame) -> DataFrame:
        counted_date = F.when(F.isnotnull("buyer"), F.col("order_date"))
        return skew_safe_join(df, country_lookup, "user_id", "left").withColumn(
            "counted_date", counted_date
        )

    keys = [ORDERS.key]
    before = with_country(versions).limit(0)
    if orders.exists:
        before = BatchKeys(versions, keys).within(orders.read())
    latest_versions = latest(
        before.select(versions.columns).union(versions), keys, ORDERS.newest
    )
    return build_change_feed(before, with_country(latest_versions), keys)


def _apply_change_feed(
    lake: Lake, feed: Table, orders: Table, run_time: datetime
) -> None:
    """Apply the stored feed to both tables, skipping any that already has this feed version."""
    revenue = lake.table(GOLD, INCREMENTAL_REVENUE_TABLE, WEEKLY_REVENUE.periods)
    state = {"feed_version": feed.version}
    if orders.state.get("feed_version", 0) < feed.version:
        merge_changes(orders, feed.read(), [ORDERS.key], state)
    if revenue.state.get("feed_version", 0) < feed.version:
        cleaned = enforce_rules(
            ORDERS.standardise(with_change_weights(feed.read())), ORDERS.rules
        )
        matched = cleaned.dropna(subset="buyer").select("*", "buyer.country")
        WEEKLY_REVENUE.add(revenue, compute_revenue_deltas(matched), run_time, state)
