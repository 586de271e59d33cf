"""Sales metrics that cannot be rolled up from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import line_amount
from cartlake.functions.sketches import distinct_sketch
from cartlake.functions.times import elapsed_seconds, month_start
from cartlake.operators.joins import skew_safe_join
from cartlake.plans.gold.kpis import filter_sales
from cartlake.plans.silver.tables import Tables

# Aggregation levels of the month and channel cube, indexed by grouping ID.
AGGREGATION_GRAINS = ["month_channel", "month", "channel", "all"]

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def revenue_by_category(tables: Tables) -> DataFrame:
    """Aggregate orders, products, units and line item revenue per month and product category.

    Orders are deduplicated to one date per ID first, so duplicate IDs cannot fan out the join.
    """
    order_months = (
        filter_sales(tables.silver("orders"))
        .groupBy("order_id")
        .agg(month_start(F.min("order_date")).alias("period_month"))
    )
    categories = tables.silver("products").select("sku", "category")
    items_with_category = skew_safe_join(
        tables.silver("order_items_clean"), categories, "sku"
    )
    line_items = skew_safe_join(items_with_category, order_months, "order_id")
    return line_items.groupBy("period_month", "category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("sku").alias("product_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("line_revenue"),
    )


def distinct_buyers(tables: Tables) -> DataFrame:
    """Count sales and estimate distinct buyers at each level of a month and channel cube.

    HLL sketches are built once, then merged for the totals to avoid rescanning the orders.
    """
    base_aggregates = (
        filter_sales(tables.silver("orders"))
        .groupBy(month_start("order_date").alias("period_month"), "channel")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch(F.col("user_id")).alias("buyers"),
        )
    )
    cube_df = base_aggregates.cube("period_month", "channel").agg(
        F.get(F.lit(AGGREGATION_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return cube_df.select(
        "grain", "period_month", "channel", "order_count", "approx_buyers"
    )


def cycle_time_percentiles(tables: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery times in seconds, per month and channel."""
    delivered_orders = tables.silver("orders").filter("status = 'delivered'")
    cycle_times = delivered_orders.withColumn(
        "cycle", elapsed_seconds("order_date", "updated_at")
    )
    quantiles = F.percentile_approx(
        "cycle", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        cycle_times.dropna(subset="cycle")
        .groupBy(month_start("order_date").alias("period_month"), "channel")
        .agg(
            F.count("*").alias("delivered_orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
