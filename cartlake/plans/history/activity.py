"""Point-in-time metrics on a customer's orders and tickets as of each order they placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import zero_if_null
from cartlake.operators.joins import skew_safe_join, semi_join_parent
from cartlake.operators.sequence import find_hot_keys, with_preceding_aggregates
from cartlake.plans.silver.cleaning import ORDERS
from cartlake.plans.silver.tables import Tables

ORDER_COLUMNS = ("source_row_id", "order_id", "user_id", "order_date")
MEASURES = {
    "prior_orders": "bigint",
    "prior_cancelled": "bigint",
    "prior_revenue": "decimal(20,2)",
    "open_tickets": "bigint",
}


def orders_with_customer_activity(tables: Tables) -> DataFrame:
    """Return each published order with the customer's prior orders and open tickets at order time.

    Each order or ticket version is added to the customer's running totals at ``valid_from`` and
    subtracted at ``valid_to``. An order gets the totals just before its ``order_date``, minus its
    own contribution. This avoids a self-join to earlier orders and prevents future data leakage.
    """
    clean_orders = ORDERS.clean(tables.bronze("orders"))
    orders = semi_join_parent(
        clean_orders, tables.silver("customers"), "user_id"
    ).select(*ORDER_COLUMNS)
    status = F.col("status")
    order_versions = _with_contributions(
        tables.history("orders")[0].dropna(subset="order_id"),
        prior_orders=F.lit(1),
        prior_cancelled=(status == "cancelled").cast("int"),
        prior_revenue=F.when(status != "cancelled", F.col("total")),
    )
    tickets = tables.history("support_tickets")[0].withColumnRenamed(
        "customer_id", "user_id"
    )
    open_ticket_versions = _with_contributions(
        tickets.filter(status.isin("open", "in_progress")), open_tickets=F.lit(1)
    )
    timeline = _with_own_contribution(orders, order_versions).withColumn(
        "at", F.col("order_date")
    )
    for versions in (order_versions, open_ticket_versions):
        timeline = timeline.unionByName(
            _to_delta_events(versions), allowMissingColumns=True
        )

    is_delta = F.col("step").isNotNull()
    hot_keys = {
        *find_hot_keys(tables.bronze("orders"), "user_id"),
        *find_hot_keys(tables.bronze("support_tickets"), "customer_id"),
    }
    deltas = {name: F.col("step")[name] for name in MEASURES}
    running_totals = with_preceding_aggregates(
        timeline, "user_id", ["at", is_delta], totals=deltas, hot=hot_keys
    )
    prior_measures = [
        (F.col(name).cast(dtype) - zero_if_null(F.col("own")[name]))
        .cast(dtype)
        .alias(name)
        for name, dtype in MEASURES.items()
    ]
    return running_totals.filter(~is_delta).select(*ORDER_COLUMNS, *prior_measures)


def _with_contributions(versions: DataFrame, **measures: Column) -> DataFrame:
    fields = [
        zero_if_null(measures.get(name, F.lit(0))).cast(dtype).alias(name)
        for name, dtype in MEASURES.items()
    ]
    return versions.dropna(subset="user_id").withColumn("part", F.struct(*fields))


def _to_delta_events(versions: DataFrame) -> DataFrame:
    def build_event(time_column: str, delta: Column) -> Column:
        return F.struct(F.col(time_column).alias("at"), delta.alias("step"))

    reversal = F.struct(*((-F.col("part")[name]).alias(name) for name in MEASURES))
    events = F.array(
        build_event("valid_from", F.col("part")), build_event("valid_to", reversal)
    )
    return versions.select("user_id", F.inline(events)).dropna(subset="at")


def _with_own_contribution(orders: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Add ``own``, the order's existing contribution to the totals if its date was moved later."""
    versions = order_versions.select(
        "source_row_id", "user_id", "valid_from", "valid_to", "part"
    )
    prior_versions = skew_safe_join(
        versions, orders, ["source_row_id", "user_id"]
    ).filter("valid_from < order_date AND (valid_to IS NULL OR order_date <= valid_to)")
    return orders.join(
        prior_versions.selectExpr("source_row_id", "part AS own"),
        "source_row_id",
        "left",
    )
