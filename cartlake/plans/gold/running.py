"""KPI tables maintained incrementally by applying deltas instead of a full refresh.

Each change is an order or customer row with a ``weight`` of 1 (added) or -1 (removed). Alongside
its metrics, each table stores the running sums they derive from in state columns prefixed with an
underscore. Only the groups affected by a change are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import mean_amount, zero_if_null, percentage, ratio
from cartlake.functions.times import elapsed_hours, month_start, week_of
from cartlake.operators.changes import WEIGHT
from cartlake.operators.merge import BatchKeys, merge
from cartlake.plans.gold.kpis import REVENUE_GRAIN, filter_sales
from cartlake.storage.lake import GOLD, add_run_timestamp
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table

SALES_STATE_COLUMNS = {
    "_sales": "bigint",
    "_priced_sales": "bigint",
    "_revenue": "decimal(20,2)",
}


@dataclass(frozen=True)
class IncrementalKpi:
    """A KPI table defined by its grain, typed running sums and the metrics derived from them.

    A group is retained only while the first column in ``sums`` is positive.
    """

    grain: tuple[str, ...]
    sums: Mapping[str, str]
    columns: Callable[[], Mapping[str, Column]]
    periods: TimePartitioning | None = None

    def add(
        self,
        table: Table,
        deltas: DataFrame,
        run_time: datetime,
        state: Mapping[str, Any],
    ) -> None:
        """Merge weighted ``deltas`` by group. Other groups keep their values and timestamps."""

        def apply_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            totals = self._summed(existing.unionByName(incoming), F.lit(1))
            return self._shown(
                totals.filter(F.col(next(iter(self.sums))) > 0), run_time
            )

        net_deltas = self._summed(deltas, F.col(WEIGHT)).filter(
            " OR ".join(f"{name} != 0" for name in self.sums)
        )
        with landed(table.spark, net_deltas) as staged:
            empty_df = self._shown(staged, run_time).limit(0)
            batch = empty_df.unionByName(staged, allowMissingColumns=True)
            merge(table, batch, BatchKeys(staged, self.grain), apply_deltas, state)

    def _summed(self, deltas: DataFrame, weight: Column) -> DataFrame:
        agg_exprs = [
            zero_if_null(F.sum(F.col(name) * weight)).cast(dtype).alias(name)
            for name, dtype in self.sums.items()
        ]
        return deltas.groupBy(*self.grain).agg(*agg_exprs)

    def _shown(self, totals: DataFrame, run_time: datetime) -> DataFrame:
        return add_run_timestamp(
            totals.withColumns(dict(self.columns())), GOLD, run_time
        )


def drop_state_columns(df: DataFrame) -> DataFrame:
    """Drop the internal state columns, leaving the same columns as a full refresh."""
    return df.drop(*WEEKLY_REVENUE.sums, *ORDER_HEALTH.sums, *SEGMENT_VALUE.sums)


def compute_revenue_deltas(orders: DataFrame) -> DataFrame:
    """Compute sales and revenue deltas from weighted orders, preserving the input columns."""
    return filter_sales(orders).withColumns(
        {
            "period_week": week_of("order_date"),
            "_sales": F.lit(1),
            "_priced_sales": F.isnotnull("total").cast("int"),
            "_revenue": F.col("total"),
        }
    )


def preaggregate_revenue_deltas(deltas: DataFrame) -> DataFrame:
    """Pre-aggregate revenue deltas to a grain that serves both the weekly and segment tables."""
    agg_exprs = [F.sum(name).alias(name) for name in SALES_STATE_COLUMNS]
    return deltas.groupBy(*REVENUE_GRAIN, "segment", WEIGHT).agg(*agg_exprs)


def compute_segment_deltas(
    revenue_deltas: DataFrame, customers: DataFrame
) -> DataFrame:
    """Combine revenue deltas and weighted customers into segment deltas."""
    customer_deltas = customers.withColumn("_customers", F.lit(1))
    return revenue_deltas.unionByName(customer_deltas, allowMissingColumns=True)


def compute_health_deltas(orders: DataFrame) -> DataFrame:
    """Compute monthly order health deltas from weighted orders."""
    status = F.col("status")
    cycle_hours = F.when(
        status == "delivered", elapsed_hours("order_date", "updated_at")
    )
    return orders.withColumns(
        {
            "period_month": month_start("order_date"),
            "_orders": F.lit(1),
            "_cancelled": (status == "cancelled").cast("int"),
            "_delivered": (status == "delivered").cast("int"),
            "_cycles": cycle_hours.isNotNull().cast("int"),
            "_cycle_hours": cycle_hours,
        }
    )


def _revenue_metrics(revenue_type: str) -> dict[str, Column]:
    revenue = F.col("_revenue")
    priced_sales = F.col("_priced_sales")
    return {
        "total_revenue": F.when(priced_sales > 0, revenue).cast(revenue_type),
        "avg_order_value": mean_amount(revenue, priced_sales),
    }


def _revenue_columns() -> dict[str, Column]:
    return {"order_count": F.col("_sales"), **_revenue_metrics("decimal(20,2)")}


def _segment_columns() -> dict[str, Column]:
    return {
        "customer_count": F.col("_customers"),
        "order_count": F.col("_sales"),
        "avg_orders_per_customer": ratio(F.col("_sales"), F.col("_customers")),
        **_revenue_metrics("decimal(21,2)"),
    }


def _health_columns() -> dict[str, Column]:
    # Round to 10 decimal places first to match the scale of SQL AVG over these values.
    avg_cycle_hours = F.round(
        F.try_divide("_cycle_hours", F.col("_cycles").cast("decimal(13,0)")), 10
    )
    return {
        "total_orders": F.col("_orders"),
        "cancelled_orders": F.col("_cancelled"),
        "cancellation_rate_pct": percentage(F.col("_cancelled"), F.col("_orders")),
        "delivered_orders": F.col("_delivered"),
        "avg_cycle_time_hours": F.round(avg_cycle_hours, 2).cast("decimal(24,2)"),
    }


WEEKLY_REVENUE = IncrementalKpi(
    REVENUE_GRAIN,
    SALES_STATE_COLUMNS,
    _revenue_columns,
    TimePartitioning("period_week"),
)

SEGMENT_VALUE = IncrementalKpi(
    ("segment",), {"_customers": "bigint", **SALES_STATE_COLUMNS}, _segment_columns
)

ORDER_HEALTH = IncrementalKpi(
    ("period_month",),
    dict.fromkeys(("_orders", "_cancelled", "_delivered", "_cycles"), "bigint")
    | {"_cycle_hours": "decimal(24,6)"},
    _health_columns,
)
