"""DuckDB SQL that computes the gold tables and dashboard datasets from the raw inputs.

DuckDB uses floating-point division, so averages and rates are computed with integer arithmetic.
"""

from cartlake.plans.bronze.sql import extracted_rows_sql
from cartlake.plans.silver.sql import (
    QUARANTINE_LAYER,
    SILVER_CUSTOMERS,
    SILVER_LAYER,
    SILVER_ORDERS,
    SILVER_PAYMENTS,
    as_of_batch_sql,
    deduplicate_sql,
    override_inputs,
)


def _rounded_divide_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero."""
    numerator = f"2 * ({dividend})::HUGEINT + sign({dividend}) * ({divisor})"
    return f"(({numerator}) // nullif(2 * ({divisor}), 0))"


def decimal_divide_sql(dividend: str, divisor: str, precision: int) -> str:
    """Build SQL that divides two integers and returns a decimal with scale 2."""
    hundredths = _rounded_divide_sql(f"100 * ({dividend})", divisor)
    return f"({hundredths}::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the difference between two timestamps in whole epoch seconds."""
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


_AVG_ORDER_VALUE = decimal_divide_sql(
    _rounded_divide_sql("sum(total) * 1000000", "count(total)"), "1000000", 11
)

SALES = f"FROM ({SILVER_ORDERS}) WHERE status != 'cancelled'"

GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY = f"""
SELECT date_trunc('week', order_date)::TIMESTAMP AS period_week, channel, country,
       count(*) AS order_count, sum(total)::DECIMAL(20, 2) AS total_revenue,
       {_AVG_ORDER_VALUE} AS avg_order_value
FROM ({SALES}) JOIN ({SILVER_CUSTOMERS}) USING (user_id) GROUP BY 1, 2, 3
"""

_MICROHOURS = _rounded_divide_sql(
    f"{seconds_between_sql('order_date', 'updated_at')} * 1000000", "3600"
)

GOLD_ORDER_HEALTH = f"""
SELECT period_month, total_orders, cancelled_orders,
       {decimal_divide_sql("100 * cancelled_orders", "total_orders", 27)} AS cancellation_rate_pct,
       delivered_orders,
       {decimal_divide_sql(_rounded_divide_sql("microhours * 10000", "cycles"), "10000000000", 24)}
           AS avg_cycle_time_hours
FROM (SELECT date_trunc('month', order_date)::TIMESTAMP AS period_month, count(*) AS total_orders,
             count(if(status = 'cancelled', 1, NULL)) AS cancelled_orders,
             count(if(status = 'delivered', 1, NULL)) AS delivered_orders,
             sum(cycle) AS microhours, count(cycle) AS cycles
      FROM (SELECT *, if(status = 'delivered', {_MICROHOURS}, NULL) AS cycle FROM ({SILVER_ORDERS}))
      GROUP BY 1)
"""

GOLD_CUSTOMER_VALUE_BY_SEGMENT = f"""
SELECT segment, count(DISTINCT user_id) AS customer_count, count(order_id) AS order_count,
       {decimal_divide_sql("order_count", "customer_count", 25)} AS avg_orders_per_customer,
       sum(total)::DECIMAL(21, 2) AS total_revenue, {_AVG_ORDER_VALUE} AS avg_order_value
FROM ({SILVER_CUSTOMERS}) LEFT JOIN ({SALES}) USING (user_id) GROUP BY segment
"""

LATEST_PAYMENT_EVENTS = f"""
FROM ({SILVER_PAYMENTS}) WHERE payment_id IS NOT NULL
{deduplicate_sql("payment_id", "event_timestamp DESC, event_id DESC")}
"""

GOLD_PAYMENT_APPROVAL = f"""
SELECT method, count(*) AS payment_count,
       count(*) FILTER (new_status = 'approved') AS approved_payments,
       {decimal_divide_sql("100 * approved_payments", "payment_count", 27)} AS approval_rate_pct,
       (sum(amount) FILTER (new_status = 'approved'))::DECIMAL(20, 2) AS collected_amount
FROM ({LATEST_PAYMENT_EVENTS}) GROUP BY method
"""

GOLD_AGGREGATE_KPIS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
           coalesce(sum({count_column}), 0)::BIGINT AS order_count,
           sum({revenue_expr})::DECIMAL(31, 2) AS total_revenue
    FROM ({query})"""
    for name, count_column, revenue_expr, query in (
        (
            "revenue_by_period_channel_country",
            "order_count",
            "total_revenue",
            GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY,
        ),
        ("order_health", "total_orders", "NULL", GOLD_ORDER_HEALTH),
        (
            "customer_value_by_segment",
            "order_count",
            "total_revenue",
            GOLD_CUSTOMER_VALUE_BY_SEGMENT,
        ),
    )
)


def _weekly_revenue_sql(orders_sql: str) -> str:
    """Build the weekly revenue query with ``orders_sql`` substituted for the raw orders."""
    return override_inputs(
        GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY, {"orders": orders_sql}
    )


GOLD_REVENUE_INCREMENTAL = f"""
SELECT 1 AS batch_no, * FROM ({_weekly_revenue_sql("FROM raw_orders WHERE arrived_at < '2025-10-01'")})
UNION ALL SELECT 2, * FROM ({_weekly_revenue_sql("FROM raw_orders WHERE arrived_at < '2026-04-01'")})
UNION ALL SELECT 3, * FROM ({GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY})
"""

REFRESH_ALL_LAYERS = _weekly_revenue_sql(extracted_rows_sql("orders"))

_AMOUNT_COLUMNS = {
    "products": "price",
    "orders": "total",
    "order_items": "unit_price",
    "payments": "amount",
}

# (amount column, query) for each table downstream of bronze.
DERIVED_TABLES = {
    name: (_AMOUNT_COLUMNS.get(entity, "NULL"), query)
    for name, (entity, _, query) in (SILVER_LAYER | QUARANTINE_LAYER).items()
} | {
    "revenue_by_period_channel_country": (
        "total_revenue",
        GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY,
    ),
    "order_health": ("NULL", GOLD_ORDER_HEALTH),
    "customer_value_by_segment": ("total_revenue", GOLD_CUSTOMER_VALUE_BY_SEGMENT),
}


def _batch_changes_sql(name: str, amount_expr: str, query: str) -> str:
    snapshot_ctes = ", ".join(
        f"state_{n} AS MATERIALIZED ({as_of_batch_sql(query, n)})" for n in range(4)
    )
    batch_diffs = " UNION ALL ".join(
        f"""SELECT {n} AS batch_no, '{name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (FROM state_{n} EXCEPT ALL FROM state_{n - 1})) AS rows_added,
               (SELECT count(*) FROM (FROM state_{n - 1} EXCEPT ALL FROM state_{n}))
                   AS rows_removed,
               sum({amount_expr})::DECIMAL(31, 2) AS amount
        FROM state_{n}""" for n in (1, 2, 3)
    )
    return f"FROM (WITH {snapshot_ctes} {batch_diffs})"


REFRESH_FROM_CHANGES = " UNION ALL ".join(
    _batch_changes_sql(name, *spec) for name, spec in DERIVED_TABLES.items()
)

DASH_MONTHLY_REVENUE_BY_CHANNEL = f"""
SELECT date_trunc('month', period_week)::TIMESTAMP AS period_month, channel,
       sum(total_revenue)::DECIMAL(30, 2) AS total_revenue
FROM ({GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY}) GROUP BY 1, 2
"""

DASH_REVENUE_BY_COUNTRY = f"""
SELECT country, sum(total_revenue)::DECIMAL(30, 2) AS total_revenue
FROM ({GOLD_REVENUE_BY_PERIOD_CHANNEL_COUNTRY}) GROUP BY 1
"""

DASH_CANCELLATION_TREND = (
    f"SELECT period_month, cancellation_rate_pct FROM ({GOLD_ORDER_HEALTH})"
)

DASH_CYCLE_TIME_TREND = (
    f"SELECT period_month, avg_cycle_time_hours FROM ({GOLD_ORDER_HEALTH})"
)
