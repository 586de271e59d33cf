"""DuckDB SQL equivalents of the audits, computed from the raw inputs."""

from cartlake.plans.bronze.sql import CURSORS, extracted_rows_sql
from cartlake.plans.gold.sql import LATEST_PAYMENT_EVENTS, SALES, decimal_divide_sql
from cartlake.plans.silver import sql as silver


def _count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


def _row_flow_sql(
    entity: str, deduped: str, clean: str, published: str, conforming: str
) -> str:
    return f"""
    SELECT '{entity}' AS entity, raw_rows, raw_rows - chosen AS superseded_rows,
           chosen - clean AS dropped_rows, clean - once AS orphan_rows,
           published_rows - once AS extra_copies, published_rows
    FROM (SELECT {_count_sql(f"FROM raw_{entity}")} AS raw_rows, {_count_sql(deduped)} AS chosen,
                 {_count_sql(clean)} AS clean, {_count_sql(conforming)} AS once,
                 {_count_sql(published)} AS published_rows)
    """


def _parent_flow_sql(entity: str, deduped: str, clean: str, published: str) -> str:
    return _row_flow_sql(entity, deduped, clean, published, published)


def _child_flow_sql(entity: str, deduped: str, clean: str, published: str) -> str:
    return _row_flow_sql(
        entity, deduped, clean, published, f"SELECT DISTINCT * FROM ({published})"
    )


LAYER_ROW_RECONCILIATION = " UNION ALL ".join(
    [
        _parent_flow_sql(
            "customers",
            silver.DEDUPED_CUSTOMERS,
            silver.SILVER_CUSTOMERS,
            silver.SILVER_CUSTOMERS,
        ),
        _parent_flow_sql(
            "products",
            silver.DEDUPED_PRODUCTS,
            silver.SILVER_PRODUCTS,
            silver.SILVER_PRODUCTS,
        ),
        _parent_flow_sql(
            "orders",
            silver.DEDUPED_ORDERS,
            silver.SILVER_ORDERS_CLEAN,
            silver.SILVER_ORDERS,
        ),
        _child_flow_sql(
            "order_items",
            silver.DEDUPED_ORDER_ITEMS,
            silver.SILVER_ORDER_ITEMS_CLEAN,
            silver.SILVER_ORDER_ITEMS,
        ),
        _child_flow_sql(
            "payments",
            silver.SILVER_PAYMENTS_CLEAN,
            silver.SILVER_PAYMENTS_CLEAN,
            silver.SILVER_PAYMENTS,
        ),
        _child_flow_sql(
            "support_tickets",
            silver.DEDUPED_TICKETS,
            silver.SILVER_SUPPORT_TICKETS_CLEAN,
            silver.SILVER_SUPPORT_TICKETS,
        ),
    ]
)

QUARANTINE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, rejection_reason, count(*) AS row_count,
           {decimal_divide_sql("100 * count(*)", _count_sql(f"FROM raw_{entity}"), 5)} AS share_pct
    FROM ({query}) GROUP BY rejection_reason"""
    for name, (entity, _, query) in silver.QUARANTINE_LAYER.items()
)

SILENT_DROP_AUDIT = f"""
SELECT 'products' AS entity, 'null_value' AS cause, sku AS record_id, NULL::VARCHAR AS order_id
FROM ({silver.DEDUPED_PRODUCTS}) WHERE sku NOTNULL AND price IS NULL
UNION ALL
SELECT 'order_items', 'null_id', NULL, order_id FROM raw_order_items
WHERE order_item_id IS NULL AND coalesce(least(quantity, unit_price), 1) > 0
UNION ALL
SELECT 'order_items', 'null_value', order_item_id, order_id FROM ({silver.DEDUPED_ORDER_ITEMS})
WHERE order_item_id NOTNULL AND (quantity IS NULL OR unit_price IS NULL)
  AND coalesce(least(quantity, unit_price), 1) > 0
UNION ALL
SELECT 'order_items', 'unknown_sku', order_item_id, order_id
FROM ({silver.SILVER_ORDER_ITEMS_CLEAN}) ANTI JOIN ({silver.SILVER_PRODUCTS}) USING (sku)
WHERE order_id IN (SELECT order_id FROM ({silver.SILVER_ORDERS}))
UNION ALL
SELECT 'payments', 'null_id', NULL, order_id
FROM (FROM raw_payments WHERE event_id IS NULL
      ORDER BY event_timestamp DESC, {silver.PAYMENT_TIEBREAKERS} OFFSET 1)
UNION ALL
SELECT 'support_tickets', 'null_id', NULL, order_id FROM raw_support_tickets WHERE ticket_id IS NULL
"""

ORPHAN_ROOT_CAUSES = f"""
WITH orphans AS (
    SELECT 'order_items' AS entity, order_id FROM ({silver.QUARANTINE_ORDER_ITEMS_INVALID_FK})
    UNION ALL SELECT 'payments', order_id FROM ({silver.QUARANTINE_PAYMENTS_INVALID_FK})
    UNION ALL
    SELECT 'support_tickets', order_id FROM ({silver.QUARANTINE_SUPPORT_TICKETS_INVALID_ORDER_FK})
), explained AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_reference'
                   WHEN order_id IN (SELECT order_id FROM ({silver.QUARANTINE_ORDERS_INVALID_FK}))
                       THEN 'customer_rejected'
                   WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'id_superseded'
                   ELSE 'never_seen' END AS cause
    FROM orphans
)
SELECT entity, cause, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM explained GROUP BY 1, 2
"""


def _join_duplicate_counts_sql(query: str, alias: str) -> str:
    return f"""
    LEFT JOIN (SELECT order_id, count(*) AS {alias}
               FROM (FROM ({query}) EXCEPT ALL SELECT DISTINCT * FROM ({query})) GROUP BY order_id)
        USING (order_id)
    """


REPEATED_ORDER_ID_AUDIT = f"""
SELECT order_id, copies, summed_total, coalesce(items, 0) AS extra_item_rows,
       coalesce(payments, 0) AS extra_payment_rows, coalesce(tickets, 0) AS extra_ticket_rows
FROM (SELECT order_id, count(*) AS copies, sum(total)::DECIMAL(20, 2) AS summed_total
      FROM ({silver.SILVER_ORDERS}) GROUP BY order_id HAVING copies > 1)
{_join_duplicate_counts_sql(silver.SILVER_ORDER_ITEMS, "items")}
{_join_duplicate_counts_sql(silver.SILVER_PAYMENTS, "payments")}
{_join_duplicate_counts_sql(silver.SILVER_SUPPORT_TICKETS, "tickets")}
"""

TICKET_OWNERSHIP_AUDIT = f"""
SELECT DISTINCT ticket_id, order_id, customer_id, status, created_at
FROM ({silver.SILVER_SUPPORT_TICKETS}) AS t
WHERE NOT EXISTS (FROM ({silver.SILVER_ORDERS}) AS o
                  WHERE o.order_id = t.order_id AND o.user_id = t.customer_id)
"""

QUARANTINE_RELEASE_PAYMENTS = f"""
WITH early_orders AS (FROM raw_orders WHERE arrived_at < '2026-04-01'),
     early_payments AS (FROM raw_payments WHERE arrived_at < '2026-04-01')
SELECT event_id, payment_id, order_id, amount,
       EXISTS (FROM ({silver.SILVER_PAYMENTS}) AS later
               WHERE later.event_id IS NOT DISTINCT FROM held.event_id) AS is_released
FROM (WITH raw_orders AS (FROM early_orders), raw_payments AS (FROM early_payments)
      {silver.QUARANTINE_PAYMENTS_INVALID_FK}) AS held
"""

CURSOR_MISSED_ROWS = " UNION ALL ".join(f"""(
    WITH taken AS ({extracted_rows_sql(table)}),
    missed AS (
        SELECT *, if(arrived_at < '2026-04-01',
                     (SELECT max({cursor}) FROM taken WHERE run_no < 2),
                     (SELECT max({cursor}) FROM taken WHERE run_no < 3)) AS saved,
               coalesce({key} IN (SELECT {key} FROM taken), false) AS is_known
        FROM (FROM raw_{table} EXCEPT ALL SELECT * EXCLUDE (run_no) FROM taken)
    )
    SELECT '{table}' AS table_name,
           CASE WHEN {cursor} IS NULL THEN 'null_cursor' WHEN {cursor} = saved THEN 'equal_cursor'
                ELSE 'late' END AS reason,
           count(*) AS missed_rows, count(DISTINCT {key}) FILTER (NOT is_known) AS lost_keys
    FROM missed GROUP BY reason
    )""" for table, (key, cursor) in CURSORS.items())


def _count_first_loads_sql(table: str, lookback_days: int) -> str:
    return _count_sql(
        f"""FROM ({extracted_rows_sql(table, lookback_days)})
        WHERE run_no = 1 + (arrived_at >= '2025-10-01')::INT + (arrived_at >= '2026-04-01')::INT"""
    )


CURSOR_LOOKBACK_GAINS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {days} AS lookback_days, wider - plain AS recovered_rows,
           arrived - wider AS still_missed_rows
    FROM (SELECT {_count_sql(f"FROM raw_{table}")} AS arrived, {_count_first_loads_sql(table, 0)} AS plain,
                 {_count_first_loads_sql(table, days)} AS wider)
    WHERE arrived > plain"""
    for table in CURSORS
    for days in (1, 7, 30, 90)
)

SNAPSHOT_LAG_AUDIT = f"""
SELECT date_trunc('month', order_date)::TIMESTAMP AS period_month, count(*) AS order_count,
       count(*) FILTER (is_held) AS held_orders,
       {decimal_divide_sql("100 * held_orders", "order_count", 27)} AS held_pct,
       coalesce(sum(total) FILTER (is_held), 0)::DECIMAL(20, 2) AS held_revenue
FROM (SELECT order_date, total, order_date::DATE <= signup_date::DATE AS is_held
      FROM ({SALES}) JOIN ({silver.SILVER_CUSTOMERS}) USING (user_id))
GROUP BY 1
"""

ORDER_ITEMS_RECONCILIATION = f"""
SELECT order_id, total, coalesce(lines, 0) AS line_count,
       coalesce(summed, 0)::DECIMAL(31, 2) AS lines_total,
       (total - lines_total)::DECIMAL(32, 2) AS difference,
       CASE WHEN total IS NULL THEN 'no_total' WHEN line_count = 0 THEN 'no_lines'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM ({silver.SILVER_ORDERS})
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(quantity * unit_price::DECIMAL(21, 2)) AS summed
           FROM (SELECT DISTINCT * FROM ({silver.SILVER_ORDER_ITEMS})) GROUP BY order_id)
    USING (order_id)
"""

ORDER_PAYMENT_RECONCILIATION = f"""
SELECT order_id, status, coalesce(approved, 0) AS approved_payments,
       coalesce(summed, 0)::DECIMAL(20, 2) AS collected,
       if(status = 'cancelled', 0, total)::DECIMAL(10, 2) AS due,
       (collected - due)::DECIMAL(21, 2) AS balance,
       CASE sign(balance) WHEN 0 THEN 'settled' WHEN -1 THEN 'underpaid' WHEN 1 THEN 'overpaid'
            ELSE 'unknown' END AS outcome
FROM ({silver.SILVER_ORDERS})
LEFT JOIN (SELECT order_id, count(*) AS approved, sum(amount) AS summed
           FROM ({LATEST_PAYMENT_EVENTS}) WHERE new_status = 'approved' GROUP BY order_id)
    USING (order_id)
"""

PAYMENT_TRANSITION_AUDIT = f"""
SELECT payment_id, (row_number() OVER w)::INT AS event_no, event_id, event_timestamp,
       previous_status, lag(new_status) OVER w AS expected_status, new_status
FROM ({silver.SILVER_PAYMENTS_CLEAN}) WHERE payment_id NOTNULL
WINDOW w AS (PARTITION BY payment_id ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST)
QUALIFY previous_status IS DISTINCT FROM expected_status
"""

PAYMENT_REJECTION_BURSTS = f"""
SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp
                         RANGE INTERVAL 60 MINUTES PRECEDING) AS rejections_last_hour
FROM (SELECT DISTINCT user_id, event_id, order_id, event_timestamp
      FROM ({silver.SILVER_PAYMENTS}) JOIN ({silver.SILVER_ORDERS}) USING (order_id)
      WHERE new_status = 'rejected' AND event_timestamp NOTNULL)
QUALIFY rejections_last_hour >= 5
"""

CATEGORY_SPELLING_AUDIT = f"""
SELECT 'customers.country' AS column_name, country AS raw_value,
       coalesce({silver.COUNTRY_LOOKUP}, country) AS standard_value,
       {silver.COUNTRY_LOOKUP} NOTNULL AS is_listed, count(*) AS row_count
FROM raw_customers WHERE country NOTNULL GROUP BY country
UNION ALL
SELECT 'orders.channel', channel, coalesce({silver.CHANNEL_LOOKUP}, lower(trim(channel, ' '))),
       {silver.CHANNEL_LOOKUP} NOTNULL, count(*)
FROM raw_orders WHERE channel NOTNULL GROUP BY channel
"""
