"""DuckDB SQL versions of the exact (non-approximate) analytical reports, run on the raw inputs."""

from cartlake.plans.gold.sql import SALES, decimal_divide_sql
from cartlake.plans.silver import sql as silver

REVENUE_BY_PRODUCT_CATEGORY = f"""
SELECT date_trunc('month', placed_at)::TIMESTAMP AS period_month, category,
       count(DISTINCT order_id) AS order_count, count(DISTINCT sku) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS line_revenue
FROM (SELECT DISTINCT * FROM ({silver.SILVER_ORDER_ITEMS}))
JOIN (SELECT order_id, min(order_date) AS placed_at FROM ({SALES}) GROUP BY order_id)
    USING (order_id)
JOIN ({silver.SILVER_PRODUCTS}) USING (sku)
GROUP BY 1, 2
"""

CUSTOMER_VALUE_BY_CUSTOMER = f"""
SELECT user_id, segment, country, count(order_id) AS order_count,
       sum(total)::DECIMAL(20, 2) AS total_revenue, min(order_date) AS first_order_at,
       max(order_date) AS last_order_at,
       if(sum(total) IS NULL, NULL, rank() OVER (ORDER BY sum(total) DESC)) AS revenue_rank
FROM ({silver.SILVER_CUSTOMERS}) LEFT JOIN ({SALES}) USING (user_id) GROUP BY 1, 2, 3
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::TIMESTAMP
              AS cohort_month
    FROM ({SALES}) WHERE order_date NOTNULL
), sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_customers,
       {decimal_divide_sql("100 * active_customers", "cohort_size", 5)} AS retention_pct,
       count(*) AS order_count, sum(total)::DECIMAL(20, 2) AS total_revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE accounts AS (FROM raw_customers WHERE user_id NOTNULL),
contacts AS (
    SELECT user_id, 'email ' || lower(trim(email, ' ')) AS contact FROM accounts
    WHERE regexp_full_match(trim(email, ' '), {silver.EMAIL_FULL_MATCH_PATTERN})
    UNION SELECT user_id, 'phone ' || phone FROM accounts WHERE phone != ''
),
spokes AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM accounts
    UNION SELECT origin, b FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
"""

PARSED_CLICK_MESSAGES = r"""
SELECT body ->> 'event_id' AS event_id,
       CASE WHEN regexp_full_match(body ->> 'event_timestamp', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(body ->> 'event_timestamp' AS TIMESTAMPTZ)))
       END AS event_timestamp,
       body ->> 'user_id' AS user_id, body ->> 'session_id' AS session_id,
       body ->> 'event_type' AS event_type, body ->> 'sku' AS sku,
       kafka_timestamp, kafka_partition, kafka_offset
FROM (SELECT *, try_cast(try(decode(message_value)) AS JSON) AS body FROM clickstream_messages)
"""


def _next_funnel_step_sql(previous_step: str, event_type: str) -> str:
    return f"""
    SELECT session_id, min(event_timestamp) AS reached
    FROM events JOIN {previous_step} USING (session_id)
    WHERE event_type = '{event_type}' AND event_timestamp >= {previous_step}.reached GROUP BY session_id
    """


CLICKSTREAM_FUNNEL = f"""
WITH events AS (
    FROM ({PARSED_CLICK_MESSAGES}) WHERE session_id NOTNULL AND event_timestamp NOTNULL
),
step_1 AS (SELECT session_id, min(event_timestamp) AS reached FROM events
           WHERE event_type = 'product_view' GROUP BY session_id),
step_2 AS ({_next_funnel_step_sql("step_1", "add_to_cart")}),
step_3 AS ({_next_funnel_step_sql("step_2", "checkout")}),
step_4 AS ({_next_funnel_step_sql("step_3", "purchase")})
SELECT step_1.reached::DATE AS funnel_date, count(*) AS viewed, count(step_2.reached) AS carted,
       count(step_3.reached) AS checked_out, count(step_4.reached) AS purchased
FROM step_1 LEFT JOIN step_2 USING (session_id) LEFT JOIN step_3 USING (session_id)
LEFT JOIN step_4 USING (session_id)
GROUP BY 1
"""

LATEST_CHANGE_ORDER = """
changed_at DESC, export_no DESC, vendor_id DESC, sku DESC, quantity DESC, unit_cost DESC,
status DESC, is_deleted DESC
"""

CURRENT_PURCHASE_ORDERS = f"""
SELECT * EXCLUDE (is_deleted)
FROM (FROM erp_purchase_orders {silver.deduplicate_sql("po_number, po_line", LATEST_CHANGE_ORDER)})
WHERE is_deleted IS NOT TRUE
"""

CURRENT_VENDORS = """
SELECT DISTINCT * FROM erp_vendor_exports
WHERE export_date = (SELECT max(export_date) FROM erp_vendor_exports)
"""

VENDOR_PURCHASE_SUMMARY = f"""
SELECT line.vendor_id, vendor.vendor_id NOTNULL AS is_known, vendor.vendor_name,
       count(DISTINCT po_number) AS purchase_orders, count(*) AS line_count,
       count(*) - count(product.sku) AS unknown_sku_lines,
       coalesce(sum(worth), 0)::DECIMAL(31, 2) AS ordered_value,
       coalesce(sum(worth) FILTER (line.status IS DISTINCT FROM 'received'), 0)::DECIMAL(31, 2)
           AS open_value
FROM (SELECT *, quantity * unit_cost::DECIMAL(21, 2) AS worth FROM ({CURRENT_PURCHASE_ORDERS}))
    AS line
LEFT JOIN ({CURRENT_VENDORS}) AS vendor ON line.vendor_id = vendor.vendor_id
LEFT JOIN ({silver.SILVER_PRODUCTS}) AS product ON line.sku = product.sku
GROUP BY 1, 2, 3
"""
