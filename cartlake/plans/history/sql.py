"""DuckDB SQL that builds the SCD2 histories and their reports from the raw inputs."""

from cartlake.plans.gold.sql import seconds_between_sql
from cartlake.plans.silver import sql as silver


def _validity_columns_sql(key: str) -> str:
    return f"""
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to,
    valid_to IS NULL AS is_current
    """


SCD2_CUSTOMERS_HISTORY = f"""
SELECT * EXCLUDE (source_row_id, updated_at) REPLACE ({silver.NORMALIZED_CUSTOMER_COLUMNS}),
       {_validity_columns_sql("user_id")}
FROM (FROM raw_customers WHERE user_id NOTNULL AND updated_at NOTNULL
      {silver.deduplicate_sql("user_id, updated_at", "source_row_id DESC")})
"""

SCD2_ORDERS_HISTORY = f"""
SELECT * EXCLUDE (updated_at, arrived_at) REPLACE ({silver.NORMALIZED_ORDER_COLUMNS}),
       {_validity_columns_sql("source_row_id")}
FROM (FROM raw_orders WHERE updated_at NOTNULL
      {silver.deduplicate_sql("source_row_id, updated_at", silver.ORDER_TIEBREAKERS)})
"""

SCD2_SUPPORT_TICKETS_HISTORY = f"""
SELECT ticket_id, order_id, customer_id, subject, body_text, {silver.NORMALIZED_STATUS}, created_at,
       {_validity_columns_sql("ticket_id")}
FROM (FROM raw_support_tickets WHERE ticket_id NOTNULL AND updated_at NOTNULL
      {silver.deduplicate_sql("ticket_id, updated_at", silver.TICKET_TIEBREAKERS)})
"""

CHANGE_FEED_ORDERS = f"""
WITH early AS (FROM raw_orders WHERE arrived_at < '2026-04-01'),
     was AS (WITH raw_orders AS (FROM early) {silver.KEYED_CLEAN_ORDERS}),
     now AS ({silver.KEYED_CLEAN_ORDERS})
SELECT if(source_row_id IN (SELECT source_row_id FROM was), 'update_postimage', 'insert')
       AS change_type, *
FROM (FROM now EXCEPT FROM was)
UNION ALL
SELECT if(source_row_id IN (SELECT source_row_id FROM now), 'update_preimage', 'delete'), *
FROM (FROM was EXCEPT FROM now)
"""

POINT_IN_TIME_ORDER_CUSTOMER = f"""
SELECT o.order_id, o.user_id, o.order_date, o.total, h.segment, h.country, h.valid_from
FROM ({silver.SILVER_ORDERS}) AS o
ASOF LEFT JOIN ({SCD2_CUSTOMERS_HISTORY}) AS h
    ON o.user_id = h.user_id AND o.order_date >= h.valid_from
"""

POINT_IN_TIME_PAYMENT_ORDER = f"""
WITH events AS ({silver.SILVER_PAYMENTS_CLEAN}), history AS ({SCD2_ORDERS_HISTORY}),
candidates AS (
    SELECT e.event_id, h.*
    FROM (FROM events JOIN (SELECT DISTINCT order_id, source_row_id FROM history) USING (order_id))
        AS e
    ASOF JOIN history AS h
        ON e.source_row_id = h.source_row_id AND e.event_timestamp >= h.valid_from
    WHERE h.order_id = e.order_id
)
SELECT e.event_id, e.order_id, e.new_status, e.event_timestamp,
       c.status AS order_status, c.total AS order_total, c.valid_from
FROM events AS e LEFT JOIN candidates AS c ON e.event_id IS NOT DISTINCT FROM c.event_id
{silver.deduplicate_sql("e.event_id", "c.source_row_id DESC")}
"""

STATUS_INTERVALS = f"""
WITH starts AS (
    SELECT source_row_id, status, valid_from FROM ({SCD2_ORDERS_HISTORY})
    WINDOW w AS (PARTITION BY source_row_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT status, lead(status) OVER v AS next_status, lead(valid_from) OVER v AS ended_at,
       {seconds_between_sql("valid_from", "ended_at")} AS lasted
FROM starts WINDOW v AS (PARTITION BY source_row_id ORDER BY valid_from)
"""

ORDER_TIME_IN_STATUS = f"""
SELECT status, count(lasted) AS closed_spells, count(*) - count(lasted) AS open_spells,
       sum(lasted)::BIGINT AS total_seconds, max(lasted) AS max_seconds,
       avg(lasted) / 3600 AS avg_hours
FROM ({STATUS_INTERVALS}) GROUP BY status
"""

ORDER_STATUS_TRANSITIONS = f"""
SELECT status AS from_status, next_status AS to_status, count(*) AS move_count,
       avg(lasted) / 3600 AS avg_hours
FROM ({STATUS_INTERVALS}) WHERE ended_at NOTNULL GROUP BY 1, 2
"""

CUSTOMER_SEGMENT_TRANSITIONS = f"""
SELECT date_trunc('month', valid_from)::TIMESTAMP AS period_month, from_segment,
       segment AS to_segment, count(*) AS move_count, count(DISTINCT user_id) AS customer_count
FROM (SELECT *, lag(segment) OVER w AS from_segment FROM ({SCD2_CUSTOMERS_HISTORY})
      WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
      QUALIFY row_number() OVER w > 1 AND segment IS DISTINCT FROM from_segment)
GROUP BY 1, 2, 3
"""

SUPPORT_TICKET_SLA = f"""
WITH resolutions AS (
    SELECT ticket_id, min(valid_from) AS resolved_at FROM ({SCD2_SUPPORT_TICKETS_HISTORY})
    WHERE status IN ('resolved', 'closed') GROUP BY ticket_id
), tickets AS (
    SELECT DISTINCT *, {seconds_between_sql("created_at", "resolved_at")} AS took
    FROM ({silver.SILVER_SUPPORT_TICKETS}) LEFT JOIN resolutions USING (ticket_id)
)
SELECT date_trunc('month', created_at)::TIMESTAMP AS period_month, count(*) AS ticket_count,
       count(*) FILTER (status IN ('open', 'in_progress')) AS open_tickets,
       count(resolved_at) AS resolved_tickets,
       count(*) FILTER (took <= 48 * 3600) AS resolved_within_48h,
       avg(took) / 3600 AS avg_resolution_hours
FROM tickets GROUP BY 1
"""

_AS_OF_CONDITION = (
    "h.valid_from < o.order_date AND o.order_date <= coalesce(h.valid_to, 'infinity')"
)

POINT_IN_TIME_CUSTOMER_ACTIVITY = f"""
WITH published AS (FROM ({silver.KEYED_CLEAN_ORDERS}) SEMI JOIN raw_customers USING (user_id)),
earlier AS (
    SELECT o.source_row_id, count(*) AS orders, count(*) FILTER (h.status = 'cancelled') AS undone,
           sum(h.total) FILTER (h.status != 'cancelled') AS revenue
    FROM published AS o JOIN ({SCD2_ORDERS_HISTORY}) AS h ON o.user_id = h.user_id AND {_AS_OF_CONDITION}
    WHERE h.source_row_id != o.source_row_id AND h.order_id NOTNULL GROUP BY 1
),
asked AS (
    SELECT o.source_row_id, count(*) AS tickets
    FROM published AS o
    JOIN ({SCD2_SUPPORT_TICKETS_HISTORY}) AS h ON o.user_id = h.customer_id AND {_AS_OF_CONDITION}
    WHERE h.status IN ('open', 'in_progress') GROUP BY 1
)
SELECT source_row_id, order_id, user_id, order_date, coalesce(orders, 0) AS prior_orders,
       coalesce(undone, 0) AS prior_cancelled,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS prior_revenue,
       coalesce(tickets, 0) AS open_tickets
FROM published LEFT JOIN earlier USING (source_row_id) LEFT JOIN asked USING (source_row_id)
"""
