"""DuckDB SQL definitions of the silver and quarantine tables, built from the raw inputs."""

from collections.abc import Mapping, Sequence

from cartlake.functions.text import CHANNEL_ALIASES, COUNTRY_ALIASES
from cartlake.plans.silver import checks


def deduplicate_sql(keys: str, *order_by: str) -> str:
    """Build a ``QUALIFY`` clause that keeps the first row per key.

    ``DISTINCT ON`` would be shorter, but under a join DuckDB occasionally picks a different row.
    """
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {', '.join(order_by)}) = 1"


def _map_lookup_sql(column: str, aliases: Mapping[str, Sequence[str]]) -> str:
    lookup = {
        variant: name for name, variants in aliases.items() for variant in variants
    }
    return f"(MAP {lookup})[upper(trim({column}, ' '))]"


COUNTRY_LOOKUP = _map_lookup_sql("country", COUNTRY_ALIASES)
CHANNEL_LOOKUP = _map_lookup_sql("channel", CHANNEL_ALIASES)

NORMALIZED_STATUS = "lower(trim(status, ' ')) AS status"
NORMALIZED_CUSTOMER_COLUMNS = f"""
coalesce({COUNTRY_LOOKUP}, country) AS country, lower(trim(segment, ' ')) AS segment
"""
NORMALIZED_ORDER_COLUMNS = f"""
coalesce({CHANNEL_LOOKUP}, lower(trim(channel, ' '))) AS channel, {NORMALIZED_STATUS}
"""

EMAIL_FULL_MATCH_PATTERN = r"'[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+(\r\n|\n|\r)?'"

PRODUCT_TIEBREAKERS = (
    "name DESC, category DESC, price DESC, description DESC, status DESC"
)
ORDER_TIEBREAKERS = "order_id DESC, user_id DESC, order_date DESC, channel DESC, status DESC, total DESC"
ITEM_TIEBREAKERS = "order_id DESC, sku DESC, quantity DESC, unit_price DESC"
PAYMENT_TIEBREAKERS = """
payment_id DESC, order_id DESC, method DESC, amount DESC, previous_status DESC, new_status DESC
"""
TICKET_TIEBREAKERS = """
order_id DESC, subject DESC, body_text DESC, status DESC, customer_id DESC, created_at DESC
"""

DEDUPED_CUSTOMERS = (
    f"FROM raw_customers {deduplicate_sql('user_id', 'source_row_id DESC')}"
)

DEDUPED_PRODUCTS = f"FROM raw_products {deduplicate_sql('sku', 'created_at DESC', PRODUCT_TIEBREAKERS)}"

DEDUPED_ORDERS = f"""
SELECT * EXCLUDE (arrived_at) FROM raw_orders
{deduplicate_sql("source_row_id", "updated_at DESC", ORDER_TIEBREAKERS)}
"""

DEDUPED_ORDER_ITEMS = f"""
SELECT * EXCLUDE (arrived_at) FROM raw_order_items
{deduplicate_sql("order_item_id", "created_at DESC", ITEM_TIEBREAKERS)}
"""

DEDUPED_TICKETS = f"""
SELECT * EXCLUDE (arrived_at) FROM raw_support_tickets
{deduplicate_sql("ticket_id", "updated_at DESC", TICKET_TIEBREAKERS)}
"""

SILVER_CUSTOMERS = f"""
SELECT * EXCLUDE (source_row_id) REPLACE ({NORMALIZED_CUSTOMER_COLUMNS})
FROM ({DEDUPED_CUSTOMERS}) WHERE user_id IS NOT NULL
"""

SILVER_PRODUCTS = f"""
SELECT * REPLACE ({NORMALIZED_STATUS}) FROM ({DEDUPED_PRODUCTS}) WHERE sku IS NOT NULL AND price > 0
"""

KEYED_CLEAN_ORDERS = f"""
SELECT * REPLACE ({NORMALIZED_ORDER_COLUMNS}) FROM ({DEDUPED_ORDERS}) WHERE order_id IS NOT NULL
"""

SILVER_ORDERS_CLEAN = f"SELECT * EXCLUDE (source_row_id) FROM ({KEYED_CLEAN_ORDERS})"

SILVER_ORDERS = f"FROM ({SILVER_ORDERS_CLEAN}) SEMI JOIN raw_customers USING (user_id)"

SILVER_ORDER_ITEMS_CLEAN = f"""
FROM ({DEDUPED_ORDER_ITEMS}) WHERE order_item_id IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

SILVER_ORDER_ITEMS = f"""
FROM ({SILVER_ORDER_ITEMS_CLEAN})
JOIN (SELECT order_id FROM ({SILVER_ORDERS})) USING (order_id)
WHERE sku IN (SELECT sku FROM ({SILVER_PRODUCTS}))
"""

SILVER_PAYMENTS_CLEAN = f"""
SELECT * EXCLUDE (arrived_at) FROM raw_payments
{deduplicate_sql("event_id", "event_timestamp DESC", PAYMENT_TIEBREAKERS)}
"""

SILVER_PAYMENTS = f"""
FROM ({SILVER_PAYMENTS_CLEAN}) JOIN (SELECT order_id FROM ({SILVER_ORDERS})) USING (order_id)
"""

SILVER_SUPPORT_TICKETS_CLEAN = f"""
SELECT ticket_id, order_id, customer_id, subject, body_text, {NORMALIZED_STATUS},
       created_at, updated_at
FROM ({DEDUPED_TICKETS}) WHERE ticket_id IS NOT NULL
"""

SILVER_SUPPORT_TICKETS = f"""
FROM ({SILVER_SUPPORT_TICKETS_CLEAN})
JOIN (SELECT order_id FROM ({SILVER_ORDERS})) USING (order_id)
WHERE customer_id IN (SELECT user_id FROM raw_customers)
"""

QUARANTINE_CUSTOMERS = f"""
SELECT *, if(user_id IS NULL, '{checks.NULL_USER_ID}', '{checks.MALFORMED_EMAIL}')
          AS rejection_reason
FROM raw_customers WHERE user_id IS NULL OR NOT regexp_full_match(email, {EMAIL_FULL_MATCH_PATTERN})
"""

QUARANTINE_PRODUCTS = f"""
SELECT *, if(sku IS NULL, '{checks.NULL_SKU}', '{checks.INVALID_PRICE}') AS rejection_reason
FROM raw_products WHERE sku IS NULL OR price <= 0
"""

QUARANTINE_ORDERS_NULL_ID = f"""
SELECT * EXCLUDE (arrived_at), '{checks.NULL_ORDER_ID}' AS rejection_reason
FROM raw_orders WHERE order_id IS NULL
"""

QUARANTINE_ORDERS_INVALID_FK = f"""
SELECT *, '{checks.UNKNOWN_USER}' AS rejection_reason
FROM ({SILVER_ORDERS_CLEAN}) ANTI JOIN raw_customers USING (user_id)
"""

QUARANTINE_ORDER_ITEMS_INVALID_VALUES = f"""
SELECT * EXCLUDE (arrived_at),
       if(quantity <= 0,
          if(unit_price <= 0, '{checks.INVALID_QUANTITY_AND_PRICE}', '{checks.INVALID_QUANTITY}'),
          '{checks.INVALID_UNIT_PRICE}') AS rejection_reason
FROM raw_order_items WHERE least(quantity, unit_price) <= 0
"""

_ORDERS_ANTI_JOIN = f"""
ANTI JOIN ({SILVER_ORDERS}) USING (order_id) SELECT *, '{checks.UNKNOWN_ORDER}' AS rejection_reason
"""

QUARANTINE_ORDER_ITEMS_INVALID_FK = (
    f"FROM ({SILVER_ORDER_ITEMS_CLEAN}) {_ORDERS_ANTI_JOIN}"
)

QUARANTINE_PAYMENTS_INVALID_FK = f"FROM ({SILVER_PAYMENTS_CLEAN}) {_ORDERS_ANTI_JOIN}"

QUARANTINE_SUPPORT_TICKETS_INVALID_ORDER_FK = f"""
FROM ({SILVER_SUPPORT_TICKETS_CLEAN}) {_ORDERS_ANTI_JOIN}
"""

QUARANTINE_SUPPORT_TICKETS_INVALID_CUSTOMER_FK = f"""
SELECT *, '{checks.UNKNOWN_CUSTOMER}' AS rejection_reason
FROM ({SILVER_SUPPORT_TICKETS_CLEAN}) ANTI JOIN raw_customers ON customer_id = user_id
"""

# Maps each table name to (entity, ID column, query).
SILVER_LAYER = {
    "silver_customers": ("customers", "user_id", SILVER_CUSTOMERS),
    "silver_products": ("products", "sku", SILVER_PRODUCTS),
    "silver_orders_clean": ("orders", "order_id", SILVER_ORDERS_CLEAN),
    "silver_orders": ("orders", "order_id", SILVER_ORDERS),
    "silver_order_items_clean": (
        "order_items",
        "order_item_id",
        SILVER_ORDER_ITEMS_CLEAN,
    ),
    "silver_order_items": ("order_items", "order_item_id", SILVER_ORDER_ITEMS),
    "silver_payments_clean": ("payments", "event_id", SILVER_PAYMENTS_CLEAN),
    "silver_payments": ("payments", "event_id", SILVER_PAYMENTS),
    "silver_support_tickets_clean": (
        "support_tickets",
        "ticket_id",
        SILVER_SUPPORT_TICKETS_CLEAN,
    ),
    "silver_support_tickets": ("support_tickets", "ticket_id", SILVER_SUPPORT_TICKETS),
}

QUARANTINE_LAYER = {
    "quarantine_customers": ("customers", "user_id", QUARANTINE_CUSTOMERS),
    "quarantine_products": ("products", "sku", QUARANTINE_PRODUCTS),
    "quarantine_orders_null_id": ("orders", "order_id", QUARANTINE_ORDERS_NULL_ID),
    "quarantine_orders_invalid_fk": (
        "orders",
        "order_id",
        QUARANTINE_ORDERS_INVALID_FK,
    ),
    "quarantine_order_items_invalid_values": (
        "order_items",
        "order_item_id",
        QUARANTINE_ORDER_ITEMS_INVALID_VALUES,
    ),
    "quarantine_order_items_invalid_fk": (
        "order_items",
        "order_item_id",
        QUARANTINE_ORDER_ITEMS_INVALID_FK,
    ),
    "quarantine_payments_invalid_fk": (
        "payments",
        "event_id",
        QUARANTINE_PAYMENTS_INVALID_FK,
    ),
    "quarantine_support_tickets_invalid_order_fk": (
        "support_tickets",
        "ticket_id",
        QUARANTINE_SUPPORT_TICKETS_INVALID_ORDER_FK,
    ),
    "quarantine_support_tickets_invalid_customer_fk": (
        "support_tickets",
        "ticket_id",
        QUARANTINE_SUPPORT_TICKETS_INVALID_CUSTOMER_FK,
    ),
}

SILVER_TRANSFORM_ENTITIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS id_count
    FROM ({query})"""
    for name, (_, key, query) in (SILVER_LAYER | QUARANTINE_LAYER).items()
)

_VALID_EMAIL = f"regexp_full_match(email, {EMAIL_FULL_MATCH_PATTERN})"

EXPECTATION_METRICS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, '{rule}' AS rule_name, '{action}' AS action,
           count(*) FILTER ({condition}) AS passed_rows, count(*) - passed_rows AS failed_rows
    FROM ({query})"""
    for entity, query, rule, action, condition in (
        ("customers", DEDUPED_CUSTOMERS, "user_id_not_null", "drop", "user_id NOTNULL"),
        ("customers", DEDUPED_CUSTOMERS, "valid_email_format", "warn", _VALID_EMAIL),
        ("products", DEDUPED_PRODUCTS, "sku_not_null", "drop", "sku NOTNULL"),
        ("products", DEDUPED_PRODUCTS, "valid_price", "drop", "price > 0"),
        ("orders", DEDUPED_ORDERS, "order_id_not_null", "drop", "order_id NOTNULL"),
        (
            "order_items",
            DEDUPED_ORDER_ITEMS,
            "order_item_id_not_null",
            "drop",
            "order_item_id NOTNULL",
        ),
        ("order_items", DEDUPED_ORDER_ITEMS, "valid_quantity", "drop", "quantity > 0"),
        (
            "order_items",
            DEDUPED_ORDER_ITEMS,
            "valid_unit_price",
            "drop",
            "unit_price > 0",
        ),
        (
            "payments",
            SILVER_PAYMENTS_CLEAN,
            "event_id_not_null",
            "warn",
            "event_id NOTNULL",
        ),
        (
            "support_tickets",
            DEDUPED_TICKETS,
            "ticket_id_not_null",
            "drop",
            "ticket_id NOTNULL",
        ),
    )
)

WRITE_MONTH_PARTITIONED = f"""
SELECT table_name, strftime(dated, '%Y-%m') AS partition_month, count(*) AS row_count,
       sum(amount)::DECIMAL(31, 2) AS amount, min(dated) AS first_at, max(dated) AS last_at
FROM (SELECT 'orders' AS table_name, order_date AS dated, total AS amount FROM ({SILVER_ORDERS})
      UNION ALL
      SELECT 'order_items', created_at, quantity * unit_price::DECIMAL(21, 2)
      FROM ({SILVER_ORDER_ITEMS}))
GROUP BY ALL
"""

WRITE_CLUSTERED = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
           min({key}) AS min_key, max({key}) AS max_key
    FROM ({query})"""
    for name, key, query in (
        ("customers", "user_id", SILVER_CUSTOMERS),
        ("products", "sku", SILVER_PRODUCTS),
        ("payments", "order_id", SILVER_PAYMENTS),
        ("support_tickets", "order_id", SILVER_SUPPORT_TICKETS),
    )
)

QUARANTINE_ORDER_ITEMS_INVALID_SKU = f"""
SELECT *, '{checks.UNKNOWN_PRODUCT}' AS rejection_reason
FROM ({SILVER_ORDER_ITEMS_CLEAN}) ANTI JOIN ({SILVER_PRODUCTS}) USING (sku)
"""

# Timestamp column used to split each raw table into batches, and the first two batch cutoffs.
BATCH_TIME_COLUMNS = dict.fromkeys(
    ("orders", "order_items", "payments", "support_tickets"), "arrived_at"
)
BATCH_TIME_COLUMNS |= {"customers": "updated_at", "products": "created_at"}
BATCH_CUTOFFS = {1: "2026-04-01", 2: "2026-06-30"}


def override_inputs(statement: str, inputs: Mapping[str, str]) -> str:
    """Wrap the statement in CTEs that replace raw tables with the queries in ``inputs``."""
    input_ctes = ", ".join(
        f"given_{entity} AS ({query})" for entity, query in inputs.items()
    )
    alias_ctes = ", ".join(
        f"raw_{entity} AS (FROM given_{entity})" for entity in inputs
    )
    return f"WITH {input_ctes} FROM (WITH {alias_ctes} FROM ({statement}))"


def as_of_batch_sql(statement: str, batch_no: int) -> str:
    """Restrict the statement's inputs to the first ``batch_no`` of three batches."""
    if batch_no not in BATCH_CUTOFFS:
        return statement if batch_no else f"FROM ({statement}) LIMIT 0"
    filtered_inputs = {
        entity: f"FROM raw_{entity} WHERE {time_column} < '{BATCH_CUTOFFS[batch_no]}'"
        for entity, time_column in BATCH_TIME_COLUMNS.items()
    }
    return override_inputs(statement, filtered_inputs)


_ORDERS_WITH_PUBLISHED_FLAG = f"""
SELECT *, (user_id IN (SELECT user_id FROM raw_customers)) IS TRUE AS is_published
FROM ({KEYED_CLEAN_ORDERS})
"""

SILVER_ORDERS_INCREMENTAL = " UNION ALL ".join(
    f"SELECT {batch_no} AS batch_no, * FROM ({as_of_batch_sql(_ORDERS_WITH_PUBLISHED_FLAG, batch_no)})"
    for batch_no in (1, 2, 3)
)
