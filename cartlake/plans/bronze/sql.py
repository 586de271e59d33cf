"""DuckDB SQL that computes the expected output of the replayed bronze loads from the raw inputs."""

from cartlake.plans.silver.sql import (
    ITEM_TIEBREAKERS,
    ORDER_TIEBREAKERS,
    PAYMENT_TIEBREAKERS,
    TICKET_TIEBREAKERS,
    deduplicate_sql,
)

# Replay runs and their cutoffs. Each run only sees rows that arrived before its cutoff.
RUNS = """
(VALUES (1, TIMESTAMP '2025-10-01'), (2, TIMESTAMP '2026-04-01'), (3, TIMESTAMP 'infinity'))
AS runs(run_no, run_time)
"""

# (key column, cursor column) for each incrementally loaded table.
CURSORS = {
    "orders": ("source_row_id", "updated_at"),
    "order_items": ("order_item_id", "created_at"),
    "payments": ("event_id", "event_timestamp"),
    "support_tickets": ("ticket_id", "updated_at"),
}


def extracted_rows_sql(table: str, lookback_days: int = 0) -> str:
    """Build SQL for the rows extracted by each of the three runs, tagged with ``run_no``."""
    cursor = CURSORS[table][1]

    def cursor_filter(loaded_cte: str) -> str:
        watermark = f"(SELECT max({cursor}) FROM {loaded_cte})"
        return f"({watermark} IS NULL OR {cursor} > {watermark} - INTERVAL {lookback_days} DAYS)"

    return f"""
    WITH after_1 AS (SELECT *, 1 AS run_no FROM raw_{table} WHERE arrived_at < '2025-10-01'),
         after_2 AS (FROM after_1 UNION ALL SELECT *, 2 FROM raw_{table}
                     WHERE arrived_at < '2026-04-01' AND {cursor_filter("after_1")})
    FROM after_2 UNION ALL SELECT *, 3 FROM raw_{table} WHERE {cursor_filter("after_2")}
    """


def _bronze_table_sql(table: str, order_by: str, lookback_days: int = 0) -> str:
    return f"""
    SELECT * EXCLUDE (arrived_at, run_no)
    FROM ({extracted_rows_sql(table, lookback_days)}) {deduplicate_sql(CURSORS[table][0], order_by)}
    """


BRONZE_INGEST_REFERENCE_DATA = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT {key}) AS key_count, count(*) - count({key}) AS null_key_rows,
           max({time_column}) AS latest_change
    FROM raw_{table} WHERE {run_no} = 2 OR {time_column} < '2026-01-01'"""
    for run_no in (1, 2)
    for table, key, time_column in (
        ("customers", "user_id", "updated_at"),
        ("products", "sku", "created_at"),
    )
)

BRONZE_INGEST_ORDERS = _bronze_table_sql(
    "orders", f"updated_at DESC, {ORDER_TIEBREAKERS}"
)

BRONZE_INGEST_ORDER_ITEMS = _bronze_table_sql(
    "order_items", f"run_no, created_at DESC, {ITEM_TIEBREAKERS}"
)

BRONZE_INGEST_PAYMENTS = _bronze_table_sql(
    "payments", f"run_no, event_timestamp DESC, {PAYMENT_TIEBREAKERS}"
)

BRONZE_INGEST_SUPPORT_TICKETS = _bronze_table_sql(
    "support_tickets", f"updated_at DESC, {TICKET_TIEBREAKERS}"
)

CURSOR_LOOKBACK_INGEST = _bronze_table_sql(
    "payments", f"run_no, event_timestamp DESC, {PAYMENT_TIEBREAKERS}", 7
)

LOAD_HISTORY = " UNION ALL ".join(
    f"""SELECT '{table}' AS target_table, run_no, 'raw_{table}' AS source_table,
           count(arrived_at) AS rows_taken,
           max(max({cursor})) OVER (ORDER BY run_no ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
               AS cursor_before,
           max(max({cursor})) OVER (ORDER BY run_no) AS cursor_after
    FROM {RUNS} LEFT JOIN ({extracted_rows_sql(table)}) USING (run_no) GROUP BY run_no"""
    for table, (_, cursor) in CURSORS.items()
)

UPSERT_TOUCHED_MONTHS = f"""
SELECT * EXCLUDE (arrived_at), strftime(order_date, '%Y-%m') AS partition_month
FROM raw_orders
{deduplicate_sql("source_row_id", "updated_at DESC, arrived_at >= '2026-06-01' DESC", ORDER_TIEBREAKERS)}
"""

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)
_CSV_FIELD_EXPRS = ", ".join(
    f"regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {group_index})"
    for group_index in range(1, 8)
)

CSV_SCAN_PRODUCTS = rf"""
WITH split AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN [{_CSV_FIELD_EXPRS}]] AS f
    FROM product_csv_lines WHERE line_no != 1 AND line_text != ''
), typed AS (
    SELECT *, try_cast(f[4] AS DECIMAL(10, 2)) AS amount,
           try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS listed_at,
           regexp_full_match(line_text, '{_CSV_LINE_PATTERN}')
           AND (f[4] IS NULL
                OR regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)') AND amount IS NOT NULL)
           AND f[7] IS NOT DISTINCT FROM strftime(listed_at, '%Y-%m-%d %H:%M:%S') AS is_readable
    FROM split
)
SELECT file_name, f[1] AS sku, f[2] AS name, f[3] AS category, amount AS price,
       f[5] AS description, f[6] AS status, listed_at AS created_at
FROM typed WHERE is_readable
UNION ALL BY NAME
SELECT file_name, line_text AS rejected_line FROM typed WHERE NOT is_readable
"""
