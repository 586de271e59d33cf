"""Track quarantined payment events across consecutive refreshes.

Quarantine is rebuilt together with silver, so an event whose order has since arrived moves to
silver automatically. This audit reports which events were released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join
from cartlake.plans.silver.job import publish_tables
from cartlake.plans.silver.tables import DerivedTables
from cartlake.storage.lake import QUARANTINE, SILVER, Lake

PAYMENT_STEPS = (
    ((SILVER, "orders"), (SILVER, "payments_clean")),
    ((SILVER, "payments"), (QUARANTINE, "payments_invalid_fk")),
)


def refresh_payments(lake: Lake, tables: DerivedTables) -> None:
    """Rebuild only the silver and quarantine payment tables and their dependencies."""
    publish_tables(lake, tables, *PAYMENT_STEPS)


def release_payments(lake: Lake, tables: DerivedTables) -> DataFrame:
    """Refresh payments and return previously quarantined events, flagging those now in silver."""
    quarantined_df = lake.read(QUARANTINE, "payments_invalid_fk")
    refresh_payments(lake, tables)
    published_ids = tables.silver("payments").select("event_id")
    released_ids = skew_safe_join(
        published_ids, quarantined_df, "event_id", "left_semi", null_matches=True
    ).distinct()
    release_flags = released_ids.withColumn("is_released", F.lit(True))
    events = quarantined_df.select("event_id", "payment_id", "order_id", "amount")
    return skew_safe_join(
        events, release_flags, "event_id", "left", null_matches=True
    ).fillna(False)
