"""Bronze load specifications: source tables, change detection and write modes."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from cartlake.storage.layout import TimePartitioning


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one source table into bronze.

    Attributes:
        source: the table to read.
        destination: the bronze table to write.
        mode: ``snapshot`` overwrites the table, ``upsert`` keeps the latest version of each key,
            and ``append`` inserts new keys without updating existing rows.
        keys: the columns that identify a row in an incremental load.
        cursor: the column whose value increases whenever a row is inserted or updated.
        lookback: the window to re-read before a saved timestamp cursor, to capture late-arriving
            rows and rows whose timestamp equals the cursor.
        periods: the table's time partitioning, which limits an upsert to the affected partitions.
        split_by: the numeric or timestamp column used to partition a database read. Defaults to
            the cursor.
    """

    source: str
    destination: str
    mode: Literal["snapshot", "upsert", "append"] = "snapshot"
    keys: tuple[str, ...] = ()
    cursor: str | None = None
    lookback: timedelta = timedelta(0)
    periods: TimePartitioning | None = None
    split_by: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in ("snapshot", "upsert", "append"):
            raise ValueError(f"{self.destination}: unknown load mode {self.mode!r}")
        if self.mode != "snapshot" and not (self.keys and self.cursor):
            raise ValueError(
                f"{self.destination}: an incremental load needs keys and a cursor"
            )
        if self.lookback < timedelta(0):
            raise ValueError(f"{self.destination}: a negative lookback would skip rows")


CUSTOMERS_LOAD = LoadSpec("customers", "customers", split_by="source_row_id")

PRODUCTS_LOAD = LoadSpec("products", "products", split_by="created_at")

# Upsert orders on their surrogate key so that rows with a null order_id are not collapsed into one.
ORDERS_LOAD = LoadSpec(
    "orders",
    "orders",
    "upsert",
    ("source_row_id",),
    "updated_at",
    periods=TimePartitioning("order_date"),
)

ORDER_ITEMS_LOAD = LoadSpec(
    "order_items", "order_items", "append", ("order_item_id",), "created_at"
)

PAYMENTS_LOAD = LoadSpec(
    "payments", "payments", "append", ("event_id",), "event_timestamp"
)

SUPPORT_TICKETS_LOAD = LoadSpec(
    "support_tickets",
    "support_tickets",
    "upsert",
    ("ticket_id",),
    "updated_at",
    periods=TimePartitioning("created_at"),
)

# Tables that are loaded together because they share a freshness requirement.
LOAD_GROUPS = {
    "reference_data": (CUSTOMERS_LOAD, PRODUCTS_LOAD),
    "orders": (ORDERS_LOAD, ORDER_ITEMS_LOAD),
    "payments": (PAYMENTS_LOAD,),
    "support_tickets": (SUPPORT_TICKETS_LOAD,),
}

ALL_LOADS = tuple(spec for group in LOAD_GROUPS.values() for spec in group)
INCREMENTAL_LOADS = tuple(spec for spec in ALL_LOADS if spec.mode != "snapshot")


def specs_from_json(text: str) -> list[LoadSpec]:
    """Parse a JSON array of load specs.

    Each object has the fields of :class:`LoadSpec`. ``lookback`` is an object such as
    ``{"days": 7}``, and ``periods`` is an object such as ``{"column": "order_date", "grain": "day"}``.
    """
    specs = []
    for fields in json.loads(text):
        converted = {
            "keys": tuple(fields.get("keys", ())),
            "lookback": timedelta(**fields.get("lookback", {})),
            "periods": (
                TimePartitioning(**fields["periods"]) if "periods" in fields else None
            ),
        }
        specs.append(LoadSpec(**{**fields, **converted}))
    return specs
