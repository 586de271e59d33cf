"""The six business entities and their schemas in the source database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Entity:
    """A source table definition: its business key and column types, in column order."""

    name: str
    id_column: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


CUSTOMERS = Entity(
    "customers",
    "user_id",
    {
        "source_row_id": "bigint",
        "user_id": "string",
        "name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "country": "string",
        "signup_date": "timestamp",
        "segment": "string",
        "updated_at": "timestamp",
    },
)

PRODUCTS = Entity(
    "products",
    "sku",
    {
        "sku": "string",
        "name": "string",
        "category": "string",
        "price": MONEY,
        "description": "string",
        "status": "string",
        "created_at": "timestamp",
    },
)

ORDERS = Entity(
    "orders",
    "order_id",
    {
        "source_row_id": "bigint",
        "order_id": "string",
        "user_id": "string",
        "order_date": "timestamp",
        "channel": "string",
        "status": "string",
        "total": MONEY,
        "updated_at": "timestamp",
    },
)

ORDER_ITEMS = Entity(
    "order_items",
    "order_item_id",
    {
        "order_item_id": "string",
        "order_id": "string",
        "sku": "string",
        "quantity": "int",
        "unit_price": MONEY,
        "created_at": "timestamp",
    },
)

PAYMENTS = Entity(
    "payments",
    "event_id",
    {
        "event_id": "string",
        "payment_id": "string",
        "order_id": "string",
        "method": "string",
        "amount": MONEY,
        "previous_status": "string",
        "new_status": "string",
        "event_timestamp": "timestamp",
    },
)

SUPPORT_TICKETS = Entity(
    "support_tickets",
    "ticket_id",
    {
        "ticket_id": "string",
        "order_id": "string",
        "subject": "string",
        "body_text": "string",
        "status": "string",
        "customer_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
)

ENTITIES = {
    entity.name: entity
    for entity in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SUPPORT_TICKETS)
}
