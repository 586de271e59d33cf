"""Foreign keys between entities, and the checks that route rows to each quarantine table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.text import EMAIL_PATTERN

# Rejection reasons. Consumers of the quarantine tables filter on these exact strings.
NULL_USER_ID = "user_id nulo"
MALFORMED_EMAIL = "formato de email inválido"
NULL_SKU = "sku nulo"
INVALID_PRICE = "precio inválido"
NULL_ORDER_ID = "order_id nulo"
INVALID_QUANTITY_AND_PRICE = "cantidad y precio unitario inválidos"
INVALID_QUANTITY = "cantidad negativa o cero"
INVALID_UNIT_PRICE = "precio unitario negativo o cero"
UNKNOWN_USER = "user_id no existe en customers"
UNKNOWN_CUSTOMER = "customer_id no existe en customers"
UNKNOWN_PRODUCT = "sku no existe en products"
UNKNOWN_ORDER = (
    "order_id no existe en orders (posible order_id nulo/eliminado en origen)"
)


class ForeignKey(NamedTuple):
    """A column that must reference a published row of the ``parent`` entity."""

    column: str
    parent: str


class ValueCheck(NamedTuple):
    """Quarantines raw rows of any version, using the first reason whose SQL condition is true."""

    entity: str
    conditions: Mapping[str, str]

    def reasons(self) -> dict[str, Column]:
        return {
            reason: F.expr(condition) for reason, condition in self.conditions.items()
        }


class OrphanCheck(NamedTuple):
    """Quarantines clean rows with no published parent, so rejections cascade to child entities."""

    entity: str
    foreign_key: ForeignKey
    reason: str


ORDER_CUSTOMER_FK = ForeignKey("user_id", "customers")
ORDER = ForeignKey("order_id", "orders")
PRODUCT_FK = ForeignKey("sku", "products")
TICKET_CUSTOMER_FK = ForeignKey("customer_id", "customers")

# Join orders last: order_id is not unique, and only rows passing the other checks should fan out.
FOREIGN_KEYS = {
    "orders": (ORDER_CUSTOMER_FK,),
    "order_items": (PRODUCT_FK, ORDER),
    "payments": (ORDER,),
    "support_tickets": (TICKET_CUSTOMER_FK, ORDER),
}

QUARANTINE_CHECKS: dict[str, ValueCheck | OrphanCheck] = {
    "customers": ValueCheck(
        "customers",
        {
            NULL_USER_ID: "user_id IS NULL",
            MALFORMED_EMAIL: f"email NOT RLIKE r'{EMAIL_PATTERN}'",
        },
    ),
    "products": ValueCheck(
        "products", {NULL_SKU: "sku IS NULL", INVALID_PRICE: "price <= 0"}
    ),
    "orders_null_id": ValueCheck("orders", {NULL_ORDER_ID: "order_id IS NULL"}),
    "orders_invalid_fk": OrphanCheck("orders", ORDER_CUSTOMER_FK, UNKNOWN_USER),
    "order_items_invalid_values": ValueCheck(
        "order_items",
        {
            INVALID_QUANTITY_AND_PRICE: "quantity <= 0 AND unit_price <= 0",
            INVALID_QUANTITY: "quantity <= 0",
            INVALID_UNIT_PRICE: "unit_price <= 0",
        },
    ),
    "order_items_invalid_fk": OrphanCheck("order_items", ORDER, UNKNOWN_ORDER),
    "payments_invalid_fk": OrphanCheck("payments", ORDER, UNKNOWN_ORDER),
    "support_tickets_invalid_order_fk": OrphanCheck(
        "support_tickets", ORDER, UNKNOWN_ORDER
    ),
    "support_tickets_invalid_customer_fk": OrphanCheck(
        "support_tickets", TICKET_CUSTOMER_FK, UNKNOWN_CUSTOMER
    ),
}

# Opt-in, because consumers of the quarantine layer may expect only the nine tables above.
OPTIONAL_QUARANTINE_CHECKS = {
    "order_items_invalid_sku": OrphanCheck("order_items", PRODUCT_FK, UNKNOWN_PRODUCT),
}
