"""Per-entity cleaning: cast types, deduplicate by key, normalize values, then validate.

Deduplication runs before validation, so a key whose latest version is invalid is dropped rather
than falling back to an older version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import entities
from cartlake.entities import Entity
from cartlake.functions.text import (
    EMAIL_PATTERN,
    normalized,
    standard_channel,
    standard_country,
)
from cartlake.operators.dedupe import first_per_key, latest
from cartlake.operators.projection import cast_columns
from cartlake.operators.quality import Rule, enforce_rules


@dataclass(frozen=True)
class CleaningSpec:
    """Specification for cleaning one entity's bronze rows.

    Attributes:
        key: the deduplication key; nulls form one group.
        newest: the ordering column; the row with the greatest value is kept for each key.
        columns: the columns published to silver.
        rules: the data quality rules applied after deduplication.
        spellings: maps a column name to the function that normalizes its values.
        newest_is_unique: whether ``newest`` is unique. If so, no tiebreakers are needed, which
            allows column pruning.
    """

    entity: Entity
    key: str
    newest: str
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    spellings: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    newest_is_unique: bool = False

    @property
    def is_verbatim(self) -> bool:
        """Whether silver keeps every column of a valid row without normalizing any values."""
        return not self.spellings and set(self.columns) == set(self.entity.columns)

    def choose(self, bronze_df: DataFrame) -> DataFrame:
        """Return the latest row per key, cast and normalized but not yet validated."""
        typed_df = cast_columns(bronze_df, self.entity.types)
        if self.newest_is_unique:
            return self.standardise(
                first_per_key(typed_df, [self.key], [F.desc(self.newest)])
            )
        return self.standardise(latest(typed_df, [self.key], self.newest))

    def standardise(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: normalize(name) for name, normalize in self.spellings.items()}
        )

    def clean(self, bronze_df: DataFrame) -> DataFrame:
        """Return the deduplicated rows that pass the drop rules, retaining any surrogate key."""
        return enforce_rules(self.choose(bronze_df), self.rules)


def _get_business_columns(entity: Entity) -> tuple[str, ...]:
    return tuple(column for column in entity.columns if column != "source_row_id")


def _not_null(column: str, action: str = "drop") -> Rule:
    return Rule(f"{column}_not_null", f"{column} IS NOT NULL", action)


# Keep each customer's most recently inserted record, regardless of updated_at.
CUSTOMERS = CleaningSpec(
    entities.CUSTOMERS,
    key="user_id",
    newest="source_row_id",
    newest_is_unique=True,
    columns=_get_business_columns(entities.CUSTOMERS),
    spellings={"country": standard_country, "segment": normalized},
    rules=(
        _not_null("user_id"),
        Rule("valid_email_format", f"email RLIKE r'{EMAIL_PATTERN}'", "warn"),
    ),
)

PRODUCTS = CleaningSpec(
    entities.PRODUCTS,
    key="sku",
    newest="created_at",
    columns=tuple(entities.PRODUCTS.columns),
    spellings={"status": normalized},
    rules=(_not_null("sku"), Rule("valid_price", "price > 0")),
)

# Deduplicate on the surrogate key: using order_id would collapse all null-id orders into one row.
ORDERS = CleaningSpec(
    entities.ORDERS,
    key="source_row_id",
    newest="updated_at",
    columns=_get_business_columns(entities.ORDERS),
    spellings={"channel": standard_channel, "status": normalized},
    rules=(_not_null("order_id"),),
)

ORDER_ITEMS = CleaningSpec(
    entities.ORDER_ITEMS,
    key="order_item_id",
    newest="created_at",
    columns=tuple(entities.ORDER_ITEMS.columns),
    rules=(
        _not_null("order_item_id"),
        Rule("valid_quantity", "quantity > 0"),
        Rule("valid_unit_price", "unit_price > 0"),
    ),
)

# Payments are an event log: deduplicate replayed events but keep each payment's full history.
PAYMENTS = CleaningSpec(
    entities.PAYMENTS,
    key="event_id",
    newest="event_timestamp",
    columns=tuple(entities.PAYMENTS.columns),
    rules=(_not_null("event_id", "warn"),),
)

SUPPORT_TICKETS = CleaningSpec(
    entities.SUPPORT_TICKETS,
    key="ticket_id",
    newest="updated_at",
    columns=(
        "ticket_id",
        "order_id",
        "customer_id",
        "subject",
        "body_text",
        "status",
        "created_at",
        "updated_at",
    ),
    spellings={"status": normalized},
    rules=(_not_null("ticket_id"),),
)

CLEANING_SPECS = {
    spec.entity.name: spec
    for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SUPPORT_TICKETS)
}
