"""Automatic schema evolution for stored tables.

New source columns are added and read as null for existing rows. Columns dropped from the source
are kept and marked inactive. If an inactive column reappears, its meaning may have changed, so
the load is rejected until the table is fully refreshed or the column is dropped manually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartlake.operators.projection import align_to_schema
from cartlake.storage.table import Table

INACTIVE_COLUMNS_KEY = "inactive_columns"


class SchemaChangeError(ValueError):
    """Raised when a source schema change cannot be applied to a table automatically."""


def inactive_columns(table: Table) -> list[str]:
    """Return the table's columns that are no longer in the source."""
    return table.state.get(INACTIVE_COLUMNS_KEY, [])


def evolve_schema(
    table: Table, batch: DataFrame
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the batch aligned to the evolved schema, and the inactive-column state to commit."""
    _validate_schema_compatibility(table, batch.schema)
    dropped = [name for name in table.schema.names if name not in batch.columns]
    return align_to_schema(batch, merge_schemas(table.schema, batch.schema)), {
        INACTIVE_COLUMNS_KEY: dropped
    }


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, inserting each new column after its predecessor in ``incoming``."""
    fields = list(existing)
    position = 0
    for field in incoming:
        names = [other.name for other in fields]
        if field.name in names:
            position = names.index(field.name)
        else:
            fields.insert(position, field)
        position += 1
    return StructType(fields)


def drop_inactive_column(table: Table, column: str) -> None:
    """Drop an inactive column from the table's data and state.

    The table is rewritten so that old values cannot reappear if the column name is later reused.
    """
    inactive = inactive_columns(table)
    if column not in inactive:
        raise ValueError(f"Column {column} of {table.path} is not inactive")
    table.replace(
        table.read().drop(column),
        {INACTIVE_COLUMNS_KEY: [name for name in inactive if name != column]},
    )


def _validate_schema_compatibility(table: Table, incoming: StructType) -> None:
    existing_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    for field in incoming:
        new_type = field.dataType.simpleString()
        if field.name in inactive_columns(table):
            raise SchemaChangeError(
                f"Inactive column {field.name} has returned to the source of {table.path}: "
                "run a full refresh or drop the column"
            )
        if existing_types.get(field.name, new_type) != new_type:
            raise SchemaChangeError(
                f"Column {field.name} of {table.path} has changed from "
                f"{existing_types[field.name]} to {new_type}: run a full refresh"
            )
