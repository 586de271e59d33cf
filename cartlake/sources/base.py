"""The source interface and cursor filtering used for ingestion."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.projection import with_utc_times


@dataclass(frozen=True)
class Cursor:
    """An incremental read position: a timestamp or numeric column and its value as a string."""

    column: str
    value: str


class Source(Protocol):
    """A data source that exposes tables by name."""

    # Whether a DataFrame returned by ``read`` is deterministic and cheap to re-evaluate.
    is_rereadable: ClassVar[bool]

    @property
    def location(self) -> str:
        """The source location recorded in the load history. Contains no credentials."""

    def name_of(self, table: str) -> str:
        """Return the table's name in the source system."""

    def read(self, table: str, after: Cursor | None = None) -> DataFrame:
        """Read the table with its current schema: all rows, or those strictly after the cursor."""


def filter_after_cursor(df: DataFrame, cursor: Cursor | None) -> DataFrame:
    """Return the rows strictly after the cursor, with timestamps normalized to UTC.

    The column is compared in its native type, before any cast, to allow predicate pushdown.
    """
    if cursor is not None:
        lower_bound = F.lit(cursor.value).cast(df.schema[cursor.column].dataType)
        df = df.filter(F.col(cursor.column) > lower_bound)
    return with_utc_times(df)
