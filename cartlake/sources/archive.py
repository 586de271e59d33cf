"""An archive of raw inputs, from which any job can be run or replayed.

The archive is a directory of ``<name>.parquet`` tables. ``raw_<entity>`` holds every row ever
received for an entity. The four incremental entities also have ``arrived_at``, the time the row
became visible, which enables point-in-time reads of the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import CUSTOMERS, ENTITIES, PRODUCTS, Entity
from cartlake.functions.times import utc
from cartlake.session import set_utc_timezone
from cartlake.sources.base import Cursor, filter_after_cursor
from cartlake.sources.files import ParquetSource

ARRIVED_AT = "arrived_at"

# Default run times for a replay, excluding the final run. Callers can override them.
HALF_YEARLY_RUNS = (utc("2025-10-01"), utc("2026-04-01"))
LAST_QUARTER_AND_DAY = (utc("2026-04-01"), utc("2026-06-30"))

# Customers and products have no arrival time, so point-in-time reads use their own timestamps.
CHANGE_TIME_COLUMNS = {"customers": "updated_at", "products": "created_at"}


def get_arrival_schema(entity: Entity) -> str:
    """Return an entity's raw schema. Snapshot-loaded entities have no ``arrived_at`` column."""
    if entity in (CUSTOMERS, PRODUCTS):
        return entity.schema
    return f"{entity.schema}, {ARRIVED_AT} timestamp"


@dataclass(frozen=True)
class Archive:
    """A source of archived entity rows that became visible in the interval ``[since, until)``.

    A table without ``arrived_at`` is always read in full, unless ``visible_from`` maps it to
    another timestamp column. Rows with a null timestamp are treated as arriving last.
    """

    spark: SparkSession
    location: str
    since: datetime | None = None
    until: datetime | None = None
    visible_from: Mapping[str, str] = field(default_factory=dict)
    is_rereadable: ClassVar[bool] = True

    def __post_init__(self) -> None:
        set_utc_timezone(self.spark)

    def name_of(self, table: str) -> str:
        return f"raw_{table}"

    def read(self, table: str, after: Cursor | None = None) -> DataFrame:
        """Read an entity's rows using the source database schema."""
        return self.arrivals(table, after).drop(ARRIVED_AT)

    def arrivals(self, table: str, after: Cursor | None = None) -> DataFrame:
        """Read an entity's rows, including the arrival timestamp where available."""
        reader = self.spark.read.schema(get_arrival_schema(ENTITIES[table]))
        df = filter_after_cursor(
            reader.parquet(f"{self.location}/{self.name_of(table)}.parquet"), after
        )
        time_column = self.visible_from.get(table, ARRIVED_AT)
        if self.since is not None and time_column in df.columns:
            df = df.filter((F.col(time_column) >= self.since) | F.isnull(time_column))
        if self.until is not None and time_column in df.columns:
            df = df.filter(F.col(time_column) < self.until)
        return df

    def delivery(self, name: str) -> DataFrame:
        """Read a non-entity table in full, such as an export or a topic's messages."""
        return ParquetSource(self.spark, self.location).read(name)

    def as_of(self, timestamp: datetime | None) -> Archive:
        """Return a snapshot of the source just before ``timestamp``."""
        return replace(self, until=timestamp)

    def states(self, run_times: Sequence[datetime]) -> list[Archive]:
        """Return a snapshot of the source for each run time, followed by its current state."""
        return [self.as_of(run_time) for run_time in (*run_times, None)]

    def batches(self, cutoffs: Sequence[datetime]) -> list[Archive]:
        """Split the full archive into batches at the given arrival time cutoffs."""
        intervals = pairwise((None, *cutoffs, None))
        return [replace(self, since=since, until=until) for since, until in intervals]
