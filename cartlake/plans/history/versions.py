"""SCD2 histories that keep every observed version of an entity, ordered by ``updated_at``.

Bronze holds only the current version of an order or ticket. A history is built incrementally by
merging each new bronze snapshot, or backfilled from an archive of every row received.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.merge import BatchKeys, merge
from cartlake.operators.projection import cast_columns
from cartlake.operators.sequence import find_hot_keys
from cartlake.operators.temporal import build_version_history
from cartlake.plans.silver.cleaning import (
    CUSTOMERS,
    ORDERS,
    SUPPORT_TICKETS,
    CleaningSpec,
)
from cartlake.storage.lake import SILVER, Lake
from cartlake.storage.layout import TimePartitioning


@dataclass(frozen=True)
class HistorySpec:
    """Specification for building and maintaining one entity's SCD2 history.

    Attributes:
        cleaning: provides the history's key and value normalization.
        ties: tiebreaker columns for rows with the same key and timestamp. The row with the
            greatest values is kept; by default, the raw column values are compared.
    """

    cleaning: CleaningSpec
    ties: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.cleaning.key

    @property
    def table(self) -> str:
        return f"{self.cleaning.entity.name}_history"

    @property
    def columns(self) -> list[str]:
        value_columns = [
            name
            for name in self.cleaning.columns
            if name not in (self.key, "updated_at")
        ]
        return [self.key, *value_columns, "valid_from", "valid_to", "is_current"]

    def of(
        self, changes: DataFrame, hot_keys: Collection[Any] | None = None
    ) -> DataFrame:
        """Build the history from raw change records without writing it."""
        return self._drawn(
            cast_columns(changes, self.cleaning.entity.types), hot_keys
        ).select(self.columns)

    def read(self, lake: Lake) -> DataFrame:
        """Read the history table from the silver layer."""
        return lake.read(SILVER, self.table).select(self.columns)

    def merge(self, lake: Lake, changes: DataFrame) -> None:
        """Merge a batch of raw change records into the history table.

        Validity intervals are recomputed for the batch's keys, so a late-arriving version splits
        the interval it falls in. The merge is idempotent and independent of batch order.
        """
        valid_changes = cast_columns(changes, self.cleaning.entity.types).dropna(
            subset=[self.key, "updated_at"]
        )

        def rebuild_intervals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            hot_keys = find_hot_keys(existing_df.unionByName(batch_df), self.key)
            return self._drawn(
                self._received(existing_df).unionByName(valid_changes), hot_keys
            )

        new_versions = valid_changes.withColumnRenamed(
            "updated_at", "valid_from"
        ).withColumns(
            {"valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
        )
        table = lake.table(SILVER, self.table, TimePartitioning("valid_from"))
        merge(
            table,
            self._standardised(new_versions),
            BatchKeys(valid_changes, [self.key]),
            rebuild_intervals,
        )

    def _drawn(self, df: DataFrame, hot_keys: Collection[Any] | None) -> DataFrame:
        tiebreakers = [F.desc(column) for column in self.ties]
        return self._standardised(
            build_version_history(df, self.key, "updated_at", tiebreakers, hot_keys)
        )

    def _standardised(self, versions: DataFrame) -> DataFrame:
        """Normalize versions for storage, keeping raw values to break ties with later batches."""
        raw_columns = {
            f"_raw_{column}": F.col(column) for column in self.cleaning.spellings
        }
        return self.cleaning.standardise(versions.withColumns(raw_columns))

    def _received(self, versions: DataFrame) -> DataFrame:
        """Reconstruct the raw change records from stored versions."""
        raw_columns = {
            column: F.col(f"_raw_{column}") for column in self.cleaning.spellings
        }
        raw_df = versions.withColumns(
            {**raw_columns, "updated_at": F.col("valid_from")}
        )
        return raw_df.select(self.cleaning.entity.columns)


HISTORY_SPECS = {
    "customers": HistorySpec(CUSTOMERS, ties=("source_row_id",)),
    "orders": HistorySpec(ORDERS),
    "support_tickets": HistorySpec(SUPPORT_TICKETS),
}
