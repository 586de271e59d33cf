"""Access the ten silver and nine quarantine tables by name, from storage or derived from bronze.

Reports take a :class:`Tables`, so the same code runs against a lake or directly on raw inputs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import ENTITIES
from cartlake.functions.times import now
from cartlake.operators.joins import inner_join_parent, find_orphans, semi_join_parent
from cartlake.operators.quality import enforce_rules, rejected
from cartlake.operators.sequence import find_hot_keys
from cartlake.plans.history.versions import HISTORY_SPECS
from cartlake.plans.silver.checks import (
    FOREIGN_KEYS,
    OPTIONAL_QUARANTINE_CHECKS,
    QUARANTINE_CHECKS,
    OrphanCheck,
    ValueCheck,
)
from cartlake.plans.silver.cleaning import CLEANING_SPECS, CleaningSpec
from cartlake.sources.archive import Archive
from cartlake.storage.lake import BRONZE, QUARANTINE, SILVER, Lake, add_run_timestamp


def get_clean_table_name(entity: str) -> str:
    """Return an entity's clean silver table name. Without foreign keys, this is the final table."""
    return f"{entity}_clean" if entity in FOREIGN_KEYS else entity


# Maps each silver table name to its entity.
SILVER_TABLES = {
    name: entity
    for entity in ENTITIES
    for name in (get_clean_table_name(entity), entity)
}


class Tables(ABC):
    """Bronze, silver and quarantine tables, each pinned to its state at first access."""

    def __init__(self) -> None:
        self._frames: dict[tuple[str, str], DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        return self.get(BRONZE, name)

    def silver(self, name: str) -> DataFrame:
        return self.get(SILVER, name)

    def quarantine(self, name: str) -> DataFrame:
        return self.get(QUARANTINE, name)

    def published_once(self, entity: str) -> DataFrame:
        """Return an entity's published rows without the join fan-out from duplicate order IDs."""
        df = self.silver(get_clean_table_name(entity))
        for column, parent in FOREIGN_KEYS.get(entity, ()):
            df = semi_join_parent(
                df, self.silver(parent), column, ENTITIES[parent].id_column
            )
        return df

    def get(self, layer: str, name: str) -> DataFrame:
        if (layer, name) not in self._frames:
            self._frames[layer, name] = self._open(layer, name)
        return self._frames[layer, name]

    def use(self, layer: str, name: str, df: DataFrame) -> None:
        """Override a table with ``df`` for later lookups, e.g. with its newly written copy."""
        self._frames[layer, name] = df

    @abstractmethod
    def history(self, entity: str) -> tuple[DataFrame, list[Any]]:
        """Return an entity's version history and its hot keys."""

    @abstractmethod
    def _open(self, layer: str, name: str) -> DataFrame:
        """Load a table as a DataFrame."""


class StoredTables(Tables):
    """Tables read from the lake at their latest published version."""

    def __init__(self, lake: Lake) -> None:
        super().__init__()
        self._lake = lake

    def history(self, entity: str) -> tuple[DataFrame, list[Any]]:
        history_df = HISTORY_SPECS[entity].read(self._lake)
        return history_df, find_hot_keys(history_df, HISTORY_SPECS[entity].key)

    def _open(self, layer: str, name: str) -> DataFrame:
        return self._lake.read(layer, name)


class DerivedTables(Tables):
    """The canonical table definitions, expressed as lazy queries over bronze."""

    def __init__(
        self, read_bronze: Callable[[str], DataFrame], run_time: datetime | None = None
    ) -> None:
        super().__init__()
        self._read_bronze = read_bronze
        self.run_time = run_time or now()

    @classmethod
    def of_archive(cls, spark: SparkSession, data_dir: str) -> DerivedTables:
        """Derive the tables using an archive's raw inputs as the bronze layer."""
        return cls(Archive(spark, data_dir).read)

    def history(self, entity: str) -> tuple[DataFrame, list[Any]]:
        hot_keys = find_hot_keys(self.bronze(entity), HISTORY_SPECS[entity].key)
        return HISTORY_SPECS[entity].of(self.bronze(entity), hot_keys), hot_keys

    def checked(self, spec: CleaningSpec, deduped_df: DataFrame) -> DataFrame:
        """Build an entity's clean table by enforcing quality rules on its deduplicated rows."""
        valid_df = enforce_rules(deduped_df, spec.rules).select(*spec.columns)
        return add_run_timestamp(valid_df, SILVER, self.run_time)

    def _open(self, layer: str, name: str) -> DataFrame:
        if layer == BRONZE:
            return self._read_bronze(name)
        if layer == QUARANTINE:
            check = (QUARANTINE_CHECKS | OPTIONAL_QUARANTINE_CHECKS)[name]
            return add_run_timestamp(self._set_aside(check), QUARANTINE, self.run_time)
        if name in FOREIGN_KEYS:
            df = self.silver(get_clean_table_name(name))
            for column, parent in FOREIGN_KEYS[name]:
                parent_key = ENTITIES[parent].id_column
                df = inner_join_parent(df, self.silver(parent), column, parent_key)
            return df
        spec = CLEANING_SPECS[SILVER_TABLES[name]]
        return self.checked(spec, spec.choose(self.bronze(spec.entity.name)))

    def _set_aside(self, check: ValueCheck | OrphanCheck) -> DataFrame:
        if isinstance(check, ValueCheck):
            return rejected(self.bronze(check.entity), check.reasons())
        column, parent = check.foreign_key
        df = self.silver(get_clean_table_name(check.entity))
        return find_orphans(
            df, self.silver(parent), column, check.reason, ENTITIES[parent].id_column
        )
