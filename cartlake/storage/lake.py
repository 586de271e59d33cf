"""Data lake storage, with one directory per layer and one subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import set_utc_timezone
from cartlake.storage.files import Location
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.scratch import new_scratch_path
from cartlake.storage.table import Table, find_latest_version

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"
CHANGES = "changes"
SERVING = "serving"
AUDIT = "audit"
MODELS = "models"
REPORTS = "reports"

# The processing timestamp column for each layer.
LAYER_TIMESTAMP_COLUMNS = {
    SILVER: "_silver_processed_at",
    QUARANTINE: "_quarantined_at",
    GOLD: "_gold_processed_at",
}


@dataclass(frozen=True)
class Lake:
    """Table storage for the jobs, rooted at any path or URL that Spark can write to."""

    spark: SparkSession
    root: str
    _seen_versions: dict[str, int] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        set_utc_timezone(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory for a standalone run."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(
        self, layer: str, name: str, partitioning: TimePartitioning | None = None
    ) -> Table:
        """Open a table at its latest version."""
        path = self.path(layer, name)
        version = find_latest_version(
            self.spark, path, self._seen_versions.get(path, 0)
        )
        self._seen_versions[path] = version
        return Table(self.spark, path, partitioning, version)

    def tables(self, layer: str) -> dict[str, Table]:
        """Open every published table in a layer."""
        names = Location(self.spark, f"{self.root}/{layer}").names("*")
        return {
            name: table for name in names if (table := self.table(layer, name)).exists
        }

    def create_views(self) -> None:
        """Register each table's current version as a temporary view named ``<layer>_<table>``."""
        for layer in Location(self.spark, self.root).names("*"):
            for name, table in self.tables(layer).items():
                table.read().createOrReplaceTempView(f"`{layer}_{name}`")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def progress_folder(self, layer: str, name: str) -> str:
        """Return the streaming checkpoint location, always colocated with the target table."""
        return f"{self.path(layer, name)}/progress"

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        if version is None:
            return self.table(layer, name).read()
        return Table(self.spark, self.path(layer, name), version=version).read()

    def publish(
        self, layer: str, name: str, df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Add the run timestamp, overwrite the table and return the stored rows."""
        table = self.table(layer, name)
        table.replace(add_run_timestamp(df, layer, run_time))
        return table.read()


def add_run_timestamp(df: DataFrame, layer: str, run_time: datetime) -> DataFrame:
    """Set the layer's processing timestamp column to ``run_time``."""
    return df.withColumn(LAYER_TIMESTAMP_COLUMNS[layer], F.lit(run_time))


def drop_run_timestamps(df: DataFrame) -> DataFrame:
    """Drop processing timestamps, leaving business columns that do not depend on the run time."""
    return df.drop(*LAYER_TIMESTAMP_COLUMNS.values())
