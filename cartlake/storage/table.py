"""Versioned tables with atomic commits on plain Parquet.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
goes to a new folder and is then committed by a small numbered manifest that lists the table's
active folders::

    orders/data/_write=w1f3.../partition_month=2026-05/part-...parquet
    orders/versions/0000000007.json

An interrupted write commits nothing. The manifest also stores job state, such as a load cursor,
so data and state always stay consistent. Nothing is overwritten or deleted. A table supports
only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.functions.times import now
from cartlake.session import job_settings
from cartlake.storage.files import Location
from cartlake.storage.layout import PARQUET_OPTIONS, SPLIT_DEFAULTS, TimePartitioning

# Job state to commit with the data. A callable is evaluated after the write, so that it can
# report metrics observed during it.
State = Mapping[str, Any] | Callable[[], Mapping[str, Any]]

# Auto-compaction threshold. Without it, a stream would leave one folder per micro-batch.
MAX_LOOSE_FOLDERS = 100


class Table:
    """A snapshot of a table as of when it was opened, plus this instance's own commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        periods: TimePartitioning | None = None,
        version: int | None = None,
    ) -> None:
        """Open the latest or given version. ``periods`` sets the partitioning of a new table."""
        self.spark = spark
        self.path = path
        self.version = find_latest_version(spark, path) if version is None else version
        self.start_over(periods)
        if self.version:
            self._adopt(
                json.loads(_version_file(spark, path, self.version).read_text())
            )

    def start_over(self, periods: TimePartitioning | None = None) -> None:
        """Reset to an empty table. Other readers see the existing rows until the next commit."""
        self.periods = periods
        self.schema = StructType()
        self.folders: list[str] = []
        self.loose_folders: list[str] = []
        self.state: dict[str, Any] = {}

    @property
    def exists(self) -> bool:
        return bool(self.schema.fields)

    def read(self, periods: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table, or scan only the partitions in ``periods``."""
        return self._scan(
            self.folders if periods is None else self._folders_of(periods)
        )

    def read_with_period(self) -> DataFrame:
        """Read the table with its partition column. Filters on that column prune partitions."""
        schema = StructType([*self.schema]).add(self.periods.name, "string")
        return self._scan(self.folders, schema, basePath=f"{self.path}/data").select(
            schema.names
        )

    def replace(self, df: DataFrame, state: State | None = None) -> None:
        """Replace all rows in the table with ``df``."""
        self._publish(self._schema_of(df), self._write(df), [], state)

    def append(self, df: DataFrame, state: State | None = None) -> None:
        """Append ``df``. Any columns it adds read as null for existing rows."""
        self._add(df, self.folders, state)

    def replace_periods(
        self, df: DataFrame, periods: Collection[str | None], state: State | None = None
    ) -> None:
        """Replace the partitions in ``periods`` with ``df``, without rewriting the others."""
        self._add(df, sorted(set(self.folders) - set(self._folders_of(periods))), state)

    def record(self, schema: StructType, state: State | None = None) -> None:
        """Commit new state, and any new columns, without writing data."""
        self._publish(
            self._extended_by(schema), self.folders, self.loose_folders, state
        )

    def compact(self) -> None:
        """Rewrite the rows appended since the last compaction into fewer, well-sized files."""
        if self.loose_folders:
            df = self._scan(self.loose_folders)
            compacted_folders = self._write(
                df if self.periods else df.hint("rebalance")
            )
            retained_folders = sorted(set(self.folders) - set(self.loose_folders))
            self._publish(self.schema, retained_folders + compacted_folders, [], None)

    def versions(self, state_schema: str) -> DataFrame:
        """Return the commit history: each version's number, time and requested state fields."""
        schema = f"version int, published_at timestamp, state struct<{state_schema}>"
        return self.spark.read.schema(schema).json(f"{self.path}/versions")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted runs, for retention cleanup."""
        all_folders = []
        for write_dir in Location(self.spark, f"{self.path}/data").names("_write=*"):
            partitions = Location(self.spark, f"{self.path}/data/{write_dir}").names(
                "partition_*"
            )
            all_folders += [f"{write_dir}/{partition}" for partition in partitions] or [
                write_dir
            ]
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(set(all_folders) - set(self.folders))
        ]

    def _folders_of(self, periods: Collection[str | None]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if self.periods.of_folder(folder) in periods
        ]

    def _add(
        self, df: DataFrame, retained_folders: list[str], state: State | None
    ) -> None:
        """Commit ``df`` alongside ``retained_folders``.

        A new folder is marked for compaction if its partition already has one.
        """
        schema = self._extended_by(self._schema_of(df))
        new_folders = self._write(df)
        existing_partitions = {folder.partition("/")[2] for folder in retained_folders}
        uncompacted = [
            folder for folder in self.loose_folders if folder in retained_folders
        ]
        uncompacted += [
            folder
            for folder in new_folders
            if folder.partition("/")[2] in existing_partitions
        ]
        self._publish(schema, retained_folders + new_folders, uncompacted, state)
        if len(uncompacted) >= MAX_LOOSE_FOLDERS:
            self.compact()

    def _schema_of(self, df: DataFrame) -> StructType:
        return (df.drop(self.periods.name) if self.periods else df).schema

    def _extended_by(self, schema: StructType) -> StructType:
        """Validate that ``schema`` preserves all existing columns and types, and return it."""
        types = {field.name: field.dataType for field in schema.toNullable()}
        if incompatible := [
            field.name
            for field in self.schema
            if types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"New rows for {self.path} lack or retype its columns {incompatible}"
            )
        return schema

    def _scan(
        self, folders: Iterable[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        reader = self.spark.read.schema(schema or self.schema).options(**options)
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"_write=w{uuid4().hex}"
        path = f"{self.path}/data/{write_dir}"
        with job_settings(df.sparkSession, SPLIT_DEFAULTS):
            if self.periods is None:
                df.write.options(**PARQUET_OPTIONS).parquet(path)
                return [write_dir]
            writer = self.periods.arranged(df).write.options(**PARQUET_OPTIONS)
            writer.partitionBy(self.periods.name).parquet(path)
        return [
            f"{write_dir}/{partition}"
            for partition in Location(self.spark, path).names("partition_*")
        ]

    def _publish(
        self,
        schema: StructType,
        folders: list[str],
        uncompacted: list[str],
        state: State | None,
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "published_at": now().isoformat(),
            "schema": schema.toNullable().jsonValue(),
            "periods": self.periods and asdict(self.periods),
            "folders": folders,
            "loose_folders": uncompacted,
            "state": {**self.state, **(state() if callable(state) else state or {})},
        }
        _version_file(self.spark, self.path, manifest["version"]).create_text(
            json.dumps(manifest)
        )
        self._adopt(manifest)

    def _adopt(self, manifest: Mapping[str, Any]) -> None:
        self.version = manifest["version"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.periods = manifest["periods"] and TimePartitioning(**manifest["periods"])
        self.folders = manifest["folders"]
        self.loose_folders = manifest["loose_folders"]
        self.state = manifest["state"]


def find_latest_version(spark: SparkSession, path: str, known_version: int = 0) -> int:
    """Find the latest version by exponential search from ``known_version``, avoiding a listing."""
    latest = (
        known_version
        if known_version and _version_file(spark, path, known_version).exists()
        else 0
    )
    step = 1
    while _version_file(spark, path, latest + step).exists():
        latest, step = latest + step, step * 2
    while step := step // 2:
        latest += step if _version_file(spark, path, latest + step).exists() else 0
    return latest


def _version_file(spark: SparkSession, path: str, version: int) -> Location:
    return Location(spark, f"{path}/versions/{version:010d}.json")
