"""Sources for tables delivered as Parquet or CSV files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cartlake.concurrency import run_concurrently
from cartlake.operators.rows import union_by_name
from cartlake.sources.base import Cursor, filter_after_cursor
from cartlake.storage.files import Location

# UTF-8 with a header, quotes escaped by doubling, nulls as empty fields and no trimming.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
STRICT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}
MAX_HEADER_BYTES = 64 * 1024


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    location: str
    is_rereadable: ClassVar[bool] = True

    def name_of(self, table: str) -> str:
        return f"{table}.parquet"

    def read(self, table: str, after: Cursor | None = None) -> DataFrame:
        return filter_after_cursor(
            self.spark.read.parquet(f"{self.location}/{self.name_of(table)}"), after
        )


@dataclass(frozen=True)
class CsvSource:
    """A directory with one ``<table>.csv`` file or subdirectory per table, with explicit schemas.

    The read fails if a header or record does not match the schema. Lines may end in LF or CRLF.
    Fields may contain line breaks, so each file is read by a single task. ``options`` override
    ``STRICT_CSV_OPTIONS``; disabling ``multiLine`` lets Spark split files across tasks.
    """

    spark: SparkSession
    location: str
    schemas: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)
    is_rereadable: ClassVar[bool] = False

    def name_of(self, table: str) -> str:
        return f"{table}.csv"

    def read(self, table: str, after: Cursor | None = None) -> DataFrame:
        path = f"{self.location}/{self.name_of(table)}"
        schema = self.schemas[table]
        files = [unquote(uri) for uri in self.spark.read.text(path).inputFiles()]
        dfs = [
            self.spark.read.options(
                **{**STRICT_CSV_OPTIONS, **group_options, **self.options}
            ).csv(paths, schema)
            for group_options, paths in group_csv_files_by_header(self.spark, files)
            or [({}, [path])]
        ]
        return filter_after_cursor(union_by_name(dfs), after)


def group_csv_files_by_header(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[dict, list[str]]]:
    """Group CSV files by header, returning each group's ``lineSep`` option and escaped paths.

    Spark can auto-detect line endings, but then also rewrites those inside quoted fields.
    """

    def read_header(file: str) -> bytes:
        return Location(spark, file).head(MAX_HEADER_BYTES).partition(b"\n")[0]

    paths_by_header: dict[bytes, list[str]] = {}
    for file, header in zip(
        files, run_concurrently(spark, read_header, files), strict=True
    ):
        paths_by_header.setdefault(header, []).append(literal_path(file))
    return [
        ({"lineSep": "\r\n" if header.endswith(b"\r") else "\n"}, paths)
        for header, paths in paths_by_header.items()
    ]


def literal_path(file: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
