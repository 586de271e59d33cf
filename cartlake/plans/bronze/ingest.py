"""Ingest source tables into bronze as full snapshots or cursor-based incremental loads.

Each run commits its rows, updated cursor and load history record atomically. A failed run
therefore leaves the table unchanged, and the next run resumes from the same position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.operators.dedupe import first_per_key
from cartlake.operators.evolution import evolve_schema
from cartlake.operators.merge import append_unseen, upsert
from cartlake.operators.rows import union_by_name
from cartlake.plans.bronze.specs import LoadSpec
from cartlake.session import job_settings
from cartlake.sources.base import Cursor, Source
from cartlake.storage.lake import BRONZE, Lake
from cartlake.storage.layout import SPLIT_DEFAULTS
from cartlake.storage.scratch import landed
from cartlake.storage.table import Table

RUN_SCHEMA = (
    "run struct<target_table string, run_no int, source_table string, source_location string, "
    "rows_taken bigint, cursor_before string, cursor_after string>"
)


@dataclass(frozen=True)
class LoadRun:
    """Metadata for one table load. Cursors are strings, as they may be timestamps or numbers."""

    target_table: str
    run_no: int
    source_table: str
    source_location: str
    rows_taken: int = 0
    cursor_before: str | None = None
    cursor_after: str | None = None

    def as_state(self, **metrics: Any) -> dict[str, Any]:
        """Return the table state that records this run and its metrics."""
        return {"run": asdict(replace(self, **metrics))}


def load_tables(
    lake: Lake,
    source: Source,
    specs: Sequence[LoadSpec],
    run_no: int | None = None,
    full_refresh: bool = False,
) -> list[LoadRun]:
    """Load the tables concurrently and return their run records.

    Args:
        run_no: Run number assigned by the scheduler. A retry with the same number skips tables
            that already loaded. By default, each table increments its own run number.
        full_refresh: Ignore the stored rows, cursor and inactive columns, and reload all data.
    """
    return run_concurrently(
        lake.spark,
        lambda spec: load_table(lake, source, spec, run_no, full_refresh),
        specs,
    )


def load_table(
    lake: Lake,
    source: Source,
    spec: LoadSpec,
    run_no: int | None = None,
    full_refresh: bool = False,
) -> LoadRun:
    """Load one table; see :func:`load_tables`."""
    table = lake.table(BRONZE, spec.destination, spec.periods)
    last_run = _get_last_run(table)
    if run_no is None:
        run_no = last_run.run_no + 1 if last_run else 1
    elif last_run and run_no <= last_run.run_no:
        return last_run
    if full_refresh:
        table.start_over(spec.periods)
    run = LoadRun(
        spec.destination, run_no, source.name_of(spec.source), source.location
    )
    load_fn = _load_snapshot if spec.mode == "snapshot" else _load_incremental
    load_fn(table, source, spec, run)
    return _get_last_run(table)


def read_load_history(lake: Lake) -> DataFrame:
    """Return the run records of all bronze tables, with the load time in ``loaded_at``."""
    versions = union_by_name(
        table.versions(RUN_SCHEMA) for table in lake.tables(BRONZE).values()
    )
    runs = versions.selectExpr("state.run.*", "published_at AS loaded_at").dropna(
        subset="run_no"
    )
    # Deduplicate: maintenance such as compaction commits versions that repeat the last run record.
    return first_per_key(runs, ["target_table", "run_no"], [F.asc("loaded_at")])


def _get_last_run(table: Table) -> LoadRun | None:
    return LoadRun(**table.state["run"]) if "run" in table.state else None


def _load_snapshot(table: Table, source: Source, spec: LoadSpec, run: LoadRun) -> None:
    rows, schema_state = evolve_schema(table, source.read(spec.source))
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows_taken"))
    table.replace(
        observed_df, lambda: {**schema_state, **run.as_state(**observation.get)}
    )


def _load_incremental(
    table: Table, source: Source, spec: LoadSpec, run: LoadRun
) -> None:
    cursor = last_run.cursor_after if (last_run := _get_last_run(table)) else None
    df = source.read(spec.source, _start(spec, cursor))
    max_cursor = F.greatest(
        F.max(spec.cursor), F.lit(cursor).cast(df.schema[spec.cursor].dataType)
    )
    agg_exprs = [
        F.count("*").alias("rows_taken"),
        max_cursor.cast("string").alias("cursor_after"),
    ]
    with _stage_batch(table, source, df, agg_exprs) as (batch, metrics):
        merge = upsert if spec.mode == "upsert" else append_unseen
        merge(
            table,
            batch,
            spec.keys,
            [spec.cursor],
            run.as_state(cursor_before=cursor, **metrics),
        )


@contextmanager
def _stage_batch(
    table: Table, source: Source, rows: DataFrame, figures: Sequence[Column]
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Stage ``rows`` for merging and yield the batch with a dict of the ``figures`` aggregates.

    A merge reads its batch several times, so the source is scanned once into a staging copy.
    For a live source, this also keeps the cursor consistent with the rows written. An initial
    load from files skips staging because it inserts every row without key lookups.
    """
    if source.is_rereadable and not table.exists:
        yield rows, rows.agg(*figures).first().asDict()
        return
    metrics = Observation()
    # A staging copy more compact than the source files would give each task more rows to sort.
    staged = landed(
        table.spark, rows.observe(metrics, *figures), compact=not source.is_rereadable
    )
    with job_settings(table.spark, SPLIT_DEFAULTS), staged as batch:
        yield batch, metrics.get


def _start(spec: LoadSpec, cursor: str | None) -> Cursor | None:
    """Return the saved cursor minus any lookback, or ``None`` to read from the beginning."""
    if cursor is None:
        return None
    if spec.lookback:
        cursor = (datetime.fromisoformat(cursor) - spec.lookback).isoformat(sep=" ")
    return Cursor(spec.cursor, cursor)
