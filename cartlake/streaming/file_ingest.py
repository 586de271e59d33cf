"""Incrementally ingest export files into bronze, each exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.streams import read_staged_files, stream_staged_paths
from cartlake.storage.files import Location
from cartlake.storage.lake import BRONZE, Lake
from cartlake.streaming.runner import BatchId, append_idempotent, run_stream


def ingest_files(
    lake: Lake,
    source_dir: str,
    file_format: str,
    target: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append new Parquet, CSV or JSON files to a bronze table, then stop.

    Rows are tagged with ``run_no``, which increments only on runs that find new files.
    """
    run_no = lake.table(BRONZE, target).state.get("run_no", 0) + 1

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        tagged_df = batch_df.withColumn("run_no", F.lit(run_no))
        append_idempotent(
            lake.table(BRONZE, target), tagged_df, batch_id, run_no=run_no
        )

    load_new_files(lake, source_dir, file_format, target, write_batch, options)


def load_new_files(
    lake: Lake,
    source_dir: str,
    file_format: str,
    target: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    options: Mapping[str, str] | None = None,
) -> None:
    """Pass rows from files not yet loaded into a bronze table to ``write_batch``, then stop.

    The schema is tracked by the table itself, so a column that first appears in a later file
    is added in the same commit as its rows. ``options`` are passed to the Spark reader.
    """
    reader_options = {"basePath": source_dir, **(options or {})}

    def process_batch(paths: DataFrame, batch_id: BatchId) -> None:
        if files := sorted(path for (path,) in paths.collect()):
            table_schema = lake.table(BRONZE, target).schema
            write_batch(
                read_staged_files(
                    lake.spark, files, file_format, table_schema, reader_options
                ),
                batch_id,
            )

    if Location(lake.spark, source_dir).exists():
        run_stream(
            stream_staged_paths(lake.spark, source_dir),
            lake.progress_folder(BRONZE, target),
            process_batch,
        )
