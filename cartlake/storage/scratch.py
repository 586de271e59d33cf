"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import job_settings
from cartlake.storage.files import TemporaryFolder
from cartlake.storage.layout import PARQUET_OPTIONS, SPLIT_DEFAULTS

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    with job_settings(df.sparkSession):
        return df.checkpoint()


@contextmanager
def landed(
    spark: SparkSession, df: DataFrame, compact: bool = True
) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet for the duration of the ``with`` block.

    Every action then sees the same snapshot even if the source keeps changing. The data is read
    back with ``spark``, which restores adaptive query execution for micro-batches of stateful
    streams, whose own session disables it. ``compact`` uses the table write settings, trading CPU
    time for storage; otherwise the session's settings apply.
    """
    split_settings, options = (SPLIT_DEFAULTS, PARQUET_OPTIONS) if compact else ({}, {})
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as temp_dir:
        with job_settings(df.sparkSession, split_settings):
            df.write.options(**options).parquet(temp_dir)
        yield spark.read.schema(df.schema).parquet(temp_dir)
