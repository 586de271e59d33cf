"""Intermediate tables in shared cluster storage, which survive executor loss."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from cartlake.operators.joins import skew_safe_join
from cartlake.session import job_settings
from cartlake.storage.scratch import landed, new_scratch_path

STEP_DEFAULTS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full texts, so limit Arrow batches by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are kept for downstream use."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with job_settings(spark, STEP_DEFAULTS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_hash_join(
    texts: DataFrame, results: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join wide text rows to their narrow result rows using a shuffle hash join.

    ``results`` grows with the corpus, so it is never broadcast. Each task builds a hash table from
    its partition of ``results`` and streams the texts without sorting them.
    """
    return skew_safe_join(texts, results.hint("shuffle_hash"), join_key, how)


class Workspace:
    """Context manager for an operator's temporary tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._tables: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._tables)

    def store(self, df: DataFrame) -> DataFrame:
        cleanup = ExitStack()
        with job_settings(df.sparkSession, STEP_DEFAULTS):
            table = cleanup.enter_context(landed(df.sparkSession, df, compact=False))
        self._tables[table] = cleanup
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store` before the context exits."""
        for table in tables:
            self._tables.pop(table).close()
