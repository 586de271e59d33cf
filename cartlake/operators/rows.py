"""Create, union and replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small single-partition metrics DataFrame from literals, avoiding Python workers."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the label of each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def replicate_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(chunk))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + (chunk - 1), F.col(count_col))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )
