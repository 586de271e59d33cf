"""Table partitioning and clustering for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_DATE_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task may have to sort its entire input split, which takes over ten times its size on disk.
SPLIT_BYTES = 16 * 1024 * 1024
SPLIT_DEFAULTS = {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}

# Parquet v2 delta-encodes sorted IDs. A split cannot be smaller than a row group.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(SPLIT_BYTES),
}


@dataclass(frozen=True)
class TimePartitioning:
    """Monthly or daily partitioning on a time column, with a separate partition for nulls."""

    column: str
    grain: Literal["month", "day"] = "month"

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"partition_{self.grain}"

    def of_row(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.date_format(self.column, PARTITION_DATE_FORMATS[self.grain])

    def found_in(self, *dfs: DataFrame) -> set[str | None]:
        """Collect the distinct partition values; the date range bounds the result size."""
        partitions_df = reduce(
            DataFrame.union, (df.select(self.of_row()) for df in dfs)
        )
        return {partition for (partition,) in partitions_df.distinct().collect()}

    def spanned_by(self, df: DataFrame, start: Column, end: Column) -> set[str | None]:
        """Return the partitions that overlap any row's interval from ``start`` to ``end``."""
        days = F.explode(F.sequence(start.cast("date"), end.cast("date")))
        return self.found_in(df.select(days.alias(self.column)))

    def of_folder(self, partition_dir: str) -> str | None:
        """Parse the partition value from a partition directory name."""
        partition = partition_dir.rpartition("=")[2]
        return None if partition == NULL_PARTITION else partition

    def tagged(self, df: DataFrame) -> DataFrame:
        """Add the partition column, which makes the write skip rebalancing."""
        return df.withColumn(self.name, self.of_row())

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, unless the column already exists.

        Rebalancing coalesces small partitions and splits large ones to produce well-sized files.
        """
        return (
            df
            if self.name in df.columns
            else self.tagged(df).hint("rebalance", self.name)
        )

    def gathered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Cluster rows by partition and key, then drop the partition column.

        Copies of the result can be written without rebalancing again.
        """
        return self.arranged(df).sortWithinPartitions(self.name, *keys).drop(self.name)


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows so that each file covers a narrow range of ``keys``.

    Lookups can then skip files using Parquet statistics. The input partition ID is the last range
    column, so even rows with identical keys can be spread across several files. If ``files`` is
    omitted, Spark chooses the file count based on the data size.
    """
    range_columns = [*keys, "_origin"]
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    repartitioned_df = salted_df.repartitionByRange(
        *([files] if files else []), *range_columns
    )
    return repartitioned_df.drop("_origin").sortWithinPartitions(*keys)
