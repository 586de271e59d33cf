"""Compute exact row and distinct id counts for stored tables, keeping task sizes bounded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.rows import union_with_labels, create_literal_df
from cartlake.session import job_settings
from cartlake.storage.lake import AUDIT, Lake

SIZES_TABLE = "table_sizes"
IDS_PER_TASK = 1_000_000

# Approximate shuffle size per id when ids are similar. A hash table needs many times more.
SHUFFLED_ID_BYTES = 8


def publish_sizes(
    lake: Lake, ids_by_table: Mapping[str, DataFrame], ids_per_task: int = IDS_PER_TASK
) -> DataFrame:
    """Write and return the row count and distinct non-null id count of each table.

    Each input DataFrame must have a single column, ``id``.
    """
    ids_df = union_with_labels("table_name", ids_by_table)
    sizes_df = ids_df.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )
    table_names_df = create_literal_df(
        lake.spark, [(name,) for name in ids_by_table], "table_name string"
    )
    shuffle_partitions = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, ids_df.count() // ids_per_task + 1)
    partition_bytes = ids_per_task * SHUFFLED_ID_BYTES
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            partition_bytes // 8
        ),
    }
    table = lake.table(AUDIT, SIZES_TABLE)
    with job_settings(lake.spark, aqe_settings):
        table.replace(table_names_df.join(sizes_df, "table_name", "left").fillna(0))
    return table.read()
