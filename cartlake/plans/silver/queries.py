"""Run all or part of the silver job, using an archive's raw inputs as bronze.

Each query publishes to a new lake in the shared directory and returns the written data without
the run timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.functions.money import line_amount
from cartlake.functions.times import now
from cartlake.operators.quality import REJECTION_REASON
from cartlake.operators.rows import union_with_labels
from cartlake.plans.silver import job, serving
from cartlake.plans.silver.checks import QUARANTINE_CHECKS
from cartlake.plans.silver.incremental import BatchContext, update_silver
from cartlake.plans.silver.sizes import publish_sizes
from cartlake.plans.silver.tables import SILVER_TABLES, DerivedTables
from cartlake.sources.archive import CHANGE_TIME_COLUMNS, LAST_QUARTER_AND_DAY, Archive
from cartlake.storage.lake import QUARANTINE, SERVING, SILVER, Lake, drop_run_timestamps


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last entered record per customer, with standardised country and segment."""
    return _get_output_table(spark, data_dir, SILVER, "customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, if its price is positive."""
    return _get_output_table(spark, data_dir, SILVER, "products")


def silver_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised latest version of each source order, if it has an id."""
    return _get_output_table(spark, data_dir, SILVER, "orders_clean")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders that reference a published customer."""
    return _get_output_table(spark, data_dir, SILVER, "orders")


def silver_order_items_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's latest record, if it has an id and a positive quantity and price."""
    return _get_output_table(spark, data_dir, SILVER, "order_items_clean")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean order items of published products, once per matching published order."""
    return _get_output_table(spark, data_dir, SILVER, "order_items")


def silver_payments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment event log with replayed events deduplicated."""
    return _get_output_table(spark, data_dir, SILVER, "payments_clean")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean payment events, once per matching published order."""
    return _get_output_table(spark, data_dir, SILVER, "payments")


def silver_support_tickets_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ticket, with a standardised status."""
    return _get_output_table(spark, data_dir, SILVER, "support_tickets_clean")


def silver_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean tickets of published customers, once per matching published order."""
    return _get_output_table(spark, data_dir, SILVER, "support_tickets")


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with a missing id or a malformed email."""
    return _get_output_table(spark, data_dir, QUARANTINE, "customers")


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product records with a missing SKU or a non-positive price."""
    return _get_output_table(spark, data_dir, QUARANTINE, "products")


def quarantine_orders_null_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order versions with a null order id."""
    return _get_output_table(spark, data_dir, QUARANTINE, "orders_null_id")


def quarantine_orders_invalid_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders with no matching published customer."""
    return _get_output_table(spark, data_dir, QUARANTINE, "orders_invalid_fk")


def quarantine_order_items_invalid_values(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return raw order items with a non-positive quantity or unit price."""
    return _get_output_table(spark, data_dir, QUARANTINE, "order_items_invalid_values")


def quarantine_order_items_invalid_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean order items with no matching published order."""
    return _get_output_table(spark, data_dir, QUARANTINE, "order_items_invalid_fk")


def quarantine_order_items_invalid_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean order items with no matching published product."""
    return _get_output_table(spark, data_dir, QUARANTINE, "order_items_invalid_sku")


def quarantine_payments_invalid_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean payment events with no matching published order."""
    return _get_output_table(spark, data_dir, QUARANTINE, "payments_invalid_fk")


def quarantine_support_tickets_invalid_order_fk(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return clean tickets with no matching published order."""
    return _get_output_table(
        spark, data_dir, QUARANTINE, "support_tickets_invalid_order_fk"
    )


def quarantine_support_tickets_invalid_customer_fk(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return clean tickets with no matching published customer."""
    return _get_output_table(
        spark, data_dir, QUARANTINE, "support_tickets_invalid_customer_fk"
    )


def silver_transform_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver job; return row and distinct id counts for each output table."""
    lake = Lake.scratch(spark)
    tables = DerivedTables.of_archive(spark, data_dir)
    job.refresh_silver(lake, tables)
    entity_by_table = {(SILVER, name): entity for name, entity in SILVER_TABLES.items()}
    entity_by_table |= {
        (QUARANTINE, name): check.entity for name, check in QUARANTINE_CHECKS.items()
    }
    ids_by_table = {
        f"{layer}_{name}": tables.get(layer, name).selectExpr(
            f"{ENTITIES[entity].id_column} AS id"
        )
        for (layer, name), entity in entity_by_table.items()
    }
    return publish_sizes(lake, ids_by_table)


def silver_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = LAST_QUARTER_AND_DAY,
) -> DataFrame:
    """Load orders and customers in batches; return published and orphaned orders after each."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir, visible_from=CHANGE_TIME_COLUMNS)
    snapshots = {}
    for batch_no, batch in enumerate(archive.batches(cutoffs), start=1):
        bronze_dfs = {entity: batch.read(entity) for entity in ("customers", "orders")}
        update_silver(BatchContext(lake, batch_no, now()), bronze_dfs)
        published_df = lake.read(SILVER, "orders")
        quarantined_df = lake.read(QUARANTINE, "orders_invalid_fk")
        orders_df = drop_run_timestamps(
            published_df.unionByName(quarantined_df, allowMissingColumns=True)
        )
        snapshots[batch_no] = orders_df.withColumn(
            "is_published", F.isnull(REJECTION_REASON)
        ).drop(REJECTION_REASON)
    return union_with_labels("batch_no", snapshots)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail row counts for each of the ten quality rules."""
    lake = Lake.scratch(spark)
    job.measure_rules(lake, DerivedTables.of_archive(spark, data_dir), now())
    return job.read_rule_counts(lake).drop("run_time")


def write_month_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders and items by month; return row count, amount and time range per partition."""
    lake = Lake.scratch(spark)
    serving.publish_by_month(lake, DerivedTables.of_archive(spark, data_dir))
    amounts = {"orders": F.col("total"), "order_items": line_amount()}
    partition_stats = {
        name: lake.table(SERVING, name)
        .read_with_period()
        .groupBy("partition_month")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(amounts[name]).cast("decimal(31,2)").alias("amount"),
            F.min(date_column).alias("first_at"),
            F.max(date_column).alias("last_at"),
        )
        for name, date_column in serving.PARTITION_DATE_COLUMNS.items()
    }
    return union_with_labels("table_name", partition_stats)


def write_month_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders and items by month and key; return row, key and file stats per partition."""
    lake = Lake.scratch(spark)
    serving.publish_by_month(lake, DerivedTables.of_archive(spark, data_dir))

    def compute_partition_stats(name: str, key: str) -> DataFrame:
        table = lake.table(SERVING, name)
        df = table.periods.tagged(table.read().select("*", "_metadata.file_path"))
        return df.groupBy("partition_month").agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            F.count_distinct("file_path").alias("file_count"),
        )

    partition_stats = {
        name: compute_partition_stats(name, key)
        for name, key in serving.PARTITION_SORT_KEYS.items()
    }
    return union_with_labels("table_name", partition_stats)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four entities clustered by key; return row count, key count and key range per table."""
    lake = Lake.scratch(spark)
    serving.publish_clustered(lake, DerivedTables.of_archive(spark, data_dir))
    table_stats = {
        name: lake.read(SERVING, name)
        .groupBy(keys[0])
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count(keys[0]).alias("key_count"),
            F.min(keys[0]).alias("min_key"),
            F.max(keys[0]).alias("max_key"),
        )
        for name, keys in serving.CLUSTER_KEYS.items()
    }
    return union_with_labels("table_name", table_stats)


def _get_output_table(
    spark: SparkSession, data_dir: str, layer: str, name: str
) -> DataFrame:
    tables = DerivedTables.of_archive(spark, data_dir)
    job.publish_tables(Lake.scratch(spark), tables, [(layer, name)])
    return drop_run_timestamps(tables.get(layer, name))
