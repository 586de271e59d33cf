"""Audit row counts and data loss between the bronze and silver layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.functions.money import zero_if_null, percentage
from cartlake.functions.times import now
from cartlake.operators.joins import (
    skew_safe_join,
    find_orphans,
    with_parent_count,
    semi_join_parent,
)
from cartlake.operators.quality import (
    REJECTION_REASON,
    first_matching_reason,
    passes_rules,
)
from cartlake.operators.rows import union_with_labels, replicate_rows, union_by_name
from cartlake.plans.silver import cleaning
from cartlake.plans.silver.checks import (
    FOREIGN_KEYS,
    ORDER,
    QUARANTINE_CHECKS,
    OrphanCheck,
)
from cartlake.plans.silver.tables import Tables, get_clean_table_name
from cartlake.storage.lake import QUARANTINE, Lake

SILENT_DROPS_TABLE = "silent_drops"

# Maps each child table of orders to the output column that counts its join fan-out duplicates.
EXTRA_ROW_COLUMNS = {
    "order_items": "extra_item_rows",
    "payments": "extra_payment_rows",
    "support_tickets": "extra_ticket_rows",
}


def reconcile_rows(tables: Tables) -> DataFrame:
    """Reconcile bronze and silver row counts for each entity.

    Published rows equal raw rows, minus superseded, dropped and orphaned rows, plus the
    duplicates created by joining on non-unique order ids.
    """
    stage_counts = union_with_labels(
        "entity", {entity: _count_rows_by_stage(tables, entity) for entity in ENTITIES}
    )
    return stage_counts.join(_count_raw_rows(tables), "entity").selectExpr(
        "entity",
        "raw_rows",
        "raw_rows - chosen AS superseded_rows",
        "chosen - clean AS dropped_rows",
        "clean - conforming AS orphan_rows",
        "published_rows - conforming AS extra_copies",
        "published_rows",
    )


def summarise_quarantine(tables: Tables) -> DataFrame:
    """Count quarantined rows by table and reason, with their percentage of the entity's raw rows."""
    quarantine_dfs = {
        f"quarantine_{name}": tables.quarantine(name).select(
            F.lit(check.entity).alias("entity"), REJECTION_REASON
        )
        for name, check in QUARANTINE_CHECKS.items()
    }
    counts = (
        union_with_labels("table_name", quarantine_dfs)
        .groupBy("table_name", "entity", REJECTION_REASON)
        .count()
    )
    share_pct = percentage(F.col("count"), F.col("raw_rows")).cast("decimal(5,2)")
    return counts.join(_count_raw_rows(tables), "entity").select(
        "table_name",
        REJECTION_REASON,
        F.col("count").alias("row_count"),
        share_pct.alias("share_pct"),
    )


def silent_drops(tables: Tables) -> DataFrame:
    """Return the rows that silver drops without recording them in a quarantine table."""
    items = tables.bronze("order_items")
    not_quarantined = "(quantity <= 0 OR unit_price <= 0) IS NOT TRUE"
    deduped_items = cleaning.ORDER_ITEMS.choose(items).dropna(subset="order_item_id")
    deduped_products = cleaning.PRODUCTS.choose(tables.bronze("products")).dropna(
        subset="sku"
    )
    unknown_sku_items = find_orphans(
        tables.silver("order_items_clean"), tables.silver("products"), "sku", ""
    )
    dropped_dfs = {
        ("products", "null_value"): deduped_products.filter("price IS NULL"),
        ("order_items", "null_id"): items.filter(
            f"order_item_id IS NULL AND {not_quarantined}"
        ),
        ("order_items", "null_value"): deduped_items.filter(
            f"(quantity IS NULL OR unit_price IS NULL) AND {not_quarantined}"
        ),
        ("order_items", "unknown_sku"): semi_join_parent(
            unknown_sku_items, tables.silver("orders"), "order_id"
        ),
        ("payments", "null_id"): _get_dropped_null_id_events(tables),
        ("support_tickets", "null_id"): tables.bronze("support_tickets").filter(
            "ticket_id IS NULL"
        ),
    }
    return union_by_name(
        df.select(
            F.lit(entity).alias("entity"),
            F.lit(cause).alias("cause"),
            F.col(ENTITIES[entity].id_column).alias("record_id"),
            (
                "order_id"
                if entity in FOREIGN_KEYS
                else F.lit(None).cast("string").alias("order_id")
            ),
        )
        for (entity, cause), df in dropped_dfs.items()
    )


def publish_silent_drops(
    lake: Lake, tables: Tables, run_time: datetime | None = None
) -> DataFrame:
    """Publish the silently dropped rows to a dedicated quarantine table and return it."""
    return lake.publish(
        QUARANTINE, SILENT_DROPS_TABLE, silent_drops(tables), run_time or now()
    )


def orphan_causes(tables: Tables) -> DataFrame:
    """Count order items, payment events and tickets with no published order, by root cause.

    The order id is either null, belongs to an order that failed the customer foreign key check,
    appears only in superseded order versions, or does not appear in bronze orders.
    """
    orphan_dfs = {
        check.entity: tables.quarantine(name).select("order_id")
        for name, check in QUARANTINE_CHECKS.items()
        if isinstance(check, OrphanCheck) and check.foreign_key == ORDER
    }
    order_id_dfs = {
        True: tables.quarantine("orders_invalid_fk").select("order_id"),
        False: tables.bronze("orders").select("order_id"),
    }
    known_orders = (
        union_with_labels("rejected", order_id_dfs)
        .groupBy("order_id")
        .agg(F.max("rejected").alias("fate"))
    )
    cause = first_matching_reason(
        {
            "null_reference": F.isnull("order_id"),
            "customer_rejected": F.col("fate"),
            "id_superseded": ~F.col("fate"),
            "never_seen": F.isnull("fate"),
        }
    )
    orphan_counts = (
        union_with_labels("entity", orphan_dfs).groupBy("entity", "order_id").count()
    )
    return (
        orphan_counts.join(known_orders, "order_id", "left")
        .groupBy("entity", cause.alias("cause"))
        .agg(
            F.sum("count").alias("row_count"), F.count("order_id").alias("order_count")
        )
    )


def repeated_order_ids(tables: Tables) -> DataFrame:
    """Return duplicate order ids in silver and the number of extra child rows they cause.

    The join fan-out is computed from counts to avoid materialising the duplicate rows.
    """
    duplicates = (
        tables.silver("orders")
        .groupBy("order_id")
        .agg(F.count("*").alias("copies"), F.sum("total").alias("summed_total"))
        .filter("copies > 1")
    )
    child_dfs = {
        entity: _filter_by_other_foreign_keys(tables, entity)
        for entity in EXTRA_ROW_COLUMNS
    }
    child_counts = (
        union_with_labels("entity", child_dfs)
        .groupBy("order_id")
        .agg(
            *(
                F.count_if(F.col("entity") == entity).alias(entity)
                for entity in child_dfs
            )
        )
    )
    extra_row_exprs = [
        (zero_if_null(entity) * (F.col("copies") - 1)).alias(column)
        for entity, column in EXTRA_ROW_COLUMNS.items()
    ]
    return duplicates.join(child_counts, "order_id", "left").select(
        *duplicates.columns, *extra_row_exprs
    )


def misattributed_tickets(tables: Tables) -> DataFrame:
    """Return published tickets whose order does not belong to the ticket's customer.

    Silver validates both foreign keys of a ticket, but not their consistency with each other.
    """
    order_owners = (
        tables.silver("orders")
        .selectExpr("order_id", "user_id AS customer_id")
        .distinct()
    )
    tickets = tables.published_once("support_tickets")
    unmatched_tickets = skew_safe_join(
        tickets, order_owners, ["order_id", "customer_id"], "left_anti"
    )
    return unmatched_tickets.select(
        "ticket_id", "order_id", "customer_id", "status", "created_at"
    )


def _count_raw_rows(tables: Tables) -> DataFrame:
    counts = {
        name: tables.bronze(name).agg(F.count("*").alias("raw_rows"))
        for name in ENTITIES
    }
    return union_with_labels("entity", counts)


def _count_rows_by_stage(tables: Tables, entity: str) -> DataFrame:
    """Return one row with the entity's deduplicated, clean, conforming and published counts."""
    spec = cleaning.CLEANING_SPECS[entity]
    df = spec.choose(tables.bronze(entity))
    is_clean = passes_rules(spec.rules)
    fan_out: Column = is_clean.cast("bigint")
    for column, parent in FOREIGN_KEYS.get(entity, ()):
        df = with_parent_count(
            df, tables.silver(parent), column, parent, ENTITIES[parent].id_column
        )
        fan_out *= F.col(parent)
    return df.agg(
        F.count("*").alias("chosen"),
        F.count_if(is_clean).alias("clean"),
        F.count_if(fan_out > 0).alias("conforming"),
        zero_if_null(F.sum(fan_out)).alias("published_rows"),
    )


def _get_dropped_null_id_events(tables: Tables) -> DataFrame:
    """Return payment events with a null id, except the one retained by silver deduplication."""
    dfs_by_sign = {1: tables.bronze("payments"), -1: tables.silver("payments_clean")}
    events = union_with_labels(
        "sign",
        {sign: df.select("event_id", "order_id") for sign, df in dfs_by_sign.items()},
    )
    null_id_groups = events.filter("event_id IS NULL").groupBy("event_id", "order_id")
    return replicate_rows(null_id_groups.agg(F.sum("sign").alias("lost")), "lost")


def _filter_by_other_foreign_keys(tables: Tables, entity: str) -> DataFrame:
    """Return the order id of each clean row whose other foreign keys are all valid."""
    df = tables.silver(get_clean_table_name(entity))
    for column, parent in set(FOREIGN_KEYS[entity]) - {ORDER}:
        df = semi_join_parent(
            df, tables.silver(parent), column, ENTITIES[parent].id_column
        )
    return df.select("order_id")
