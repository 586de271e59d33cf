"""Purchase order totals by vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import line_amount, zero_if_null
from cartlake.operators.joins import with_parent_count


def purchases_by_vendor(
    po_lines: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ordered and outstanding value per vendor from the current purchase order lines.

    Lines with unknown vendors or unpublished products are flagged but included in the totals.
    """
    line_value = line_amount("unit_cost")
    is_outstanding = ~F.col("status").eqNullSafe("received")
    vendor_totals = (
        with_parent_count(po_lines, products, "sku", "listings")
        .groupBy("vendor_id")
        .agg(
            F.count_distinct("po_number").alias("purchase_orders"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("listings") == 0).alias("unknown_sku_lines"),
            zero_if_null(F.sum(line_value)).alias("ordered_value"),
            zero_if_null(F.sum(F.when(is_outstanding, line_value))).alias("open_value"),
        )
    )
    known_vendors = vendors.select(
        "vendor_id", F.lit(True).alias("is_known"), "vendor_name"
    )
    return known_vendors.join(vendor_totals, "vendor_id", "right").fillna(
        {"is_known": False}
    )
