"""Ingest staged ERP exports: full vendor master snapshots and incremental purchase order changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.dedupe import latest
from cartlake.operators.merge import upsert
from cartlake.storage.files import Location
from cartlake.storage.lake import BRONZE, Lake
from cartlake.storage.layout import TimePartitioning
from cartlake.streaming.file_ingest import load_new_files
from cartlake.streaming.runner import BatchId

VENDORS_TABLE = "erp_vendor_master"
PURCHASE_ORDERS_TABLE = "erp_purchase_orders"

LINE_KEYS = ("po_number", "po_line")
CHANGE_SEQUENCE_COLUMNS = ("changed_at", "export_no")


def load_vendor_master(
    lake: Lake, staging_dir: str, export_date: date | None = None
) -> None:
    """Overwrite the vendor master with a full export, defaulting to the latest.

    Each export is a directory of Parquet files at ``<staging_dir>/export_date=<yyyy-MM-dd>``.
    """
    partition = Location(lake.spark, staging_dir).last_name(
        f"export_date={export_date or '*'}"
    )
    if partition is None:
        raise FileNotFoundError(f"No such vendor export is staged in {staging_dir}")
    vendors = lake.spark.read.option("basePath", staging_dir).parquet(
        f"{staging_dir}/{partition}"
    )
    lake.table(BRONZE, VENDORS_TABLE).replace(latest(vendors, ["vendor_id"]))


def load_purchase_orders(
    lake: Lake,
    staging_dir: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Upsert the changes from all unprocessed files, then stop.

    Deleted lines are retained as tombstones with ``is_deleted`` set, so a late-arriving older
    change cannot restore them. :func:`read_purchase_orders` filters them out.
    """

    def upsert_batch(changes: DataFrame, _batch_id: BatchId) -> None:
        table = lake.table(
            BRONZE, PURCHASE_ORDERS_TABLE, TimePartitioning("changed_at")
        )
        upsert(
            table, changes, LINE_KEYS, CHANGE_SEQUENCE_COLUMNS, batch_wins_ties=False
        )

    load_new_files(
        lake, staging_dir, file_format, PURCHASE_ORDERS_TABLE, upsert_batch, options
    )


def read_purchase_orders(lake: Lake) -> DataFrame:
    """Read purchase order lines from bronze, excluding soft-deleted lines."""
    return _exclude_deleted(lake.read(BRONZE, PURCHASE_ORDERS_TABLE))


def get_current_purchase_orders(changes: DataFrame) -> DataFrame:
    """Compute the current purchase order lines directly, as if all ``changes`` had been loaded."""
    return _exclude_deleted(latest(changes, LINE_KEYS, *CHANGE_SEQUENCE_COLUMNS))


def get_current_vendors(exports: DataFrame) -> DataFrame:
    """Compute the vendor master directly, as if the latest of ``exports`` had been loaded."""
    latest_date = exports.select(F.max("export_date")).scalar()
    return latest(exports.filter(F.col("export_date") == latest_date), ["vendor_id"])


def _exclude_deleted(lines: DataFrame) -> DataFrame:
    return lines.filter("is_deleted IS NOT TRUE").drop("is_deleted")
