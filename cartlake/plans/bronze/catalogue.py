"""Ingest catalogue CSV files and quarantine malformed lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import PRODUCTS, Entity
from cartlake.functions.parsing import split_csv_fields, strict_cast, unquote_csv_field
from cartlake.functions.times import now
from cartlake.operators.quality import REJECTION_REASON
from cartlake.storage.lake import BRONZE, QUARANTINE, Lake
from cartlake.storage.scratch import landed

CATALOGUE_TABLE = "catalogue_products"
MALFORMED_LINES_TABLE = "catalogue_lines"

MALFORMED_LINE_REASON = "línea ilegible"


def read_records(
    spark: SparkSession, path: str, entity: Entity = PRODUCTS
) -> DataFrame:
    """Read CSV lines as ``file_name`` and ``line_text``, skipping headers and empty lines."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_name", "value AS line_text"
    )
    return lines.filter(~F.col("line_text").isin("", ",".join(entity.columns)))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from a table numbered by ``line_no``; see :func:`read_records`."""
    return lines.filter("line_no != 1 AND line_text != ''").select(
        "file_name", "line_text"
    )


def parse_records(records: DataFrame, entity: Entity = PRODUCTS) -> DataFrame:
    """Parse each ``line_text`` using the entity's schema.

    A line with the wrong field count, invalid quoting or a value that cannot be cast produces
    null fields, with the raw text preserved in ``rejected_line``.
    """
    split_df = records.withColumn(
        "_fields", split_csv_fields(F.col("line_text"), len(entity.types))
    )
    unquoted_df = split_df.withColumns(
        {
            f"_{name}": unquote_csv_field(F.get("_fields", index))
            for index, name in enumerate(entity.types)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            name: strict_cast(F.col(f"_{name}"), data_type)
            for name, data_type in entity.types.items()
        }
    )
    checks = [
        "_fields IS NOT NULL",
        *(f"(_{name} IS NULL) = ({name} IS NULL)" for name in entity.types),
    ]
    is_valid = F.col("_readable")
    return typed_df.withColumn("_readable", F.expr(" AND ".join(checks))).select(
        "file_name",
        *(F.when(is_valid, F.col(name)).alias(name) for name in entity.types),
        F.when(~is_valid, F.col("line_text")).alias("rejected_line"),
    )


def load_catalogue(
    lake: Lake, records: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite the bronze catalogue with valid rows and its quarantine with malformed lines."""
    with landed(lake.spark, parse_records(records)) as parsed_df:
        malformed_df = parsed_df.filter("rejected_line IS NOT NULL").select(
            "file_name",
            "rejected_line",
            F.lit(MALFORMED_LINE_REASON).alias(REJECTION_REASON),
        )
        lake.publish(QUARANTINE, MALFORMED_LINES_TABLE, malformed_df, run_time or now())
        valid_df = parsed_df.filter("rejected_line IS NULL").drop("rejected_line")
        lake.table(BRONZE, CATALOGUE_TABLE).replace(valid_df)
