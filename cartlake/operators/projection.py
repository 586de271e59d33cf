"""Project and cast DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType


def cast_columns(
    df: DataFrame, types: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Select and cast the declared columns. Invalid values raise, or become null if ``lenient``."""
    cast = "try_cast" if lenient else "cast"
    return df.selectExpr(
        *(f"{cast}(`{name}` AS {dtype}) `{name}`" for name, dtype in types.items())
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing columns with null."""
    if df.columns == schema.names:
        return df
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing).select(schema.names)


def with_utc_times(df: DataFrame) -> DataFrame:
    """Cast TIMESTAMP_NTZ columns to TIMESTAMP in the session time zone (UTC in this library)."""
    ntz_columns = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    casts = {name: F.col(name).cast("timestamp") for name in ntz_columns}
    return df.withColumns(casts) if casts else df
