"""Profile bronze tables: nulls, padding, distinct counts, hot keys and category spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES
from cartlake.functions.sketches import distinct_sketch
from cartlake.functions.text import CHANNEL_ALIASES, COUNTRY_ALIASES, resolve_alias
from cartlake.operators.rows import union_with_labels, create_literal_df
from cartlake.plans.silver.checks import FOREIGN_KEYS
from cartlake.plans.silver.cleaning import CLEANING_SPECS
from cartlake.plans.silver.tables import Tables

# With this many counters, the frequent-items sketch's error is below 0.1% of the input rows.
MAX_TRACKED_VALUES = 4096

# Midpoint between the frequency that must be reported (1%) and the one that must not (0.5%).
HOT_KEY_THRESHOLD = 0.0075

# Alias maps used to normalize categorical values, keyed by (entity, column).
NORMALIZATION_MAPS = {
    ("customers", "country"): COUNTRY_ALIASES,
    ("orders", "channel"): CHANNEL_ALIASES,
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and padded value counts and approximate distinct counts per column.

    The table is scanned once, and each task emits a single fixed-size partial aggregate.
    """

    def build_column_profile(name: str, dtype: str) -> Column:
        column = F.col(name)
        is_padded = (
            column.startswith(" ") | column.endswith(" ")
            if dtype == "string"
            else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(is_padded).alias("padded_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )

    profiles = F.array(
        *(build_column_profile(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def compute_exact_column_stats(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column.

    Used to verify load completeness. ``char_count`` is null for non-string columns.
    """
    string_df = df.select([F.col(name).cast("string") for name in df.columns])
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.length("value") * F.col("count")).alias("char_count"),
    )
    column_types = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, kind string"
    )
    return (
        column_types.join(column_stats, "column_name", "left")
        .fillna(0)
        .withColumn(
            "char_count", F.when(F.col("kind") == "string", F.col("char_count"))
        )
        .drop("kind")
    )


def profile_bronze(tables: Tables) -> DataFrame:
    """Profile the columns of all six bronze entities."""
    return union_with_labels(
        "table_name", {name: profile_columns(tables.bronze(name)) for name in ENTITIES}
    )


def find_frequent_values(
    df: DataFrame, column: str, min_fraction: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find values estimated to occur in at least ``min_fraction`` of the column's non-null rows."""
    # Upper bound on how many values can meet the threshold, so top-k never truncates them.
    top_k = min(MAX_TRACKED_VALUES, int(2 / min_fraction))
    sketch = df.dropna(subset=column).selectExpr(
        "count(*) AS filled",
        f"approx_top_k(`{column}`, {top_k}, {MAX_TRACKED_VALUES}) AS frequent",
    )
    return (
        sketch.select("filled", F.inline("frequent").alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= min_fraction * F.col("filled"))
        .drop("filled")
    )


def hot_foreign_keys(tables: Tables) -> DataFrame:
    """Find hot keys (customers, products and placeholders) in the bronze foreign key columns."""
    hot_keys_by_column = {
        f"raw_{entity}.{foreign_key.column}": find_frequent_values(
            tables.bronze(entity), foreign_key.column
        )
        for entity, foreign_keys in FOREIGN_KEYS.items()
        for foreign_key in foreign_keys
    }
    return union_with_labels("column_name", hot_keys_by_column)


def category_spellings(tables: Tables) -> DataFrame:
    """Return each raw country and channel value with its normalized silver value and row count.

    Frequent unmapped values split groups in the gold tables and are worth adding as aliases.
    """

    def profile_spellings(entity: str, column: str) -> DataFrame:
        value_counts = (
            tables.bronze(entity).dropna(subset=column).groupBy(column).count()
        )
        return value_counts.select(
            F.col(column).alias("raw_value"),
            CLEANING_SPECS[entity].spellings[column](column).alias("standard_value"),
            resolve_alias(column, NORMALIZATION_MAPS[entity, column])
            .isNotNull()
            .alias("is_listed"),
            F.col("count").alias("row_count"),
        )

    return union_with_labels(
        "column_name",
        {".".join(key): profile_spellings(*key) for key in NORMALIZATION_MAPS},
    )
