"""Streaming sources for Kafka topics and file landing directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.evolution import merge_schemas
from cartlake.operators.projection import align_to_schema, with_utc_times
from cartlake.operators.rows import union_by_name
from cartlake.sources.files import (
    STRICT_CSV_OPTIONS,
    group_csv_files_by_header,
    literal_path,
)
from cartlake.storage.files import Location

# Schema of Kafka messages, whether read from the broker or from archived files.
MESSAGE_SCHEMA = (
    "kafka_offset bigint, kafka_partition bigint, kafka_timestamp timestamp, "
    "message_key string, message_value binary"
)

# By default, Spark ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Reader options for each staged file format. A malformed record fails the load.
FILE_FORMAT_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "csv": {**STRICT_CSV_OPTIONS, "inferSchema": "true"},
    "json": {"inferTimestamp": "true", "mode": "FAILFAST"},
}

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
MAX_FILES_PER_BATCH = 10_000


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic, starting at the latest offsets or resuming from the checkpoint.

    The result has ``MESSAGE_SCHEMA``. ``options`` are passed to Spark's Kafka connector, which
    must be on the classpath.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    return spark.readStream.load(format="kafka", **kafka_options).selectExpr(
        "offset AS kafka_offset",
        "bigint(partition) AS kafka_partition",
        "timestamp AS kafka_timestamp",
        "string(key) AS message_key",
        "value AS message_value",
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files with an explicit schema, in file arrival order."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit)
        .parquet(source_dir)
    )


def skip_existing_files(df: DataFrame, source_dir: str, marker_path: str) -> DataFrame:
    """Exclude files that already existed when a :func:`read_parquet_stream` stream first started.

    This is the file equivalent of starting at Kafka's latest offsets. The latest modification time
    at that point is saved to ``marker_path``, so a restart does not skip files that arrived since.
    """
    spark = df.sparkSession
    marker = Location(spark, marker_path)
    if not marker.exists():
        max_mtime_df = spark.read.load(source_dir, "binaryFile").agg(
            F.unix_micros(F.max("modificationTime"))
        )
        marker.create_text(str(max_mtime_df.first()[0] or 0))
    file_mtime = F.unix_micros(F.col("_metadata.file_modification_time"))
    return df.filter(file_mtime > int(marker.read_text()))


def stream_staged_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``path`` of each file that lands in a directory, without opening the files."""
    reader = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS,
        recursiveFileLookup="true",
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
    )
    return reader.load(source_dir, "binaryFile", FILE_LISTING_SCHEMA).select("path")


def read_staged_files(
    spark: SparkSession,
    files: Sequence[str],
    file_format: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read staged files with schema evolution, extending ``schema`` with any new columns.

    Text formats use the existing column types and infer types only for new columns. Columns
    missing from a file are filled with nulls.
    """
    is_csv = file_format == "csv"
    groups = (
        group_csv_files_by_header(spark, files)
        if is_csv
        else [({}, list(map(literal_path, files)))]
    )
    dfs = []
    for group_options, paths in groups:
        read_options = {**FILE_FORMAT_OPTIONS[file_format], **group_options, **options}
        load = partial(spark.read.load, paths, file_format, **read_options)
        if file_format == "parquet":
            dfs.append(_restore_column_order(with_utc_times(load()), schema))
        else:
            file_schema = load(inferSchema="false").schema
            if is_csv and not set(file_schema.names) <= set(schema.names):
                file_schema = load().schema
            fields = [
                schema[field.name] if field.name in schema.names else field
                for field in file_schema
            ]
            dfs.append(load(StructType(fields)))
        schema = merge_schemas(schema, dfs[-1].schema)
    return union_by_name(align_to_schema(df, schema) for df in dfs)


def _restore_column_order(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the source column order, since schema merging puts new columns last.

    The order comes from the file containing the row with the most non-null new columns.
    """
    not_null_flags = [
        F.isnotnull(name).cast("int") for name in df.columns if name not in schema.names
    ]
    if not not_null_flags or len(df.inputFiles()) == 1:
        return df
    reference_path = df.select(
        F.max_by("_metadata.file_path", sum(not_null_flags))
    ).first()[0]
    if reference_path is None:
        return df
    reference_schema = df.sparkSession.read.parquet(
        literal_path(unquote(reference_path))
    ).schema
    return df.select(merge_schemas(reference_schema, df.schema).names)
