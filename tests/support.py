"""Helpers that build small tables and compare results."""

import inspect
import io
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.sources.base import filter_after_cursor


class Stopped(Exception):
    """Raised to simulate a killed job."""


class DataFrameSource:
    """An in-memory source backed by DataFrames."""

    location = "memory"
    is_rereadable = False

    def __init__(self, **tables):
        self.tables = tables

    def name_of(self, table):
        return table

    def read(self, table, after=None):
        return filter_after_cursor(self.tables[table], after)


def at(text):
    """Parse a UTC timestamp into a naive datetime, as returned by ``rows``."""
    return datetime.fromisoformat(text)


def make_df(spark, schema, records):
    """Create a DataFrame from tuples, or from dicts that may omit columns.

    Timestamps and decimals may be given as strings.
    """
    struct = StructType.fromDDL(schema)
    parsers = {"timestamp": at, "decimal": Decimal}

    def parse_record(record):
        row_dict = (
            record
            if isinstance(record, dict)
            else dict(zip(struct.names, record, strict=True))
        )
        return {
            name: (
                parsers.get(struct[name].dataType.typeName(), str)(value)
                if isinstance(value, str)
                else value
            )
            for name, value in row_dict.items()
        }

    table = pa.Table.from_pylist(
        [parse_record(record) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def rows(df, *columns):
    """Collect the DataFrame's rows as tuples in ascending order, nulls first."""
    return sort_records(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def values(df, column):
    return [value for (value,) in rows(df, column)]


def sort_records(records):
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is filled on exit with the block's task metrics from a Spark event log."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_name = uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = context.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, conf, hadoop_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with open(folder / log_name) as log_file:
        events = [json.loads(line) for line in log_file]
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def sum_shuffle_writes(metrics, unit):
    """Sum shuffle writes across tasks; ``unit`` is "Bytes" or "Records"."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in metrics
    )


def make_wide_orders(spark, count):
    """Generate orders for one customer, each padded with 1 KB that a shuffle cannot compress."""
    padding = (
        "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)), '')"
    )
    return spark.range(count, numPartitions=2).selectExpr(
        "id AS source_row_id",
        "string(id) AS order_id",
        "'ana' AS user_id",
        "TIMESTAMP '2026-01-05' AS order_date",
        "'web' AS channel",
        f"{padding} AS status",
        "CAST(1 AS decimal(10,2)) AS total",
        "TIMESTAMP '2026-01-05' AS updated_at",
    )


def run_sql(archive, sql):
    """Run DuckDB SQL against an archive's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(archive).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def collect_sql_rows(archive, sql):
    return sort_records(_to_tuples(run_sql(archive, sql)))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert (
        _strip_timezones(actual).schema.types == _strip_timezones(expected).schema.types
    )
    assert actual.column_names == expected.column_names
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"surplus {actual_rows - expected_rows!s:.600}, missing {expected_rows - actual_rows!s:.600}"


def discover_queries(module):
    """Return a module's public query functions (those with a ``*_dir`` parameter), by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and any(
            parameter.endswith("_dir")
            for parameter in inspect.signature(function).parameters
        )
    }


def run_queries(spark, queries, archive):
    """Run queries concurrently and map each name to a completed future of its Arrow table."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda query=query: query(spark, archive).toArrow())
            for name, query in queries.items()
        }


def _strip_timezones(table):
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table):
    return [
        tuple(
            round(value, 7) if isinstance(value, float) else value
            for value in record.values()
        )
        for record in _strip_timezones(table).to_pylist()
    ]
