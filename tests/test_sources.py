"""Lossless round-trip tests for each source type."""

import csv
from decimal import Decimal
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from cartlake.entities import PRODUCTS
from cartlake.plans.bronze import catalogue
from cartlake.plans.bronze.ingest import load_table
from cartlake.plans.bronze.specs import LoadSpec
from cartlake.sources.files import CSV_OPTIONS, CsvSource
from cartlake.sources.streams import MESSAGE_SCHEMA, read_kafka_stream
from tests.support import at, make_df, rows, settings, values

SCHEMA = "id bigint, note string, amount decimal(10,2), at timestamp"

# Synthetic edge-case strings that CSV and database readers tend to corrupt.
NOTES = [
    None,
    " padded ",
    "\t",
    'a "b", c',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "007",
    "é😀",
]
RECORDS = [
    (n, note, "-0.05", f"2026-01-{n + 1:02} 23:59:59") for n, note in enumerate(NOTES)
]
RECORDS += [
    RECORDS[5],
    (None, "no id", None, "2026-02-01 00:00:00"),
    (None, None, None, None),
]


@pytest.fixture
def database(spark):
    """Return the JDBC URL of an in-memory Derby database with ``RECORDS`` in table ``things``."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
    make_df(spark, SCHEMA, RECORDS).write.jdbc(url, "things")
    return url


def make_csv_source(spark, folder, text=None):
    if text is not None:
        (folder / "things.csv").write_bytes(text.encode())
    return CsvSource(spark, str(folder), {"things": SCHEMA})


def test_csv_round_trip_is_lossless(spark, tmp_path):
    edge_cases = [(98, '\0"\0', None, None), (99, "x" * 2_000_000, None, None)]
    original_df = make_df(spark, SCHEMA, RECORDS + edge_cases)
    original_df.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/things.csv")
    assert rows(make_csv_source(spark, tmp_path).read("things")) == rows(original_df)


def test_csv_preserves_embedded_newlines_with_lf_and_crlf_endings(spark, tmp_path):
    (tmp_path / "things.csv").mkdir()
    for name, line_end in (("lf", "\n"), ("crlf", "\r\n")):
        with open(
            tmp_path / "things.csv" / name, "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
            writer.writerows([("id", "note", "amount", "at"), *RECORDS])
    expected_df = make_df(spark, SCHEMA, RECORDS * 2)
    assert rows(make_csv_source(spark, tmp_path).read("things")) == rows(expected_df)


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "things.csv").write_bytes(
        b"id,note,amount,at\r\n" + b"1,a,,\r\n" * 1000
    )
    source = CsvSource(spark, str(tmp_path), {"things": SCHEMA}, {"multiLine": "false"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = source.read("things")
        assert df.rdd.getNumPartitions() > 4
        assert rows(df) == [(1, "a", None, None)] * 1000


def test_quoted_and_unquoted_empty_csv_fields_are_null(spark, tmp_path):
    source = make_csv_source(spark, tmp_path, 'id,note,amount,at\n1,"",,\n2,,"",\n')
    assert rows(source.read("things")) == [(1, None, None, None), (2, None, None, None)]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("id,note,amount,at\n1,a,much,\n", "MALFORMED"),
        ("id,name,amount,at\n1,a,,\n", "header"),
    ],
)
def test_csv_schema_mismatch_fails_load(spark, lake, tmp_path, text, error):
    with pytest.raises(Exception, match=error):
        load_table(
            lake, make_csv_source(spark, tmp_path, text), LoadSpec("things", "things")
        )
    assert not lake.table("bronze", "things").exists


def test_catalogue_load_parses_valid_rows_and_quarantines_malformed_lines(
    spark, lake, tmp_path
):
    header = ",".join(PRODUCTS.columns)
    folder = tmp_path / "catalogue"
    folder.mkdir()
    # Synthetic input file with one deliberately malformed line.
    (folder / "a.csv").write_bytes(
        f'{header}\r\nmug,,,1.005,"12"", red",,\r\n\r\ncut,"o'.encode()
    )
    catalogue.load_catalogue(lake, catalogue.read_records(spark, str(folder)))
    parsed_df = lake.read("bronze", catalogue.CATALOGUE_TABLE)
    assert rows(parsed_df, "sku", "price", "description") == [
        ("mug", Decimal("1.01"), '12", red')
    ]
    quarantined_df = lake.read("quarantine", catalogue.MALFORMED_LINES_TABLE)
    assert rows(quarantined_df, "file_name", "rejected_line") == [("a.csv", 'cut,"o')]


def test_kafka_stream_starts_from_latest_offsets(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = make_df(spark, kafka_schema, [(b"user", b"{}", 2, 9, "2026-01-01")])
    mock_spark = Mock(**{"readStream.load.return_value": kafka_df})
    messages_df = read_kafka_stream(mock_spark, "broker.example:9092", "clicks")
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert rows(messages_df) == [(9, 2, at("2026-01-01"), "user", b"{}")]
