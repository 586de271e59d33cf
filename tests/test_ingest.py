"""Tests for bronze ingestion: cursors, retries, schema evolution and partition rewrites."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartlake.operators.evolution import (
    SchemaChangeError,
    drop_inactive_column,
    inactive_columns,
)
from cartlake.operators.merge import BatchKeys, append_unseen, upsert
from cartlake.plans.bronze.ingest import load_table, load_tables, read_load_history
from cartlake.plans.bronze.specs import LoadSpec, specs_from_json
from cartlake.storage.layout import TimePartitioning
from tests.support import (
    DataFrameSource,
    Stopped,
    make_df,
    get_query_plan,
    rows,
    values,
)

SCHEMA = "id string, note string, at timestamp"
SNAPSHOT = LoadSpec("things", "things")
UPSERT = LoadSpec(
    "things", "things", "upsert", ("id",), "at", periods=TimePartitioning("at")
)
APPEND = LoadSpec("things", "things", "append", ("id",), "at")

FIRST = [
    ("a", "old", "2026-01-10"),
    ("b", "undated", None),
    (None, "nameless", "2026-01-09"),
]
LATER_RECORDS = [
    ("a", "new", "2026-02-01"),
    (None, "renamed", "2026-02-01"),
    ("tied", "", "2026-01-10"),
    ("late", "", "2026-01-04"),
    ("too late", "", "2026-01-03"),
    ("undated", "", None),
]

parametrize_load_modes = pytest.mark.parametrize(
    "spec", [SNAPSHOT, UPSERT, APPEND], ids=lambda spec: spec.mode
)


def load(lake, spec, records, transform=lambda df: df, **options):
    source = DataFrameSource(things=transform(make_df(lake.spark, SCHEMA, records)))
    return load_table(lake, source, spec, **options)


def read_values_by_id(lake, column="note"):
    return dict(rows(lake.read("bronze", "things"), "id", column))


@pytest.mark.parametrize(
    "spec", [UPSERT, replace(UPSERT, periods=None)], ids=["monthly", "whole"]
)
def test_upsert_loads_only_rows_strictly_after_cursor(lake, spec):
    load(lake, spec, FIRST)
    run = load(lake, spec, FIRST + LATER_RECORDS)
    assert read_values_by_id(lake) == {"a": "new", "b": "undated", None: "renamed"}
    assert (run.run_no, run.rows_taken) == (2, 2)
    assert (run.cursor_before, run.cursor_after) == (
        "2026-01-10 00:00:00",
        "2026-02-01 00:00:00",
    )


def test_lookback_appends_late_and_tied_rows_without_updating_existing_rows(lake):
    spec = replace(APPEND, lookback=timedelta(days=7))
    load(lake, spec, FIRST)
    load(lake, spec, FIRST + LATER_RECORDS)
    assert values(lake.read("bronze", "things"), "id") == [
        None,
        "a",
        "b",
        "late",
        "tied",
    ]
    assert read_values_by_id(lake)["a"] == "old"
    late_data_run = load(lake, spec, [("c", "", "2026-01-30")])
    assert (late_data_run.rows_taken, late_data_run.cursor_after) == (
        1,
        "2026-02-01 00:00:00",
    )


@pytest.mark.parametrize("spec", [UPSERT, APPEND], ids=lambda spec: spec.mode)
def test_run_without_new_rows_is_recorded_but_writes_no_data(lake, spec):
    load(lake, spec, FIRST)
    folders_before = lake.table("bronze", "things").folders
    load(lake, spec, FIRST)
    assert lake.table("bronze", "things").folders == folders_before
    table = lake.table("bronze", "things")
    table.replace(table.read())
    history = rows(read_load_history(lake), "run_no", "rows_taken", "cursor_after")
    assert history == [(1, 3, "2026-01-10 00:00:00"), (2, 0, "2026-01-10 00:00:00")]


@parametrize_load_modes
def test_failed_run_leaves_table_unchanged_and_retry_loads_all_rows(
    lake, stop_at, spec
):
    load(lake, spec, FIRST)
    all_records = [*FIRST, ("c", "added", "2026-03-01")]
    stop_at("things")
    with pytest.raises(Stopped):
        load(lake, spec, all_records)
    assert values(lake.read("bronze", "things"), "id") == [None, "a", "b"]
    assert load(lake, spec, all_records).run_no == 2
    assert values(lake.read("bronze", "things"), "id") == [None, "a", "b", "c"]


def test_retried_group_load_records_each_table_once(spark, lake, stop_at):
    specs = [UPSERT, replace(APPEND, destination="log")]
    source = DataFrameSource(things=make_df(spark, SCHEMA, FIRST))
    stop_at("log")
    with pytest.raises(Stopped):
        load_tables(lake, source, specs, run_no=1)
    load_tables(lake, source, specs, run_no=1)
    history = read_load_history(lake).dropna(subset="loaded_at")
    recorded_runs = rows(history, "target_table", "run_no", "rows_taken")
    assert recorded_runs == [("log", 1, 3), ("things", 1, 3)]


def test_supports_numeric_cursor(spark, lake):
    spec = LoadSpec("things", "things", "append", ("id",), "id")
    load_table(lake, DataFrameSource(things=spark.range(10)), spec)
    run = load_table(lake, DataFrameSource(things=spark.range(12)), spec)
    assert (run.cursor_before, run.cursor_after, run.rows_taken) == ("9", "11", 2)


@parametrize_load_modes
def test_new_column_is_added_in_source_order_without_backfill(lake, spec):
    load(lake, spec, FIRST, lambda df: df.drop("note"))
    load(lake, spec, [("c", "added", "2026-03-01")])
    assert lake.read("bronze", "things").columns == ["id", "note", "at"]
    assert {key: note for key, note in read_values_by_id(lake).items() if note} == {
        "c": "added"
    }


@parametrize_load_modes
def test_dropped_source_column_stays_inactive_and_is_rejected_if_readded(lake, spec):
    load(lake, spec, FIRST)
    load(lake, spec, LATER_RECORDS, lambda df: df.drop("note"))
    with pytest.raises(SchemaChangeError, match="note"):
        load(lake, spec, [("c", "returned", "2026-03-01")])
    table = lake.table("bronze", "things")
    assert inactive_columns(table) == ["note"]
    assert (table.version, table.schema.names) == (2, ["id", "note", "at"])


def test_full_refresh_resets_inactive_columns_and_cursor(lake):
    load(lake, UPSERT, LATER_RECORDS)
    load(lake, UPSERT, LATER_RECORDS, lambda df: df.drop("note"))
    run = load(lake, UPSERT, FIRST, full_refresh=True)
    assert (run.run_no, run.cursor_before) == (3, None)
    assert read_values_by_id(lake) == {"a": "old", "b": "undated", None: "nameless"}
    assert inactive_columns(lake.table("bronze", "things")) == []


def test_manually_dropped_column_can_be_readded_without_old_values(lake):
    load(lake, APPEND, FIRST)
    load(lake, APPEND, FIRST, lambda df: df.drop("note"))
    with pytest.raises(ValueError, match="not inactive"):
        drop_inactive_column(lake.table("bronze", "things"), "id")
    drop_inactive_column(lake.table("bronze", "things"), "note")
    load(lake, APPEND, [("c", "returned", "2026-03-01")])
    assert read_values_by_id(lake) == {
        "a": None,
        "b": None,
        None: None,
        "c": "returned",
    }


def test_column_type_change_is_rejected(lake):
    load(lake, SNAPSHOT, FIRST)
    with pytest.raises(SchemaChangeError, match="from string to int"):
        load(lake, SNAPSHOT, FIRST, lambda df: df.withColumn("note", F.lit(1)))


def test_upsert_rewrites_only_affected_month_partitions(spark, lake):
    schema = "id int, placed timestamp, version int"
    table = lake.table("bronze", "orders", TimePartitioning("placed"))
    first_batch = [
        (1, "2026-01-05", 1),
        (2, "2026-02-05", 1),
        (3, None, 1),
        (4, "2026-03-05", 5),
    ]
    upsert(table, make_df(spark, schema, first_batch), ["id"], ["version"])
    folders_before = set(table.folders)
    second_batch = [(1, "2026-03-06", 2), (3, "2026-04-01", 1), (4, "2026-05-05", 4)]
    upsert(table, make_df(spark, schema, second_batch), ["id"], ["version"])
    row_partitions = rows(table.read_with_period(), "id", "partition_month")
    assert row_partitions == [
        (1, "2026-03"),
        (2, "2026-02"),
        (3, "2026-04"),
        (4, "2026-03"),
    ]
    unchanged_folders = folders_before & set(table.folders)
    assert [table.periods.of_folder(folder) for folder in unchanged_folders] == [
        "2026-02"
    ]
    assert len(table.folders) == 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_batch_keys_push_down_range_filter_and_broadcast_only_under_limit(
    spark, lake, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("cartlake.operators.merge.MAX_BROADCAST_BYTES", limit)
    lake.table("bronze", "t").replace(spark.range(100))
    matched_df = BatchKeys(spark.range(40, 43), ["id"]).within(lake.read("bronze", "t"))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_query_plan(
        matched_df
    )
    assert ("Broadcast" in get_query_plan(matched_df)) == is_broadcast
    assert values(matched_df, "id") == [40, 41, 42]
    append_unseen(lake.table("bronze", "t"), spark.range(98, 102), ["id"])
    assert values(lake.read("bronze", "t"), "id") == list(range(102))


def test_specs_are_parsed_from_json_and_validated():
    specs_json = """[{"source": "things", "destination": "things", "mode": "upsert", "keys": ["id"],
                "cursor": "at", "lookback": {"hours": 2}, "periods": {"column": "at"}}]"""
    assert specs_from_json(specs_json) == [replace(UPSERT, lookback=timedelta(hours=2))]
    with pytest.raises(ValueError, match="needs keys and a cursor"):
        LoadSpec("things", "things", "append")
    with pytest.raises(ValueError, match="unknown load mode"):
        LoadSpec("things", "things", "merge")
