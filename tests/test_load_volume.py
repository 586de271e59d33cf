"""Tests for cursor-based loads from files: scan volume, empty batches, nulls and duplicates."""

import pytest

from cartlake.plans.bronze.ingest import load_table
from cartlake.plans.bronze.specs import LoadSpec
from cartlake.sources.files import ParquetSource
from cartlake.storage.layout import TimePartitioning
from tests.support import make_df, rows, task_metrics

UPSERT = LoadSpec(
    "things", "things", "upsert", ("id",), "at", periods=TimePartitioning("at")
)
APPEND = LoadSpec("things", "things", "append", ("id",), "at")

parametrize_incremental_modes = pytest.mark.parametrize(
    "spec", [UPSERT, APPEND], ids=lambda spec: spec.mode
)


def make_parquet_source(source_dir, df):
    df.write.mode("append").parquet(str(source_dir / "things.parquet"))
    return ParquetSource(df.sparkSession, str(source_dir))


@parametrize_incremental_modes
def test_incremental_load_scans_source_once(spark, lake, tmp_path, spec):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id) AS at"
    )
    load_table(
        lake, make_parquet_source(tmp_path / "earlier", df.filter("id = 4989")), spec
    )
    source = make_parquet_source(tmp_path / "later", df)
    with task_metrics(spark, tmp_path) as tasks:
        assert load_table(lake, source, spec).rows_taken == 10
    assert lake.read("bronze", "things").count() == 11
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 5000 + 100


@parametrize_incremental_modes
def test_load_handles_empty_batches_nulls_and_duplicates(spark, lake, tmp_path, spec):
    def load_batch(*records):
        batch_df = make_df(spark, "id string, note string, at timestamp", records)
        result = load_table(lake, make_parquet_source(tmp_path, batch_df), spec)
        return result.rows_taken, result.cursor_after

    january = "2026-01-10 00:00:00"
    february = "2026-02-01 00:00:00.5"
    dup = ("a", "new", february)
    assert load_batch() == (0, None)
    assert load_batch(
        ("a", "old", january), (None, None, january), ("b", None, None)
    ) == (3, january)
    assert load_batch(dup, dup, (None, "new", february), ("c", "undated", None)) == (
        3,
        february,
    )
    assert load_batch() == (0, february)
    expected_notes = ["new", "new"] if spec is UPSERT else [None, "old"]
    stored_rows = rows(lake.read("bronze", "things"), "id", "note")
    assert stored_rows == [
        (None, expected_notes[0]),
        ("a", expected_notes[1]),
        ("b", None),
    ]
