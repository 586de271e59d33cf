import json
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlake.session import JOIN_DEFAULTS, job_settings
from cartlake.storage.files import Location
from cartlake.storage.lake import Lake
from cartlake.storage.layout import TimePartitioning, cluster_by_keys
from cartlake.storage.scratch import CHECKPOINT_DIR_SETTING, landed, get_checkpoint_dir
from tests.support import make_df, get_query_plan, rows, values

TIMESTAMPED_SCHEMA = "id int, at timestamp"
THREE_PARTITION_RECORDS = [
    (1, "2026-01-31 23:59:59"),
    (2, "2026-02-01"),
    (3, "2026-02-02"),
    (4, None),
]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, lake):
    lake.table("bronze", "t").replace(spark.range(2), {"note": "first"})
    snapshot_df = lake.read("bronze", "t")
    lake.table("bronze", "t").replace(spark.range(5, 6))
    lake.table("bronze", "t").append(spark.range(6, 7))
    assert values(snapshot_df, "id") == [0, 1]
    assert values(lake.read("bronze", "t"), "id") == [5, 6]
    assert lake.table("bronze", "t").state == {"note": "first"}


def test_failed_write_is_not_committed(spark, lake):
    lake.table("bronze", "t").replace(spark.range(2))
    failing_df = spark.range(100).filter("assert_true(id < 99) IS NULL")
    with pytest.raises(PySparkException):
        lake.table("bronze", "t").replace(failing_df)
    assert values(lake.read("bronze", "t"), "id") == [0, 1]


def test_write_from_stale_version_is_rejected(spark, lake):
    first_writer = lake.table("bronze", "t")
    stale_writer = lake.table("bronze", "t")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert values(lake.read("bronze", "t"), "id") == [0]


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError, match="bronze/missing"):
        lake.read("bronze", "missing")


def test_latest_version_lookup_needs_few_probes_with_many_versions(
    spark, lake, monkeypatch
):
    lake.table("bronze", "t").replace(spark.range(1))
    versions_dir = Path(lake.path("bronze", "t"), "versions")
    manifest = json.loads((versions_dir / f"{1:010d}.json").read_text())
    for version in range(2, 3001):
        (versions_dir / f"{version:010d}.json").write_text(
            json.dumps({**manifest, "version": version})
        )
    probes, original_exists = [], Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: probes.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "_matches")
    assert lake.table("bronze", "t").version == 3000 and len(probes) < 30
    probes.clear()
    assert lake.table("bronze", "t").version == 3000 and len(probes) == 2


def test_jobs_restore_caller_join_settings(spark, tmp_path):
    session = spark.newSession()
    Lake(session, str(tmp_path)).table("bronze", "t").replace(session.range(1))
    with job_settings(session):
        with job_settings(session):
            pass
        assert {key: session.conf.get(key) for key in JOIN_DEFAULTS} == JOIN_DEFAULTS
    assert [session.conf.get(key, None) for key in JOIN_DEFAULTS] == [None, None]


def test_month_partition_is_one_file_and_supports_pruning(spark, lake):
    lake.table("silver", "t", TimePartitioning("at")).replace(
        make_df(spark, TIMESTAMPED_SCHEMA, THREE_PARTITION_RECORDS)
    )
    table = lake.table("silver", "t")
    row_partitions = rows(table.read_with_period(), "id", "partition_month")
    assert row_partitions == [(1, "2026-01"), (2, "2026-02"), (3, "2026-02"), (4, None)]
    assert len(table.read(["2026-02"]).inputFiles()) == 1
    assert values(table.read([None, "2030-01"]), "id") == [4]
    plan = get_query_plan(
        table.read_with_period().filter("partition_month = '2026-02'")
    )
    assert "= 2026-02" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_compaction_preserves_rows_and_state_and_reports_unused_folders(spark, lake):
    table = lake.table("bronze", "t")
    for batch_no in range(3):
        table.append(spark.range(batch_no, batch_no + 1), {"batch_no": batch_no})
    appended_folders = [f"{table.path}/data/{folder}" for folder in table.folders[1:]]
    assert table.unused_folders() == []
    table.compact()
    assert values(table.read(), "id") == [0, 1, 2]
    assert len(table.folders) == 2
    assert table.state == {"batch_no": 2}
    assert table.unused_folders() == sorted(appended_folders)
    assert all(Path(folder).exists() for folder in appended_folders)


@pytest.mark.parametrize("periods", [None, TimePartitioning("at")])
def test_auto_compaction_rewrites_each_append_only_once(
    spark, lake, monkeypatch, periods
):
    monkeypatch.setattr("cartlake.storage.table.MAX_LOOSE_FOLDERS", 2)
    folder_counts = []
    for batch_no in range(5):
        table = lake.table("bronze", "t", periods)
        table.append(make_df(spark, TIMESTAMPED_SCHEMA, [(batch_no, "2026-01-01")]))
        folder_counts.append(len(table.folders))
    assert folder_counts == [1, 2, 2, 3, 3]
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]


def test_append_rejects_missing_columns_and_type_changes(spark, lake):
    table = lake.table("bronze", "t")
    table.append(make_df(spark, TIMESTAMPED_SCHEMA, THREE_PARTITION_RECORDS))
    with pytest.raises(ValueError, match="'id', 'at'"):
        table.append(spark.range(1))


def test_clustering_range_partitions_files_and_splits_hot_key(spark, lake):
    skewed_df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, hash(id)) AS key"
    )
    lake.table("serving", "t").replace(cluster_by_keys(skewed_df, ["key"], files=9))
    by_file = lake.read("serving", "t").groupBy(F.input_file_name())
    file_stats = rows(
        by_file.agg(F.min("key").alias("a"), F.max("key").alias("z"), F.count("*"))
    )
    file_stats = sorted(stats[1:] for stats in file_stats)
    assert sum(row_count for *_, row_count in file_stats) == 9000
    assert max(row_count for *_, row_count in file_stats) < 2000
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(file_stats))


def test_materialized_rows_stay_in_checkpoint_dir_until_context_exits(spark):
    with landed(spark, spark.range(2)) as outer_df:
        with landed(spark, spark.range(3)) as inner_df:
            folder = Path(urlparse(inner_df.inputFiles()[0]).path).parent
            assert folder.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
            assert inner_df.count() == 3
        assert not folder.exists() and outer_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
