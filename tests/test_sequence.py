"""Tests for window operators and temporal joins against brute force, with and without hot keys."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartlake.operators import sequence
from cartlake.operators.sequence import (
    find_hot_keys,
    with_preceding_aggregates,
    rank_descending,
    with_trailing_count,
)
from cartlake.operators.temporal import as_of_join, interval_join, build_version_history
from tests.support import at, make_df, sort_records, rows, settings

KEYS = ["hot", "hot", "hot", "a", "b", None]
TIMESTAMPS = [at("2026-01-01") + timedelta(minutes=10 * n) for n in range(40)]

parametrize_hot_keys = pytest.mark.parametrize(
    "hot", [[], ["hot", None, "absent"]], ids=["plain", "sliced"]
)


def draw(count, *choices):
    """Generate records with sequential IDs and other fields sampled from the given lists."""
    rng = random.Random(count)
    return [(row_id, *map(rng.choice, choices)) for row_id in range(count)]


def test_hot_key_must_exceed_threshold_and_average_partition_size(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    df = spark.range(80_000).selectExpr(key_expr)
    assert find_hot_keys(df, "key") == []
    with settings(spark, {sequence.HOT_ROWS_SETTING: "5000"}):
        assert set(find_hot_keys(df, "key")) == {None, -1}
        with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            assert find_hot_keys(df, "key") == []


@parametrize_hot_keys
def test_preceding_aggregates_use_only_earlier_rows_per_key(spark, hot):
    records = draw(400, KEYS, [None] * 20 + ["x", "y"], [None, -2, 5])
    expected = []
    for row_id, key, _, _ in records:
        preceding = [
            record for record in records if record[1] == key and record[0] > row_id
        ]
        notes = [note for _, _, note, _ in preceding if note]
        expected.append(
            (row_id, notes[0] if notes else None, sum(r[3] or 0 for r in preceding))
        )
    df = make_df(spark, "id int, key string, note string, n int", records)
    result = with_preceding_aggregates(
        df, "key", [F.desc("id")], {"last": df.note}, {"total": df.n}, hot
    )
    assert rows(result, "id", "last", "total") == expected


def test_identical_hot_key_rows_are_distributed_across_partitions(spark):
    df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "id DIV 40000 AS key", "key AS at"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_preceding_aggregates(
            df, "key", ["at"], totals={"before": F.lit(1)}, hot=[0]
        )
        records = rows(result.select(F.spark_partition_id(), "before"))
    assert sorted(preceding_count for _, preceding_count in records) == list(
        range(40_000)
    )
    assert (
        max(len(list(group)) for _, group in groupby(records, lambda row: row[0]))
        < 20_000
    )


def test_ties_share_rank_and_nulls_are_unranked(spark):
    records = draw(300, [None, *[7] * 40, *range(-40, 40)])
    scores = [score for _, score in records if score is not None]
    expected = [
        (
            row_id,
            score,
            None if score is None else 1 + sum(other > score for other in scores),
        )
        for row_id, score in records
    ]
    assert (
        rows(rank_descending(make_df(spark, "id int, n int", records), "n", "rank"))
        == expected
    )


@parametrize_hot_keys
def test_trailing_count_window_bounds_are_inclusive(spark, hot):
    records = draw(200, KEYS, TIMESTAMPS)
    hour = timedelta(hours=1)
    expected = [
        (row_id, sum(k == key and time - hour <= t <= time for _, k, t in records))
        for row_id, key, time in records
    ]
    df = make_df(spark, "id int, key string, at timestamp", records)
    assert (
        rows(with_trailing_count(df, "key", "at", F.lit(hour), "n", hot), "id", "n")
        == expected
    )


@parametrize_hot_keys
def test_history_is_contiguous_with_one_version_per_key_and_timestamp(spark, hot):
    records = draw(250, KEYS, [None, *TIMESTAMPS])
    latest_ids = {(key, time): row_id for row_id, key, time in records if key and time}
    expected = []
    for (key, time), row_id in latest_ids.items():
        valid_to = min(
            (t for k, t in latest_ids if k == key and t > time), default=None
        )
        expected.append((row_id, key, time, valid_to, valid_to is None))
    changes = make_df(spark, "id int, key string, at timestamp", records + records[:50])
    assert rows(build_version_history(changes, "key", "at", hot=hot)) == sort_records(
        expected
    )


@parametrize_hot_keys
def test_as_of_join_ignores_future_versions_and_keeps_all_events(spark, hot):
    versions = {
        (key, time): note
        for _, key, time, note in draw(25, KEYS, TIMESTAMPS, [None, 1, 2])
    }
    events = [event[1:] for event in draw(200, [*KEYS, "unknown"], [None, *TIMESTAMPS])]
    expected = []
    for key, time in events:
        candidate_times = [
            t for k, t in versions if key and time and k == key and t <= time
        ]
        valid_from = max(candidate_times, default=None)
        expected.append((key, time, valid_from, versions.get((key, valid_from))))
    history = [(*version, note) for version, note in versions.items()]
    joined = as_of_join(
        make_df(spark, "key string, at timestamp", events),
        make_df(spark, "key string, valid_from timestamp, note int", history),
        "key",
        "at",
        ["valid_from", "note"],
        hot,
    )
    assert rows(joined, "key", "at", "version.*") == sort_records(expected)


@pytest.mark.parametrize("max_listed", [1000, 30, 0], ids=["lists", "both", "blocks"])
def test_interval_join_selects_highest_ranked_overlapping_version(spark, max_listed):
    bounds = map(at, ["1901-01-01", "1970-01-01", "2026-01-01 03:00", "9999-12-31"])
    times = sorted(
        {
            *TIMESTAMPS,
            *(t + timedelta(microseconds=n) for t in bounds for n in (-1, 0, 1)),
        }
    )
    versions = [
        (
            rank,
            key,
            times[start],
            times[start + length] if start + length < len(times) else None,
        )
        for rank, key, start, length in draw(
            120, KEYS, range(len(times)), [0, 1, 1, 2, 3, 9]
        )
    ]
    events = draw(300, [*KEYS, "unknown"], [None, *times])

    def get_max_rank(key, time):
        matches = [
            version for version in versions if key and time and version[1] == key
        ]
        ranks = [
            rank
            for rank, _, start, end in matches
            if start <= time and (end is None or time < end)
        ]
        return max(ranks, default=None)

    joined = interval_join(
        make_df(spark, "id int, key string, at timestamp", events),
        make_df(
            spark,
            "rank int, key string, valid_from timestamp, valid_to timestamp",
            versions,
        ),
        "key",
        "at",
        "rank",
        [],
        max_listed,
    )
    assert rows(joined, "id", "version.rank") == [
        (n, get_max_rank(key, time)) for n, key, time in events
    ]
