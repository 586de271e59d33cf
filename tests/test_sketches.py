"""Tests that approximate reports stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cartlake.entities import ENTITIES
from cartlake.plans.analytics.queries import (
    approx_cycle_time_percentiles,
    approx_distinct_buyers,
)
from cartlake.plans.audits.profile import (
    compute_exact_column_stats,
    find_frequent_values,
    profile_columns,
)
from cartlake.plans.audits.queries import approx_bronze_profile, approx_hot_foreign_keys
from cartlake.plans.gold.sql import SALES, seconds_between_sql
from cartlake.plans.silver.checks import FOREIGN_KEYS
from tests.support import make_df, rows, collect_sql_rows


@pytest.fixture(params=["typical", "awkward"])
def archive(request, data_root, awkward_archive):
    return f"{data_root}/sf0.1" if request.param == "typical" else awkward_archive


def assert_last_column_is_close(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 2
    )


def test_bronze_profile(spark, archive):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', count(*), count(*) - count({column}),
               count(*) FILTER ({column}::VARCHAR != trim({column}::VARCHAR, ' ')),
               count(DISTINCT {column}) FROM raw_{table}"""
        for table, entity in ENTITIES.items()
        for column in entity.columns
    )
    estimated = rows(approx_bronze_profile(spark, archive))
    assert_last_column_is_close(estimated, collect_sql_rows(archive, exact_sql))


def test_distinct_buyers(spark, archive):
    exact_sql = f"""
    SELECT ['month_channel', 'month', 'channel', 'all'][1 + grouping(month, channel)],
           month, channel, count(*), count(DISTINCT user_id)
    FROM (SELECT *, date_trunc('month', order_date)::TIMESTAMP AS month FROM ({SALES}))
    GROUP BY CUBE (month, channel)
    """
    estimated = rows(approx_distinct_buyers(spark, archive))
    assert_last_column_is_close(estimated, collect_sql_rows(archive, exact_sql))


def test_cycle_time_percentiles(spark, archive):
    exact_sql = f"""
    SELECT date_trunc('month', order_date)::TIMESTAMP, channel, list(cycle ORDER BY cycle)
    FROM (SELECT *, {seconds_between_sql("order_date", "updated_at")} AS cycle FROM ({SALES}))
    WHERE status = 'delivered' AND cycle NOTNULL GROUP BY 1, 2
    """
    estimated = rows(approx_cycle_time_percentiles(spark, archive))
    for row, (*group_key, cycle_times) in zip(
        estimated, collect_sql_rows(archive, exact_sql), strict=True
    ):
        assert row[:3] == (*group_key, len(cycle_times))
        assert list(row[3:]) == sorted(row[3:])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(cycle_times, value) + 1,
                bisect_right(cycle_times, value) + 1,
            )
            assert (
                min(abs(rank - quantile * len(cycle_times)) for rank in ranks)
                <= len(cycle_times) / 200 + 1
            )


def test_hot_foreign_keys(spark, archive):
    reported = rows(approx_hot_foreign_keys(spark, archive))
    for table, keys in FOREIGN_KEYS.items():
        for column, _ in keys:
            from_clause = f"FROM raw_{table} WHERE {column} NOTNULL"
            exact_counts = dict(
                collect_sql_rows(
                    archive, f"SELECT {column}, count(*) {from_clause} GROUP BY 1"
                )
            )
            non_null_count = sum(exact_counts.values())
            estimates = {
                value: n
                for name, value, n in reported
                if name == f"raw_{table}.{column}"
            }
            assert {
                value for value, n in exact_counts.items() if n >= non_null_count / 100
            } <= estimates.keys()
            for value, estimate in estimates.items():
                assert (
                    exact_counts[value] >= non_null_count / 200
                    and abs(estimate - exact_counts[value]) <= non_null_count / 400
                )


def test_sketches_stay_accurate_with_high_cardinality_across_many_partitions(spark):
    key_expr = "string(CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END) AS key"
    df = spark.range(0, 1_000_000, numPartitions=40).selectExpr(key_expr)
    assert rows(find_frequent_values(df, "key")) == [
        ("-1", pytest.approx(10_000, abs=2500))
    ]
    assert profile_columns(df).first().approx_distinct == pytest.approx(986_002, 0.05)


def test_exact_column_stats_distinguish_null_from_empty_and_count_code_points(spark):
    df = make_df(
        spark, "note string, n int", [("😀é", 1), ("😀é", 1), ("", None), (None, None)]
    )
    assert rows(compute_exact_column_stats(df)) == [
        ("n", 4, 2, 1, None),
        ("note", 4, 1, 2, 4),
    ]
    assert rows(compute_exact_column_stats(df.limit(0))) == [
        ("n", 0, 0, 0, None),
        ("note", 0, 0, 0, 0),
    ]
