"""Tests for merges whose batch keys are too large to broadcast."""

import pytest

from cartlake.operators import joins, merge
from cartlake.storage.layout import TimePartitioning
from tests.support import (
    make_df,
    sum_shuffle_writes,
    task_metrics,
    values,
    make_wide_orders,
)


@pytest.fixture(autouse=True)
def no_batch_is_small(monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("periods", [None, TimePartitioning("order_date")])
def test_scattered_deletes_do_not_shuffle_unaffected_rows(
    spark, lake, tmp_path, periods
):
    table = lake.table("bronze", "orders", periods)
    orders = make_wide_orders(spark, 2000)
    table.replace(orders)
    deleted_keys = merge.BatchKeys(
        orders.filter("source_row_id % 100 = 0"), ["source_row_id"]
    )
    with task_metrics(spark, tmp_path) as tasks:
        merge.merge(table, orders.limit(0), deleted_keys, lambda _, new: new)
    assert values(table.read(), "source_row_id") == [n for n in range(2000) if n % 100]
    assert sum_shuffle_writes(tasks, "Records") < 1000


def test_split_handles_prefilter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    stored_df = make_df(spark, "id int", zip([None, 0, *range(200)]))
    batch_df = make_df(spark, "id int", zip([None, *range(0, 200, 4)]))
    matched_df, unmatched_df = merge.BatchKeys(batch_df, ["id"]).split(stored_df)
    assert values(matched_df, "id") == [None, 0, *range(0, 200, 4)]
    assert values(unmatched_df, "id") == [n for n in range(200) if n % 4]
