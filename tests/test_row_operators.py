"""Tests for deduplication, data quality rules, foreign keys, change feeds and row replication."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlake.operators.changes import apply_changes, build_change_feed
from cartlake.operators.dedupe import latest
from cartlake.operators.joins import (
    skew_safe_join,
    inner_join_parent,
    find_orphans,
    with_parent_count,
    semi_join_parent,
)
from cartlake.operators.projection import cast_columns
from cartlake.operators.quality import (
    Rule,
    count_rule_results,
    enforce_rules,
    rejected,
    observe_rules,
)
from cartlake.operators.rows import replicate_rows
from tests.support import make_df, sort_records, get_query_plan, rows, settings, values

hypothesis_settings = examples(
    max_examples=6, deadline=None, derandomize=True, database=None
)
small = st.none() | st.integers(0, 3)
text = st.sampled_from([None, "", "a", "B", "～", "😀"])

RULES = [Rule("positive", "n > 0"), Rule("named", "name IS NOT NULL", "warn")]

# Makes a few thousand rows behave like a table that is far too large to broadcast.
TINY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@hypothesis_settings
@given(st.lists(st.tuples(small, small, text), min_size=8, max_size=30))
def test_latest_keeps_max_row_per_key_regardless_of_input_order(spark, records):
    max_by_key = {record[0]: record for record in sort_records(records)}
    deduped = latest(
        make_df(spark, "key int, version int, note string", records), ["key"], "version"
    )
    assert rows(deduped) == sort_records(max_by_key.values())


def test_latest_applies_window_group_limit_before_shuffle(spark):
    plan = get_query_plan(
        latest(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], "id")
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2].partition("(1) Range")[0]


def test_cast_raises_on_invalid_value_unless_lenient(spark):
    raw_df = make_df(spark, "n string, other int", [("1", 0), ("one", 0)])
    assert rows(cast_columns(raw_df, {"n": "int"}, lenient=True)) == [(None,), (1,)]
    with pytest.raises(PySparkException):
        cast_columns(raw_df, {"n": "int"}).collect()


@pytest.mark.parametrize("records", [[(1, None), (2, "a"), (0, None), (None, "b")], []])
def test_rules_fail_on_null_and_only_drop_rules_remove_rows(spark, records):
    df = make_df(spark, "n int, name string", records).repartition(2)
    observed_df, get_metrics = observe_rules(df, RULES)
    half = len(records) // 2
    assert rows(enforce_rules(observed_df, RULES)) == records[:2]
    assert get_metrics() == [
        ("positive", "drop", half, half),
        ("named", "warn", half, half),
    ]
    assert count_rule_results(df, RULES) == get_metrics()


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Rule("any", "TRUE", "ignore")


def test_rejected_row_gets_first_matching_reason(spark):
    df = make_df(spark, "n int", [(-1,), (0,), (1,), (None,)])
    reasons = {"negative": F.col("n") < 0, "small": F.col("n") < 1}
    assert rows(rejected(df, reasons)) == [(-1, "negative"), (0, "small")]


@hypothesis_settings
@given(st.lists(small, min_size=4, max_size=12), st.lists(small, max_size=6))
def test_foreign_key_checks_split_matched_and_orphan_rows(
    spark, child_keys, parent_keys
):
    children = list(enumerate(child_keys))
    child = make_df(spark, "id int, key int", children)
    parent = make_df(spark, "id int", [(key,) for key in parent_keys])
    counts = Counter(key for key in parent_keys if key is not None)
    assert rows(semi_join_parent(child, parent, "key", "id")) == [
        c for c in children if counts[c[1]]
    ]
    expected_orphans = [(*c, "lost") for c in children if not counts[c[1]]]
    assert rows(find_orphans(child, parent, "key", "lost", "id")) == expected_orphans
    expected_joined = [c for c in children for _ in range(counts[c[1]])]
    assert rows(inner_join_parent(child, parent, "key", "id")) == expected_joined
    expected_with_counts = [(*c, counts[c[1]]) for c in children]
    assert (
        rows(with_parent_count(child, parent, "key", "n", "id")) == expected_with_counts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_against_aggregated_side(spark, how):
    facts = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    grouped = spark.range(30_000).selectExpr("id % 20000 AS key").groupBy("key").count()
    with settings(spark, TINY_PARTITION_SETTINGS):
        joined = skew_safe_join(facts, grouped, "key", how)
        row_count = joined.toArrow().num_rows
    assert row_count == facts.join(grouped, "key", how).count()
    assert "skew=true" in get_query_plan(joined)


@hypothesis_settings
@given(
    *[st.dictionaries(st.integers(0, 7), st.sampled_from([None, "a", "A"]), min_size=3)]
    * 2
)
def test_change_feed_transforms_old_snapshot_into_new(spark, old, new):
    before, after = (
        make_df(spark, "id int, note string", state.items()) for state in (old, new)
    )
    feed = build_change_feed(before, after, ["id"])
    removed = old.items() - new.items()
    added = new.items() - old.items()
    expected = [
        ("update_preimage" if key in new else "delete", key, note)
        for key, note in removed
    ]
    expected += [
        ("update_postimage" if key in old else "insert", key, note)
        for key, note in added
    ]
    assert rows(feed) == sort_records(expected)
    assert rows(apply_changes(before, feed, ["id"])) == rows(after)


def test_replicate_rows_produces_exact_counts_across_chunks(spark):
    counts = {"none": 0, "one": 1, "chunk": 4, None: 9}
    copies = replicate_rows(
        make_df(spark, "name string, n bigint", counts.items()), "n", chunk=4
    )
    assert Counter(values(copies, "name")) == +Counter(counts)
