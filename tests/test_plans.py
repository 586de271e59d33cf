"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from cartlake.plans.analytics import queries as analytics
from cartlake.plans.audits import queries as audits
from cartlake.plans.gold import queries as gold
from cartlake.plans.history import queries as history
from cartlake.plans.silver.tables import DerivedTables
from cartlake.sources.archive import Archive
from cartlake.streaming.clickstream import parse_messages
from tests.support import get_query_plan


@pytest.fixture
def archive(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "query",
    [
        gold.dash_revenue_by_country,
        audits.layer_row_reconciliation,
        audits.quarantine_summary,
        audits.order_payment_reconciliation,
        history.point_in_time_order_customer,
        history.point_in_time_payment_order,
        analytics.revenue_by_product_category,
        analytics.vendor_purchase_summary,
    ],
)
def test_initial_plans_have_no_python_udfs_cross_joins_or_broadcasts(
    spark, archive, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast", get_query_plan(query(spark, archive))
    )


def test_aqe_broadcasts_small_join_side(spark, archive):
    revenue = gold.dash_revenue_by_country(spark, archive)
    revenue.collect()
    assert "BroadcastHashJoin" in get_query_plan(revenue)


def test_revenue_reads_only_three_customer_columns(spark, archive):
    plan = get_query_plan(gold.dash_revenue_by_country(spark, archive))
    assert "struct<source_row_id:bigint,user_id:string,country:string>" in plan


def test_order_history_and_status_intervals_share_one_shuffle(spark, archive):
    plan = get_query_plan(history.order_time_in_status(spark, archive))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["source_row_id", "status"]


@pytest.mark.parametrize(
    ("table", "pushed"),
    [
        ("orders_null_id", "IsNull(order_id)"),
        ("products", "Or(IsNull(sku),LessThanOrEqual(price,0.00))"),
    ],
)
def test_quarantine_predicates_are_pushed_down(spark, archive, table, pushed):
    assert pushed in get_query_plan(
        DerivedTables.of_archive(spark, archive).quarantine(table)
    )


def test_json_payload_is_parsed_only_once(spark, archive):
    events = parse_messages(
        Archive(spark, archive).delivery("clickstream_messages")
    ).dropna()
    assert get_query_plan(events).count("from_json") == 1
