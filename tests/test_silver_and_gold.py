"""Tests for the silver and gold jobs on a dataset small enough to verify by hand."""

from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cartlake.entities import CUSTOMERS, ENTITIES, ORDERS
from cartlake.plans.gold import dashboard
from cartlake.plans.gold.incremental import apply_order_batch, read_incremental_revenue
from cartlake.plans.gold.job import refresh_gold
from cartlake.plans.silver import cleaning, queries, serving
from cartlake.plans.silver.job import read_rule_counts, refresh_silver
from cartlake.plans.silver.sql import SILVER_ORDERS
from cartlake.plans.silver.tables import DerivedTables
from cartlake.storage.lake import LAYER_TIMESTAMP_COLUMNS, Lake
from tests.small_shop import MONDAY, SHOP, SUNDAY, TUESDAY
from tests.support import Stopped, at, make_df, rows, collect_sql_rows, values


def load_shop(lake):
    for name, entity in ENTITIES.items():
        lake.table("bronze", name).replace(
            make_df(lake.spark, entity.schema, SHOP[name]).coalesce(1)
        )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("shop")))
    load_shop(lake)
    refresh_silver(lake)
    refresh_gold(lake)
    return lake


@pytest.mark.parametrize(
    ("layer", "tables"), [("silver", 10), ("quarantine", 9), ("gold", 4)]
)
def test_tables_in_layer_share_run_timestamp(shop, layer, tables):
    timestamps = [
        shop.read(layer, name).first()[LAYER_TIMESTAMP_COLUMNS[layer]]
        for name in shop.tables(layer)
    ]
    assert len(timestamps) == tables and len(set(timestamps)) == 1


def test_keeps_latest_customer_record_and_only_warns_on_invalid_email(shop):
    published = rows(shop.read("silver", "customers"), "user_id", "segment", "country")
    assert published == [("ana", "vip", "México"), ("ben", "inactivo", None)]
    quarantined = rows(
        shop.read("quarantine", "customers"), "source_row_id", "rejection_reason"
    )
    assert quarantined == [(3, "formato de email inválido"), (4, "user_id nulo")]


def test_drops_key_when_latest_version_is_invalid(shop):
    assert rows(shop.read("silver", "products"), "sku", "status") == [
        ("mug", "discontinued")
    ]
    assert values(shop.read("quarantine", "products"), "sku") == ["relisted"]
    assert "erased" not in values(shop.read("silver", "orders_clean"), "order_id")


def test_rejection_cascades_and_duplicate_order_id_fans_out_child_rows(shop):
    assert values(shop.read("quarantine", "orders_invalid_fk"), "order_id") == ["stray"]
    orphaned = values(
        shop.read("quarantine", "order_items_invalid_fk"), "order_item_id"
    )
    assert orphaned == ["cascaded"]
    item_ids = values(shop.read("silver", "order_items"), "order_item_id")
    assert item_ids == ["doubled", "doubled", "good"]
    assert values(shop.read("silver", "payments"), "event_id") == [
        None,
        None,
        "e1",
        "e2",
        "e2",
    ]


def test_ticket_with_two_invalid_foreign_keys_is_in_both_quarantine_tables(shop):
    assert values(shop.read("silver", "support_tickets"), "ticket_id") == ["asked"]
    for table in (
        "support_tickets_invalid_order_fk",
        "support_tickets_invalid_customer_fk",
    ):
        assert values(shop.read("quarantine", table), "ticket_id") == ["lost"]


def test_silver_job_stores_counts_for_all_rules(shop):
    assert rows(
        read_rule_counts(shop), "rule_name", "action", "passed_rows", "failed_rows"
    ) == [
        ("event_id_not_null", "warn", 3, 1),
        ("order_id_not_null", "drop", 6, 1),
        ("order_item_id_not_null", "drop", 5, 0),
        ("sku_not_null", "drop", 3, 0),
        ("ticket_id_not_null", "drop", 2, 0),
        ("user_id_not_null", "drop", 2, 1),
        ("valid_email_format", "warn", 1, 2),
        ("valid_price", "drop", 1, 2),
        ("valid_quantity", "drop", 4, 1),
        ("valid_unit_price", "drop", 4, 1),
    ]


def gold(shop, name):
    return rows(shop.read("gold", name).drop(LAYER_TIMESTAMP_COLUMNS["gold"]))


def test_revenue_excludes_cancelled_and_null_status_orders(shop):
    assert gold(shop, "revenue_by_period_channel_country") == [
        (at("2025-12-29"), "web", "México", 1, 10, 10),
        (at(MONDAY), "app", "México", 2, Decimal("0.03"), Decimal("0.02")),
    ]


def test_order_health_counts_every_published_order(shop):
    assert gold(shop, "order_health") == [(at("2026-01-01"), 5, 1, 20, 1, 36)]


def test_customer_value_includes_segments_without_sales(shop):
    assert gold(shop, "customer_value_by_segment") == [
        ("inactivo", 1, 0, 0, None, None),
        ("vip", 1, 3, 3, Decimal("10.03"), Decimal("3.34")),
    ]


def test_refunded_payment_is_not_counted_as_approved(shop):
    assert gold(shop, "payment_approval") == [("cash", 2, 1, 50, 10)]


def test_weekly_revenue_rolls_up_to_month_of_week_start(shop):
    weekly_df = shop.read("gold", "revenue_by_period_channel_country")
    assert rows(dashboard.monthly_revenue_by_channel(weekly_df))[0] == (
        at("2025-12-01"),
        "web",
        10,
    )


def test_bronze_strings_are_cast_before_deduplication(spark):
    records = [{"source_row_id": n, "user_id": "ana", "name": str(n)} for n in (9, 10)]
    typed_df = make_df(spark, CUSTOMERS.schema, records)
    string_df = typed_df.select(
        [F.col(name).cast("string") for name in typed_df.columns]
    )
    clean_df = cleaning.CUSTOMERS.clean(string_df.withColumn("added_later", F.lit(1)))
    assert clean_df.dtypes == typed_df.dtypes
    assert values(clean_df, "name") == ["10"]


def test_failed_silver_job_reruns_on_consistent_bronze_snapshot(spark, lake, stop_at):
    load_shop(lake)
    stop_at("silver/orders")
    with pytest.raises(Stopped):
        refresh_silver(lake)
    assert not lake.table("silver", "orders").exists

    def read_then_truncate(name):
        """Simulate a concurrent load that commits just after the job opens the table."""
        snapshot_df = lake.read("bronze", name)
        lake.table("bronze", name).replace(snapshot_df.limit(0))
        return snapshot_df

    refresh_silver(lake, DerivedTables(read_then_truncate))
    assert lake.read("silver", "order_items").count() == 3
    assert lake.read("quarantine", "orders_null_id").count() == 1


def test_record_all_losses_quarantines_unknown_skus_and_silent_drops(lake):
    load_shop(lake)
    refresh_silver(lake, record_all_losses=True)
    quarantined_df = lake.read("quarantine", "order_items_invalid_sku")
    assert rows(quarantined_df, "order_item_id", "rejection_reason") == [
        ("unlisted", "sku no existe en products")
    ]
    silent_drops = rows(lake.read("quarantine", "silent_drops"), "cause", "record_id")
    assert silent_drops == [
        ("null_id", None),
        ("null_value", "unpriced"),
        ("unknown_sku", "unlisted"),
    ]


def test_serving_partition_files_have_sorted_non_overlapping_key_ranges(
    spark, lake, data_root
):
    serving.publish_by_month(
        lake, DerivedTables.of_archive(spark, f"{data_root}/sf0.001"), 50
    )
    for name, sort_key in serving.PARTITION_SORT_KEYS.items():
        by_file = (
            lake.table("serving", name).read(["2026-05"]).groupBy(F.input_file_name())
        )
        keys_per_file = sorted(
            keys for _, keys in by_file.agg(F.collect_list(sort_key)).collect()
        )
        assert len(keys_per_file) > 1 and all(
            keys == sorted(keys) for keys in keys_per_file
        )
        assert all(prev[-1] <= curr[0] for prev, curr in pairwise(keys_per_file))


def test_clustering_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_archive
):
    expected_sql = f"""
    SELECT strftime(order_date, '%Y-%m'), count(*), count(DISTINCT user_id), min(user_id),
           max(user_id), 1
    FROM ({SILVER_ORDERS}) GROUP BY 1
    """
    stats_df = queries.write_month_clustered(spark, awkward_archive).filter(
        "table_name = 'orders'"
    )
    assert rows(stats_df.drop("table_name")) == collect_sql_rows(
        awkward_archive, expected_sql
    )


class TestRunningRevenue:
    FIRST = (
        (1, "a", "ana", SUNDAY, "web", "pending", "10.00", SUNDAY),
        (2, "b", "ana", MONDAY, "web", "pending", "4.00", MONDAY),
        (3, "c", "ana", MONDAY, "app", "pending", "7.00", MONDAY),
    )
    SECOND = (
        (1, "a", "ana", SUNDAY, "web", "cancelled", "10.00", TUESDAY),
        (2, "b", "ana", MONDAY, "web", "pending", None, TUESDAY),
        (3, "c", "ana", MONDAY, "app", "cancelled", "7.00", SUNDAY),
    )
    AFTER_BOTH = [
        (at(MONDAY), "app", "Perú", 1, 7, 7),
        (at(MONDAY), "web", "Perú", 1, None, None),
    ]

    @staticmethod
    def apply(lake, batch, country="Perú", customer="ana"):
        customers_df = make_df(
            lake.spark, "user_id string, country string", [(customer, country)]
        )
        apply_order_batch(lake, make_df(lake.spark, ORDERS.schema, batch), customers_df)
        return rows(
            read_incremental_revenue(lake).drop(LAYER_TIMESTAMP_COLUMNS["gold"])
        )

    def test_batch_retry_is_idempotent_after_failure_between_writes(
        self, lake, stop_at
    ):
        self.apply(lake, self.FIRST)
        stop_at("revenue_incremental")
        with pytest.raises(Stopped):
            self.apply(lake, self.SECOND)
        assert self.apply(lake, self.SECOND) == self.AFTER_BOTH
        assert self.apply(lake, self.FIRST) == self.AFTER_BOTH
        timestamps = dict(
            rows(
                read_incremental_revenue(lake),
                "channel",
                LAYER_TIMESTAMP_COLUMNS["gold"],
            )
        )
        assert timestamps["app"] < timestamps["web"]

    def test_order_is_retracted_from_its_original_country(self, lake):
        self.apply(lake, self.FIRST[:1])
        assert self.apply(lake, self.SECOND[:1], country="Chile") == []

    def test_change_feed_contains_only_orders_in_batch(self, lake):
        self.apply(lake, self.FIRST)
        self.apply(lake, self.SECOND[:1])
        changes = rows(
            lake.read("changes", "orders_counted"), "order_id", "change_type"
        )
        assert changes == [("a", "update_postimage"), ("a", "update_preimage")]

    def test_order_is_counted_after_late_arriving_customer_is_loaded(self, lake):
        assert self.apply(lake, self.FIRST[:1], customer="ben") == []
        assert self.apply(lake, []) == [(at("2025-12-29"), "web", "Perú", 1, 10, 10)]
