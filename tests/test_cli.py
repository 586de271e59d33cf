"""End-to-end CLI tests against a lake built with the CLI itself."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.cli import main
from cartlake.entities import ENTITIES
from cartlake.functions.times import utc
from cartlake.operators.changes import apply_changes
from cartlake.plans.analytics import sql as analytics
from cartlake.plans.audits import sql as audits
from cartlake.plans.bronze.ingest import load_table
from cartlake.plans.bronze.specs import ORDERS_LOAD
from cartlake.plans.gold import sql as gold
from cartlake.plans.gold.incremental import read_incremental_revenue
from cartlake.plans.history import sql as history
from cartlake.plans.reports import LAKE_REPORTS, publish_report
from cartlake.plans.silver.cleaning import ORDERS
from cartlake.sources.archive import Archive
from cartlake.storage.lake import Lake, drop_run_timestamps
from tests.support import assert_same_table, make_df, run_sql, settings, values

# Reports that return the same rows from a lake loaded in one run as directly from the archive.
REPORT_SQL = {
    "revenue_by_channel": gold.DASH_MONTHLY_REVENUE_BY_CHANNEL,
    "cycle_time_trend": gold.DASH_CYCLE_TIME_TREND,
    "revenue_by_category": analytics.REVENUE_BY_PRODUCT_CATEGORY,
    "app_funnel": analytics.CLICKSTREAM_FUNNEL,
    "vendor_purchases": analytics.VENDOR_PURCHASE_SUMMARY,
    "orders_with_customer_state": history.POINT_IN_TIME_ORDER_CUSTOMER,
    "payments_with_order_state": history.POINT_IN_TIME_PAYMENT_ORDER,
    "time_in_status": history.ORDER_TIME_IN_STATUS,
    "ticket_service_levels": history.SUPPORT_TICKET_SLA,
    "repeated_order_ids": audits.REPEATED_ORDER_ID_AUDIT,
    "misattributed_tickets": audits.TICKET_OWNERSHIP_AUDIT,
    "rejection_bursts": audits.PAYMENT_REJECTION_BURSTS,
    "payment_reconciliation": audits.ORDER_PAYMENT_RECONCILIATION,
}


def run(lake, *args):
    main(["--lake", lake.root, *map(str, args)])


@pytest.fixture(scope="module")
def archive(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def full_lake(spark, archive, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    lake = Lake(spark, str(base_dir / "lake"))
    source = Archive(spark, archive)
    vendors = source.delivery("erp_vendor_exports")
    vendors.write.partitionBy("export_date").parquet(f"{base_dir}/vendors")
    source.delivery("erp_purchase_orders").write.parquet(f"{base_dir}/purchases")
    source.delivery("clickstream_messages").write.parquet(f"{base_dir}/topic")
    commands = [
        ("refresh", archive, "--format", "archive"),
        ("history", "customers", "--archive", archive),
        ("history", "orders", "--archive", archive),
        ("history", "support_tickets", "--archive", archive),
        ("load-vendors", base_dir / "vendors"),
        ("load-purchases", base_dir / "purchases"),
        ("clicks", "ingest", base_dir / "topic"),
    ]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda command: run(lake, *command), commands))
    run(lake, "deletes", archive, "--format", "archive", "--remove")
    return lake


def test_reports_not_checked_against_sql_are_non_empty(full_lake):
    names = sorted(LAKE_REPORTS.keys() - REPORT_SQL.keys())
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda name: publish_report(full_lake, name).count(), names
        )
    assert [
        name for name, count in zip(names, row_counts, strict=True) if not count
    ] == []


@pytest.mark.parametrize("name", REPORT_SQL)
def test_lake_report_matches_reference_sql(full_lake, archive, name, capsys):
    run(full_lake, "report", name, "--rows", 1)
    report_df = full_lake.read("reports", name)
    assert_same_table(report_df.toArrow(), run_sql(archive, REPORT_SQL[name]))
    assert report_df.columns[0] in capsys.readouterr().out


def test_custom_sql_queries_across_layers_and_saves_result(full_lake):
    reconciliation_sql = """
    SELECT (SELECT sum(total_revenue) FROM gold_revenue_by_period_channel_country)
           = (SELECT sum(total_revenue) FROM gold_customer_value_by_segment)
       AND (SELECT sum(total_orders) FROM gold_order_health)
           = (SELECT count(*) FROM silver_orders) AS agrees
    """
    run(full_lake, "sql", reconciliation_sql, "--into", "agreement")
    assert values(full_lake.read("reports", "agreement"), "agrees") == [True]


def test_serving_tables_match_silver(full_lake):
    run(full_lake, "serve")
    for name in ("orders", "payments"):
        serving, silver = (
            full_lake.read(layer, name).toArrow() for layer in ("serving", "silver")
        )
        assert_same_table(serving, silver)


def test_incremental_revenue_matches_full_rebuild(full_lake, archive):
    run(full_lake, "apply-orders", f"{archive}/raw_orders.parquet")
    rebuilt_df = drop_run_timestamps(
        full_lake.read("gold", "revenue_by_period_channel_country")
    )
    assert_same_table(
        drop_run_timestamps(read_incremental_revenue(full_lake)).toArrow(),
        rebuilt_df.toArrow(),
    )


def test_applying_change_feed_reproduces_next_version(spark, lake, archive):
    load_table(lake, Archive(spark, archive, until=utc("2026-01-01")), ORDERS_LOAD)
    run(lake, "load", archive, "--format", "archive", "--group", "orders")
    run(lake, "changes", 1)
    old_df, new_df = (
        ORDERS.clean(lake.read("bronze", "orders", version)) for version in (1, 2)
    )
    change_feed = drop_run_timestamps(lake.read("silver", "orders_changes"))
    assert old_df.count() < new_df.count()
    assert_same_table(
        apply_changes(old_df, change_feed, [ORDERS.key]).toArrow(), new_df.toArrow()
    )


def test_table_with_custom_spec_can_be_loaded_and_maintained(
    lake, archive, tmp_path, capsys
):
    shutil.copy(f"{archive}/raw_products.parquet", tmp_path / "listings.parquet")
    specs_path = tmp_path / "specs.json"
    specs_path.write_text(
        json.dumps([{"source": "listings", "destination": "catalogue"}])
    )
    run(lake, "load", tmp_path, "--specs", specs_path)
    initial_table = lake.table("bronze", "catalogue")
    run(lake, "load", tmp_path, "--specs", specs_path)
    run(lake, "compact", "bronze", "catalogue")
    run(lake, "unused", "bronze", "catalogue")
    assert capsys.readouterr().out.endswith(f"{initial_table.folders[0]}\n")
    assert values(lake.read("bronze", "catalogue"), "sku") == values(
        initial_table.read(), "sku"
    )


def test_large_csv_file_can_be_split(spark, lake, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / "export.csv").write_text("n\n" + "1234567\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        run(
            lake,
            "load-files",
            tmp_path / "staging",
            "export",
            "--format",
            "csv",
            "--split-files",
        )
    loaded_df = lake.read("bronze", "export")
    assert loaded_df.count() == 1000 and len(loaded_df.inputFiles()) == 4


def test_apply_batch_reads_deleted_keys_from_batch_directory(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "by_batches"))
    for entity in ENTITIES.values():
        records = (
            [{"event_id": "stays"}, {"event_id": "goes"}]
            if entity.name == "payments"
            else []
        )
        make_df(spark, entity.schema, records).write.parquet(
            f"{tmp_path}/1/{entity.name}.parquet"
        )
        make_df(spark, entity.schema, []).write.parquet(
            f"{tmp_path}/2/{entity.name}.parquet"
        )
    deleted_keys = make_df(spark, "event_id string", [("goes",)])
    deleted_keys.write.parquet(f"{tmp_path}/2/deleted_payments.parquet")
    run(lake, "apply-batch", tmp_path / "1", 1)
    run(lake, "apply-batch", tmp_path / "2", 2, "--deleted", "payments")
    assert values(lake.read("quarantine", "payments_invalid_fk"), "event_id") == [
        "stays"
    ]
