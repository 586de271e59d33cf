"""Tests for incremental jobs: failure recovery, idempotency and parity with full rebuilds."""

import pytest

from cartlake.entities import ENTITIES, ORDERS
from cartlake.operators import merge
from cartlake.plans.audits.contents import read_derived_tables
from cartlake.plans.bronze.deletions import read_removals, apply_source_deletes
from cartlake.plans.bronze.ingest import load_table
from cartlake.plans.bronze.specs import ORDERS_LOAD
from cartlake.plans.gold.job import refresh_gold
from cartlake.plans.history.versions import HISTORY_SPECS
from cartlake.plans.refresh import apply_bronze_batch
from cartlake.plans.silver.job import refresh_silver
from cartlake.storage.lake import Lake
from cartlake.storage.layout import TimePartitioning
from tests.support import DataFrameSource, Stopped, at, make_df, rows, values

JANUARY = "2026-01-05"
FEBRUARY = "2026-02-02"
MARCH = "2026-03-02"

# Synthetic bronze rows. The second batch adds a late-arriving customer, changes another's country,
# invalidates a product and nulls an order's ID, without resending any dependent rows.
FIRST = {
    "customers": [
        {"source_row_id": 1, "user_id": "ana", "country": "PE", "segment": "nuevo"}
    ],
    "products": [{"sku": "mug", "price": "5.00", "created_at": JANUARY}],
    "orders": [
        (1, "stays", "ana", JANUARY, "web", "delivered", "10.00", FEBRUARY),
        (2, "waits", "ben", JANUARY, "app", "pending", "4.00", JANUARY),
        (3, "goes", "ana", FEBRUARY, "web", "pending", "7.00", FEBRUARY),
    ],
    "order_items": [("line", "stays", "mug", 2, "5.00", JANUARY)],
    "payments": [
        {"event_id": order_id, "order_id": order_id}
        for order_id in ("stays", "waits", "goes")
    ],
    "support_tickets": [
        {"ticket_id": "asks", "order_id": "stays", "customer_id": "ben"}
    ],
}
SECOND = {
    "customers": [
        {"source_row_id": 2, "user_id": "ben", "country": "PE", "segment": "nuevo"},
        {"source_row_id": 3, "user_id": "ana", "country": "CL", "segment": "vip"},
    ],
    "products": [{"sku": "mug", "price": "0.00", "created_at": MARCH}],
    "orders": [(3, None, "ana", FEBRUARY, "web", "pending", "7.00", MARCH)],
}


def make_entity_dfs(spark, *batches):
    return {
        name: make_df(
            spark, entity.schema, [row for b in batches for row in b.get(name, [])]
        )
        for name, entity in ENTITIES.items()
    }


def rebuild_from_batches(spark, base_dir, *batches):
    rebuilt_lake = Lake(spark, str(base_dir / "rebuilt"))
    for name, df in make_entity_dfs(spark, *batches).items():
        rebuilt_lake.table("bronze", name).replace(df)
    refresh_silver(rebuilt_lake)
    refresh_gold(rebuilt_lake)
    return rebuilt_lake


def collect_derived_tables(lake):
    return {name: rows(df) for name, df in read_derived_tables(lake).items()}


def test_batches_match_full_rebuild_after_failures_in_every_layer(
    spark, lake, tmp_path, stop_at
):
    apply_bronze_batch(lake, make_entity_dfs(spark, FIRST), 1)
    failure_points = [
        ("orders_clean/chosen", True),
        ("silver/orders", False),
        ("gold/order_health", False),
    ]
    for table, after_publishing in failure_points:
        stop_at(table, after_publishing)
        with pytest.raises(Stopped):
            apply_bronze_batch(lake, make_entity_dfs(spark, SECOND), 2)
    with pytest.raises(ValueError, match="needs batch 2 before batch 3"):
        apply_bronze_batch(lake, make_entity_dfs(spark), 3)
    for batch_no, batch in ((2, SECOND), (2, SECOND), (1, FIRST)):
        apply_bronze_batch(lake, make_entity_dfs(spark, batch), batch_no)

    rebuilt_lake = rebuild_from_batches(spark, tmp_path, FIRST, SECOND)
    assert collect_derived_tables(lake) == collect_derived_tables(rebuilt_lake)
    processed_at = dict(
        rows(lake.read("silver", "payments"), "event_id", "_silver_processed_at")
    )
    assert (
        list(processed_at) == ["stays", "waits"]
        and processed_at["stays"] < processed_at["waits"]
    )
    with pytest.raises(ValueError, match="rebuilt in full"):
        apply_bronze_batch(rebuilt_lake, make_entity_dfs(spark, FIRST), 1)


def test_deletes_propagate_incrementally_through_layers(spark, lake, tmp_path, stop_at):
    null_key_batch = {"order_items": [(None, "stays", "mug", 0, "5.00", JANUARY)]}
    invalid_batch = {"order_items": [("free", "stays", "mug", 1, "0.00", JANUARY)]}
    apply_bronze_batch(
        lake, make_entity_dfs(spark, FIRST, null_key_batch, invalid_batch), 1
    )

    # Order 3 is reinserted with a version older than the deleted one.
    reinsert_batch = {
        "orders": [(3, "goes", "ana", JANUARY, "app", "pending", "2.00", JANUARY)]
    }
    deleted_keys = {
        "orders": make_df(spark, "source_row_id bigint", [(1,), (1,), (3,), (99,)]),
        "order_items": make_df(spark, "order_item_id string", [("free",), (None,)]),
    }
    stop_at("orders_clean/chosen", after_publishing=True)
    with pytest.raises(Stopped):
        apply_bronze_batch(
            lake, make_entity_dfs(spark, reinsert_batch), 2, deleted_keys
        )
    apply_bronze_batch(lake, make_entity_dfs(spark, reinsert_batch), 2, deleted_keys)

    remaining = {**FIRST, "orders": FIRST["orders"][1:2]}
    assert collect_derived_tables(lake) == collect_derived_tables(
        rebuild_from_batches(spark, tmp_path, remaining, null_key_batch, reinsert_batch)
    )
    assert values(lake.read("silver", "payments"), "event_id") == ["goes"]


def test_resent_order_items_are_ranked_against_valid_and_invalid_versions(
    spark, lake, stop_at
):
    def make_order_items(*versions):
        return {
            "order_items": [
                (key, "stays", "mug", quantity, "5.00", day)
                for key, quantity, day in versions
            ]
        }

    first_batch = make_order_items(
        ("twice", 1, JANUARY),
        ("twice", 2, MARCH),
        ("void", 0, MARCH),
        ("mended", 0, JANUARY),
        ("spoilt", 3, JANUARY),
        ("deleted", 0, MARCH),
    )
    second_batch = make_order_items(
        ("twice", 0, FEBRUARY),
        ("void", 4, JANUARY),
        ("mended", 5, MARCH),
        ("spoilt", 0, MARCH),
        ("deleted", 6, JANUARY),
    )
    deleted_keys = {
        "order_items": make_df(spark, "order_item_id string", [("deleted",)])
    }
    apply_bronze_batch(lake, make_entity_dfs(spark, FIRST | first_batch), 1)
    stop_at("silver/order_items_clean", after_publishing=True)
    with pytest.raises(Stopped):
        apply_bronze_batch(lake, make_entity_dfs(spark, second_batch), 2, deleted_keys)
    apply_bronze_batch(lake, make_entity_dfs(spark, second_batch), 2, deleted_keys)

    published = rows(lake.read("silver", "order_items"), "order_item_id", "quantity")
    assert published == [("deleted", 6), ("mended", 5), ("twice", 2)]
    invalid_df = lake.read("silver", "order_items_clean/chosen")
    assert values(invalid_df, "order_item_id") == ["spoilt", "void"]


def test_upsert_ranks_only_keys_in_batch(spark, lake, monkeypatch):
    table = lake.table("bronze", "t", TimePartitioning("at"))
    table.replace(
        make_df(spark, "id int, at timestamp", [(n, JANUARY) for n in range(100)])
    )
    ranked_ids, original_latest = [], merge.latest

    def spy_latest(candidates, *args):
        ranked_ids.extend(values(candidates, "id"))
        return original_latest(candidates, *args)

    monkeypatch.setattr(merge, "latest", spy_latest)
    batch = make_df(spark, "id int, at timestamp", [(3, MARCH), (97, JANUARY)])
    merge.upsert(table, batch, ["id"], ["at"])
    assert ranked_ids == [3, 3, 97, 97]
    assert values(table.read(), "id") == list(range(100))


@pytest.mark.parametrize("after_publishing", [False, True])
def test_history_batch_can_be_replayed_after_failure(
    spark, lake, stop_at, after_publishing
):
    def merge_and_collect(*versions):
        records = [
            {"source_row_id": 1, "status": s, "updated_at": t} for s, t in versions
        ]
        HISTORY_SPECS["orders"].merge(lake, make_df(spark, ORDERS.schema, records))
        return rows(
            HISTORY_SPECS["orders"].read(lake), "valid_from", "valid_to", "status"
        )

    merge_and_collect(("Pending", JANUARY), ("delivered", MARCH))
    stop_at("orders_history", after_publishing)
    with pytest.raises(Stopped):
        merge_and_collect(("shipped", FEBRUARY))
    assert merge_and_collect(("shipped", FEBRUARY), ("Pending", JANUARY)) == [
        (at(JANUARY), at(FEBRUARY), "pending"),
        (at(FEBRUARY), at(MARCH), "shipped"),
        (at(MARCH), None, "delivered"),
    ]


def test_source_deletes_are_idempotent_and_preserve_cursor(spark, lake, stop_at):
    def make_source(*keys):
        timestamps = {1: JANUARY, 2: MARCH, None: FEBRUARY}
        records = [
            {"source_row_id": key, "updated_at": timestamps[key]} for key in keys
        ]
        return DataFrameSource(orders=make_df(spark, ORDERS.schema, records))

    load_table(lake, make_source(1, 2, None), ORDERS_LOAD)
    stop_at("bronze/orders")
    with pytest.raises(Stopped):
        apply_source_deletes(lake, make_source(1), [ORDERS_LOAD])
    assert [
        apply_source_deletes(lake, make_source(1), [ORDERS_LOAD])["orders"]
        for _ in range(2)
    ] == [1, 0]
    run = load_table(lake, make_source(1), ORDERS_LOAD)
    assert (run.rows_taken, at(run.cursor_after)) == (0, at(MARCH))
    assert values(lake.read("bronze", "orders"), "source_row_id") == [None, 1]
    assert values(read_removals(lake), "rows_removed") == [0, 1]
