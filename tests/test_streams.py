"""Tests for streaming jobs, using batches of synthetic messages with restarts in between."""

import json
import os
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.entities import ORDERS, PAYMENTS
from cartlake.plans.bronze import erp
from cartlake.sources.archive import get_arrival_schema
from cartlake.sources.streams import (
    MESSAGE_SCHEMA,
    skip_existing_files,
    read_parquet_stream,
)
from cartlake.storage.key_index import KeyIndex
from cartlake.streaming import activity, clickstream, orders, payments
from cartlake.streaming.file_ingest import ingest_files
from tests.support import at, make_df, rows, values

NOON = at("2026-06-01 12:00")
OFFSETS = count()


class StreamHarness:
    """Appends batches of rows to a Parquet folder and reads that folder as a stream."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def after(self, *records):
        batch_df = make_df(self.spark, self.schema, records).coalesce(1)
        batch_df.write.mode("append").parquet(self.folder)
        return read_parquet_stream(self.spark, self.folder, self.schema)


@pytest.fixture
def topic(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def order_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "orders", get_arrival_schema(ORDERS))


@pytest.fixture
def payment_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "payments", get_arrival_schema(PAYMENTS))


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_click_message(event_id, event_minute, arrival_minute=None, **fields):
    """Build a clickstream message with event and arrival times given in minutes after noon."""
    event = {
        "event_id": event_id,
        "event_timestamp": f"{minutes_after_noon(event_minute).isoformat()}Z",
        **fields,
    }
    arrival_time = minutes_after_noon(
        event_minute if arrival_minute is None else arrival_minute
    )
    return next(OFFSETS), 0, arrival_time, None, json.dumps(event).encode()


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_batch_committed_before_failure_is_not_duplicated_on_restart(
    lake, topic, stop_at
):
    stop_at("clickstream_events", after_publishing=True)
    malformed = (next(OFFSETS), 0, NOON, None, b"\xff{")
    with pytest.raises(StreamingQueryException):
        clickstream.ingest_clickstream(
            lake, topic.after(make_click_message("a", 0), malformed)
        )
    clickstream.ingest_clickstream(lake, topic.after(make_click_message("a", 0, 1)))
    assert values(lake.read("bronze", "clickstream_events"), "event_id") == [
        None,
        "a",
        "a",
    ]


def test_ingest_keeps_running_with_trigger_interval(lake, topic):
    query = clickstream.ingest_clickstream(
        lake, topic.after(make_click_message("a", 0)), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        topic.after(make_click_message("b", 1))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(lake.read("bronze", "clickstream_events"), "event_id") == ["a", "b"]


def test_subscription_skips_existing_messages_only_on_first_start(
    lake, topic, tmp_path
):
    for message in (
        make_click_message("earlier", 0),
        make_click_message("in a pause", 1),
    ):
        stream_df = skip_existing_files(
            topic.after(message), topic.folder, str(tmp_path / "mark")
        )
        clickstream.ingest_clickstream(lake, stream_df)
    assert values(lake.read("bronze", "clickstream_events"), "event_id") == [
        "in a pause"
    ]


def test_dedupe_accepts_events_at_lateness_limit_and_recovers_from_failure(
    lake, topic, stop_at
):
    first_batch = [
        make_click_message("a", 0),
        make_click_message("ahead", 65, 60),
        make_click_message("future", 10**5, 60),
        make_click_message(None, 60),
    ]
    stop_at("quarantine/clickstream_events")
    with pytest.raises(StreamingQueryException):
        clickstream.dedupe_clickstream(lake, topic.after(*first_batch))
    duplicate = make_click_message("a", 0, 60)
    reused_id = make_click_message("a", 0, 60, sku="other")
    second_batch = [
        duplicate,
        reused_id,
        make_click_message("old", -1, 60),
        make_click_message(None, 60),
    ]
    clickstream.dedupe_clickstream(lake, topic.after(*second_batch))
    query = clickstream.dedupe_clickstream(
        lake, topic.after(make_click_message("tomorrow", 1440))
    )
    accepted = values(lake.read("silver", "clickstream_events"), "event_id")
    assert accepted == ["a", "a", "ahead", "tomorrow"]
    assert rows(
        lake.read("quarantine", "clickstream_events"), "event_id", "rejection_reason"
    ) == [
        (None, "event_id nulo"),
        (None, "event_id nulo"),
        ("future", "evento con fecha futura"),
        ("old", "evento demasiado antiguo"),
    ]
    assert count_state_rows(query) == 1


LAGGING_RESULTS = {
    clickstream.dedupe_clickstream: {
        ("silver", clickstream.EVENTS_TABLE, "event_id"): [
            "ahead",
            "behind",
            "early",
            "further",
        ],
        ("quarantine", clickstream.EVENTS_TABLE, "event_id"): [None],
    },
    activity.count_hourly_activity: {
        ("gold", activity.HOURLY_TABLE, "event_count"): [2, 2]
    },
    activity.track_visits: {("gold", activity.VISITS_TABLE, "event_count"): [2, 2]},
}


@pytest.mark.parametrize("interval", [None, "50 milliseconds"])
@pytest.mark.parametrize("job", LAGGING_RESULTS)
def test_events_from_lagging_partition_are_not_dropped(lake, topic, job, interval):
    early = make_click_message("early", 0, user_id="u")
    lagging = make_click_message("behind", 20, user_id="u")
    batches = [
        [early, make_click_message("ahead", 180, user_id="u")],
        [make_click_message("further", 181, user_id="u")],
        [early, lagging, lagging, make_click_message(None, 20)],
    ]
    dedup_config = clickstream.Memory(partitions=2)
    query = None
    try:
        for batch in batches:
            messages_df = topic.after(*batch)
            query = (
                query
                if query and interval
                else job(lake, messages_df, interval, dedup_config)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    for (layer, name, column), expected in LAGGING_RESULTS[job].items():
        assert values(lake.read(layer, name), column) == expected
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert lake.spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("job", "layer", "expected"),
    [
        (clickstream.ingest_clickstream, "bronze", ["a", "a", "b"]),
        (clickstream.dedupe_clickstream, "silver", ["a", "b"]),
    ],
)
def test_rows_are_loaded_after_checkpoint_reset(
    spark, lake, topic, tmp_path, job, layer, expected
):
    job(lake, topic.after(make_click_message("a", 0)))
    os.rename(
        lake.progress_folder(layer, clickstream.EVENTS_TABLE), tmp_path / "old progress"
    )
    job(
        lake,
        StreamHarness(spark, tmp_path / "other", MESSAGE_SCHEMA).after(
            make_click_message("a", 0), make_click_message("b", 1)
        ),
    )
    assert values(lake.read(layer, clickstream.EVENTS_TABLE), "event_id") == expected


def test_hourly_counts_include_late_events_and_evict_expired_state(lake, topic):
    activity.count_hourly_activity(
        lake,
        topic.after(
            make_click_message("a", 10), make_click_message("b", 70, user_id="u")
        ),
    )
    second_batch = [
        make_click_message("a", 10, 70),
        make_click_message("c", 59, 75, user_id="u"),
        make_click_message("tomorrow", 1440),
    ]
    query = activity.count_hourly_activity(lake, topic.after(*second_batch))
    counts = rows(lake.read("gold", activity.HOURLY_TABLE))
    assert counts == [
        (NOON, None, 2, 1),
        (minutes_after_noon(60), None, 1, 0),
        (minutes_after_noon(1440), None, 1, 1),
    ]
    assert count_state_rows(query) == 1


def test_late_event_merges_visits_and_closed_visits_are_unchanged(lake, topic, stop_at):
    def read_visits(partitions=None):
        table = lake.table("gold", activity.VISITS_TABLE)
        return rows(table.read(partitions).drop("user_id", "closed_at"))

    first_batch = [
        make_click_message("a", 0, user_id="u"),
        make_click_message("b", 60, user_id="u"),
    ]
    activity.track_visits(lake, topic.after(*first_batch))
    assert read_visits() == [
        (NOON, NOON, 1, 0),
        (minutes_after_noon(60), minutes_after_noon(60), 1, 0),
    ]
    stop_at(activity.VISITS_TABLE, after_publishing=True)
    late_event = make_click_message("c", 30, 61, user_id="u", event_type="purchase")
    with pytest.raises(StreamingQueryException):
        activity.track_visits(
            lake, topic.after(late_event, make_click_message("anonymous", 61))
        )
    activity.track_visits(lake, topic.after(make_click_message("d", 600, user_id="u")))
    assert read_visits() == [
        (NOON, minutes_after_noon(60), 3, 1),
        (minutes_after_noon(600), minutes_after_noon(600), 1, 0),
    ]
    assert read_visits([None]) == read_visits()[1:]


def test_order_upsert_ignores_stale_versions(lake, order_feed, stop_at):
    def make_order(row_id, status, updated_minute):
        return {
            "source_row_id": row_id,
            "status": status,
            "updated_at": minutes_after_noon(updated_minute),
        }

    stop_at("bronze/orders", after_publishing=True)
    with pytest.raises(StreamingQueryException):
        orders.upsert_orders(
            lake, order_feed.after(make_order(1, "shipped", 9), make_order(2, "z", 1))
        )
    late_orders = [
        make_order(1, "pending", 0),
        make_order(2, "a", 1),
        make_order(3, "ancient", -(10**6)),
    ]
    orders.upsert_orders(lake, order_feed.after(*late_orders))
    current = rows(lake.read("bronze", "orders"), "source_row_id", "status")
    assert current == [(1, "shipped"), (2, "z"), (3, "ancient")]


def test_unpaid_order_is_cleared_whether_order_or_payment_arrives_late(
    lake, order_feed, payment_feed
):
    def send_orders(*order_ids):
        return order_feed.after(
            *({"order_id": order_id, "order_date": NOON} for order_id in order_ids)
        )

    def send_approvals(**minutes_by_order):
        events = [
            {
                "order_id": order_id,
                "new_status": "approved",
                "event_timestamp": minutes_after_noon(minute),
            }
            for order_id, minute in minutes_by_order.items()
        ]
        return payment_feed.after(*events)

    orders.track_unpaid_orders(
        lake, send_orders("a", "b", "c", "d"), send_approvals(a=0, c=-1, e=5)
    )
    assert values(lake.read("gold", orders.UNPAID_TABLE), "order_id") == ["b", "c", "d"]
    orders.track_unpaid_orders(
        lake, send_orders("a", "c", "e"), send_approvals(b=1440, d=1441)
    )
    unpaid = rows(lake.read("gold", orders.UNPAID_TABLE))
    assert unpaid == [
        ("c", NOON, minutes_after_noon(1440)),
        ("d", NOON, minutes_after_noon(1440)),
    ]


def test_late_order_scans_only_relevant_day_partitions(
    lake, order_feed, payment_feed, monkeypatch
):
    days = [minutes_after_noon(1440 * day) for day in range(20)]
    approvals = [
        {"order_id": "a", "new_status": "approved", "event_timestamp": ts}
        for ts in days
    ]
    initial_orders = [{"order_id": "b", "order_date": ts} for ts in days]
    orders.track_unpaid_orders(
        lake, order_feed.after(*initial_orders), payment_feed.after(*approvals)
    )
    scanned_files = set()
    original_without_approval = orders.without_approval

    def spy_without_approval(*args):
        unpaid_df = original_without_approval(*args)
        scanned_files.update(
            file for file in unpaid_df.inputFiles() if "partition_day" in file
        )
        return unpaid_df

    monkeypatch.setattr(orders, "without_approval", spy_without_approval)
    late_orders = [{"order_id": "a", "order_date": ts} for ts in (days[0], days[-1])]
    orders.track_unpaid_orders(
        lake, order_feed.after(*late_orders), payment_feed.after()
    )
    assert len(scanned_files) == 5
    assert values(lake.read("gold", orders.UNPAID_TABLE), "order_id") == ["b"] * 20


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_payment_tie_breaking_is_independent_of_batch_size(
    lake, payment_feed, files_per_batch
):
    lake.table("silver", "orders").replace(
        make_df(lake.spark, "order_id string", [("a",)])
    )
    for amount in ("1.00", "2.00"):
        payment_feed.after(
            {"event_id": "e", "order_id": "a", "amount": amount, "arrived_at": NOON}
        )
    events_df = read_parquet_stream(
        lake.spark, payment_feed.folder, payment_feed.schema, files_per_batch
    )
    payments.route_payments(lake, events_df)
    assert values(lake.read("silver", payments.ROUTED_TABLE), "amount") == [2]


def test_key_index_reads_one_file_per_matching_order_id(spark, lake):
    unsorted_df = spark.range(1000).selectExpr(
        "format_string('O-%03d', id * 7 % 1000) AS order_id"
    )
    lake.table("silver", "orders").replace(unsorted_df)
    index = KeyIndex(
        lake, ("silver", "orders"), "order_id", payments.ORDER_IDS_TABLE, 50
    )
    candidates_df = index.around(
        make_df(spark, "order_id string", zip(["O-001", "O-998", "X", None]))
    )
    assert len(lake.read("silver", payments.ORDER_IDS_TABLE).inputFiles()) > 15
    assert len(candidates_df.inputFiles()) == 2
    assert {"O-001", "O-998"} < set(values(candidates_df, "order_id"))


def test_routing_loses_no_payments_when_orders_change_before_restart(
    spark, lake, payment_feed, stop_at
):
    def publish_orders(*order_ids):
        lake.table("silver", "orders").replace(
            make_df(spark, "order_id string", zip(order_ids))
        )

    def make_event(event_id, order_id, arrival_minute):
        return {
            "event_id": event_id,
            "order_id": order_id,
            "arrived_at": minutes_after_noon(arrival_minute),
        }

    publish_orders("a", "a")
    stop_at("quarantine/payments_streamed")
    first_batch = [
        make_event("1", "a", 0),
        make_event("1", "z", 1),
        make_event("2", "b", 1),
        make_event(None, None, 1),
    ]
    with pytest.raises(StreamingQueryException):
        payments.route_payments(lake, payment_feed.after(*first_batch))
    publish_orders("b")
    payments.route_payments(
        lake, payment_feed.after(make_event(None, "b", 2), make_event("3", "a", 2))
    )
    routed = {
        layer: rows(lake.read(layer, payments.ROUTED_TABLE), "event_id", "order_id")
        for layer in ("silver", "quarantine")
    }
    assert routed == {
        "silver": [("1", "a"), ("2", "b")],
        "quarantine": [(None, None), ("3", "a")],
    }


def test_out_of_order_event_updates_payment_start_time_but_not_status(
    lake, payment_feed
):
    def make_event(payment_id, status, event_time):
        return {
            "payment_id": payment_id,
            "new_status": status,
            "event_timestamp": event_time,
        }

    first_batch = [
        make_event("p", "approved", NOON),
        make_event("q", "pending", None),
        make_event(None, "x", NOON),
    ]
    payments.track_payment_status(lake, payment_feed.after(*first_batch))
    payments.track_payment_status(
        lake, payment_feed.after(make_event("p", "pending", "2026-01-01"))
    )
    status_df = payments.read_payment_status(lake).drop("order_id", "method", "amount")
    assert rows(status_df) == [
        ("p", "approved", at("2026-01-01"), NOON),
        ("q", "pending", None, None),
    ]


@pytest.mark.parametrize(
    ("file_format", "first", "second"),
    [
        ("csv", 'code,n\n"a,\n""b""",1\n', "code,n\n007,2\n"),
        ("json", '{"code": "a,\\n\\"b\\"", "n": 1}', '{"n": 2, "code": "007"}'),
    ],
)
def test_files_are_ingested_once_using_initial_schema(
    lake, tmp_path, file_format, first, second
):
    staging = tmp_path / "staging"
    ingest_files(lake, str(staging), file_format, "exports")
    staging.mkdir()
    for name, text in (("first", first), ("second", second)):
        ingest_files(lake, str(staging), file_format, "exports")
        (staging / name).write_text(text)
        ingest_files(lake, str(staging), file_format, "exports")
    assert rows(lake.read("bronze", "exports")) == [("007", 2, 2), ('a,\n"b"', 1, 1)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lf_and_crlf_files_produce_same_table(lake, tmp_path, line_end):
    staging = tmp_path / "staging"
    staging.mkdir()
    lines = ["code,n", '"a\r\nb\nc",1', "d,2", ""]
    (staging / "export 1.csv").write_bytes(line_end.join(lines).encode())
    ingest_files(lake, str(staging), "csv", "exports")
    loaded_df = lake.read("bronze", "exports")
    assert loaded_df.dtypes == [("code", "string"), ("n", "int"), ("run_no", "int")]
    assert rows(loaded_df) == [("a\r\nb\nc", 1, 1), ("d", 2, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_schema_evolution_adds_new_column_after_failed_run(
    lake, tmp_path, stop_at, file_format
):
    def stage_record(schema, record):
        batch_df = make_df(lake.spark, schema, [record]).coalesce(1)
        batch_df.write.save(
            str(tmp_path / "staging"), file_format, "append", header=True
        )

    def run_ingest():
        ingest_files(lake, str(tmp_path / "staging"), file_format, "exports")

    stage_record("a bigint, c string", (1, "old"))
    run_ingest()
    stage_record("a bigint, c string", (2, "still old"))
    stage_record("a bigint, b bigint, c string", (3, 30, "new"))
    stop_at("bronze/exports")
    with pytest.raises(StreamingQueryException):
        run_ingest()
    stage_record("a bigint, c string", (4, "old again"))
    run_ingest()
    assert rows(lake.read("bronze", "exports").drop("run_no")) == [
        (1, None, "old"),
        (2, None, "still old"),
        (3, 30, "new"),
        (4, None, "old again"),
    ]


def test_file_with_old_modification_time_is_ingested(lake, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    for year in (2026, 2001):
        file = staging / f"[{year}].json"
        file.write_text(json.dumps({"year": year}))
        os.utime(file, (0, at(f"{year}-01-01").timestamp()))
        ingest_files(lake, str(staging), "json", "exports")
    assert values(lake.read("bronze", "exports"), "year") == [2001, 2026]


def test_only_newer_change_restores_deleted_purchase_order_line(spark, lake, tmp_path):
    schema = "po_number int, po_line int, is_deleted boolean, changed_at timestamp, export_no int"
    staging = StreamHarness(spark, tmp_path / "staging", schema)
    staging.after(
        (1, 10, True, NOON, 1), (1, 20, True, NOON, 1), (1, 30, None, NOON, 1)
    )
    erp.load_purchase_orders(lake, staging.folder)
    assert values(erp.read_purchase_orders(lake), "po_line") == [30]
    older = minutes_after_noon(-1)
    newer = minutes_after_noon(1)
    staging.after(
        (1, 10, False, older, 2), (1, 20, False, NOON, 2), (1, 30, True, newer, 2)
    )
    erp.load_purchase_orders(lake, staging.folder)
    assert values(erp.read_purchase_orders(lake), "po_line") == [20]


def test_vendor_export_overwrites_vendor_master(spark, lake, tmp_path):
    old_date = date(2026, 1, 9)
    new_date = date(2026, 1, 10)
    staging = str(tmp_path / "staging")
    exports_df = make_df(
        spark,
        "vendor_id bigint, export_date date",
        [(1, old_date), (2, new_date), (2, new_date)],
    )
    exports_df.write.partitionBy("export_date").parquet(staging)
    erp.load_vendor_master(lake, staging, old_date)
    assert rows(lake.read("bronze", erp.VENDORS_TABLE)) == [(1, old_date)]
    erp.load_vendor_master(lake, staging)
    with pytest.raises(FileNotFoundError):
        erp.load_vendor_master(lake, staging, date(2030, 1, 1))
    assert rows(lake.read("bronze", erp.VENDORS_TABLE)) == [(2, new_date)]
