"""Run one job on a lake. When to run it is left to your scheduler."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from cartlake.entities import ENTITIES, ORDERS, PAYMENTS, Entity
from cartlake.functions.times import utc
from cartlake.operators.evolution import drop_inactive_column
from cartlake.plans.bronze import erp
from cartlake.plans.bronze.catalogue import load_catalogue, read_records
from cartlake.plans.bronze.deletions import find_deleted_keys
from cartlake.plans.bronze.ingest import load_tables
from cartlake.plans.bronze.specs import (
    ALL_LOADS,
    LOAD_GROUPS,
    LoadSpec,
    specs_from_json,
)
from cartlake.plans.gold.incremental import apply_order_batch
from cartlake.plans.gold.job import KPIS, refresh_gold
from cartlake.plans.history.feed import publish_order_changes
from cartlake.plans.history.versions import HISTORY_SPECS
from cartlake.plans.models.cancellation import train_cancellation_risk
from cartlake.plans.models.clusters import train_customer_clusters
from cartlake.plans.models.cycle_time import train_cycle_time
from cartlake.plans.refresh import apply_bronze_batch, propagate_deletes, refresh_all
from cartlake.plans.reports import LAKE_REPORTS, publish_report
from cartlake.plans.silver import serving
from cartlake.plans.silver.job import refresh_silver
from cartlake.plans.silver.tables import StoredTables
from cartlake.session import start_session
from cartlake.sources.archive import Archive, get_arrival_schema
from cartlake.sources.base import Source
from cartlake.sources.files import CsvSource, ParquetSource
from cartlake.sources.jdbc import JdbcSource
from cartlake.sources.streams import (
    FILE_FORMAT_OPTIONS,
    MESSAGE_SCHEMA,
    skip_existing_files,
    read_kafka_stream,
    read_parquet_stream,
)
from cartlake.storage.lake import BRONZE, REPORTS, SILVER, Lake
from cartlake.streaming import activity, clickstream, orders, payments
from cartlake.streaming.file_ingest import ingest_files

# The click jobs that remember events, unlike plain ingestion.
CLICK_STREAMS = {
    "dedupe": clickstream.dedupe_clickstream,
    "hourly": activity.count_hourly_activity,
    "visits": activity.track_visits,
}

# Each stream of entity rows with the entities that it reads, one folder for each.
ENTITY_STREAMS = {
    "upsert-orders": (orders.upsert_orders, (ORDERS,)),
    "unpaid-orders": (orders.track_unpaid_orders, (ORDERS, PAYMENTS)),
    "route-payments": (payments.route_payments, (PAYMENTS,)),
    "payment-status": (payments.track_payment_status, (PAYMENTS,)),
}

ORDER_MODELS = {"cancellation": train_cancellation_risk, "cycle-time": train_cycle_time}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    args.run(Lake(start_session(f"cartlake {args.command}"), args.lake), args)


def _load(lake: Lake, args: Namespace) -> None:
    """Load source tables into bronze, by snapshot or by cursor."""
    specs = (
        specs_from_json(args.specs.read_text())
        if args.specs
        else LOAD_GROUPS[args.group]
    )
    source = _source(lake, args, specs)
    for run in load_tables(lake, source, specs, args.run_no, args.full_refresh):
        print(run)


def _silver(lake: Lake, args: Namespace) -> None:
    """Rebuild the silver and quarantine tables from bronze."""
    refresh_silver(lake, record_all_losses=args.record_all_losses)


def _gold(lake: Lake, args: Namespace) -> None:
    """Rebuild the KPI tables from silver."""
    refresh_gold(lake, args.tables)


def _refresh(lake: Lake, args: Namespace) -> None:
    """Load all six entities, then rebuild silver, quarantine and gold."""
    refresh_all(
        lake, _source(lake, args, ALL_LOADS), args.run_no, args.record_all_losses
    )


def _apply_batch(lake: Lake, args: Namespace) -> None:
    """Pass a folder of new rows, <entity>.parquet each, through silver, quarantine and gold."""
    batch = ParquetSource(lake.spark, args.folder)
    rows = {entity: batch.read(entity) for entity in ENTITIES}
    deleted = {entity: batch.read(f"deleted_{entity}") for entity in args.deleted}
    apply_bronze_batch(lake, rows, args.batch_no, deleted)


def _deletes(lake: Lake, args: Namespace) -> None:
    """Report the bronze keys that the source no longer has, or remove them from every layer."""
    source = _source(lake, args, ALL_LOADS)
    if args.remove:
        print(propagate_deletes(lake, source))
    else:
        lake.table(REPORTS, "source_deletes").replace(find_deleted_keys(lake, source))
        lake.read(REPORTS, "source_deletes").groupBy("table_name").count().show()


def _serve(lake: Lake, _args: Namespace) -> None:
    """Copy the published entities into tables partitioned by month or clustered by key."""
    tables = StoredTables(lake)
    serving.publish_by_month(lake, tables)
    serving.publish_clustered(lake, tables)


def _history(lake: Lake, args: Namespace) -> None:
    """Merge the current bronze rows of an entity, or all of an archive's, into its history."""
    if args.archive:
        changes = Archive(lake.spark, args.archive).read(args.entity)
    else:
        changes = lake.read(BRONZE, args.entity)
    HISTORY_SPECS[args.entity].merge(lake, changes)


def _apply_orders(lake: Lake, args: Namespace) -> None:
    """Apply a Parquet batch of raw order versions to the running weekly revenue."""
    batch = lake.spark.read.parquet(args.batch)
    apply_order_batch(lake, batch, lake.read(SILVER, "customers"))


def _changes(lake: Lake, args: Namespace) -> None:
    """Publish how the clean orders have changed since a version of bronze orders."""
    current = lake.table(BRONZE, "orders")
    publish_order_changes(lake, lake.read(BRONZE, "orders", args.since), current.read())
    print(f"The feed leads from version {args.since} to version {current.version}")


def _report(lake: Lake, args: Namespace) -> None:
    """Store a report in the reports layer and show its first rows."""
    publish_report(lake, args.name).show(args.rows, truncate=False)


def _sql(lake: Lake, args: Namespace) -> None:
    """Run Spark SQL on views named <layer>_<table>, and optionally store it as a report."""
    lake.create_views()
    result = lake.spark.sql(args.query)
    if args.into:
        lake.table(REPORTS, args.into).replace(result)
        result = lake.read(REPORTS, args.into)
    result.show(args.rows, truncate=False)


def _train(lake: Lake, args: Namespace) -> None:
    """Train an order model on what was known before a cutoff, and test it on later orders."""
    ORDER_MODELS[args.model](lake, StoredTables(lake), args.cutoff)


def _cluster(lake: Lake, args: Namespace) -> None:
    """Learn customer groups, and show how they compare with the assigned segments."""
    groups = train_customer_clusters(lake, StoredTables(lake), args.clusters)
    groups.groupBy("cluster_id", "segment").count().orderBy(
        "cluster_id", "segment"
    ).show(100)


def _load_files(lake: Lake, args: Namespace) -> None:
    """Append newly landed files to a bronze table."""
    ingest_files(
        lake, args.folder, args.format, args.target, _get_file_reader_options(args)
    )


def _load_catalogue(lake: Lake, args: Namespace) -> None:
    """Load a folder of catalogue CSV files, setting unreadable lines aside."""
    load_catalogue(lake, read_records(lake.spark, args.folder))


def _load_vendors(lake: Lake, args: Namespace) -> None:
    """Replace the vendor master by the ERP's newest staged export."""
    erp.load_vendor_master(lake, args.folder)


def _load_purchases(lake: Lake, args: Namespace) -> None:
    """Merge the ERP's newly staged purchase order changes."""
    erp.load_purchase_orders(
        lake, args.folder, args.format, _get_file_reader_options(args)
    )


def _clicks(lake: Lake, args: Namespace) -> None:
    """Run a clickstream job on a Kafka topic, or on a folder that archives one."""
    if args.servers:
        messages = read_kafka_stream(
            lake.spark, args.servers, args.topic, _read_connector_options(args.options)
        )
    else:
        messages = read_parquet_stream(
            lake.spark, args.topic, MESSAGE_SCHEMA, args.files_per_batch
        )
        if args.from_now:
            mark = f"{lake.path(BRONZE, clickstream.EVENTS_TABLE)}/subscriptions/{args.job}"
            messages = skip_existing_files(messages, args.topic, mark)
    if args.job in CLICK_STREAMS:
        memory = clickstream.Memory(
            timedelta(minutes=args.drift_minutes), args.state_partitions
        )
        query = CLICK_STREAMS[args.job](lake, messages, args.interval, memory)
    else:
        query = clickstream.ingest_clickstream(lake, messages, args.interval)
    query.awaitTermination()


def _stream(lake: Lake, args: Namespace) -> None:
    """Run an order or payment stream on the files that land in <folder>/<entity>."""

    def arrivals(entity: Entity) -> DataFrame:
        folder = f"{args.folder}/{entity.name}"
        return read_parquet_stream(
            lake.spark, folder, get_arrival_schema(entity), args.files_per_batch
        )

    job, entities = ENTITY_STREAMS[args.job]
    job(lake, *map(arrivals, entities), args.interval).awaitTermination()


def _compact(lake: Lake, args: Namespace) -> None:
    """Rewrite a table that many small appends have built into few, well-sized files."""
    lake.table(args.layer, args.table).compact()


def _unused(lake: Lake, args: Namespace) -> None:
    """List the folders of a table that its current version no longer uses."""
    for folder in lake.table(args.layer, args.table).unused_folders():
        print(folder)


def _drop_column(lake: Lake, args: Namespace) -> None:
    """Drop an inactive column from a bronze table, so that its name may return."""
    drop_inactive_column(lake.table(BRONZE, args.table), args.column)


def _source(lake: Lake, args: Namespace, specs: Sequence[LoadSpec]) -> Source:
    if args.source.startswith("jdbc:"):
        splits = {spec.source: spec.split_by or spec.cursor for spec in specs}
        options = _read_connector_options(args.options)
        return JdbcSource(
            lake.spark, args.source, splits, args.schema, args.pieces, options
        )
    if args.format == "csv":
        schemas = {name: entity.schema for name, entity in ENTITIES.items()}
        return CsvSource(
            lake.spark, args.source, schemas, _get_file_reader_options(args)
        )
    return (Archive if args.format == "archive" else ParquetSource)(
        lake.spark, args.source
    )


def _read_connector_options(file: Path | None) -> dict[str, str]:
    """Connector options come from a file, which keeps passwords off the command line."""
    return json.loads(file.read_text()) if file else {}


def _get_file_reader_options(args: Namespace) -> dict[str, str]:
    return _read_connector_options(args.options) | (
        {"multiLine": "false"} if args.split_files else {}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the folder or URL that holds the layers"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Lake, Namespace], None], *positionals: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional)
        return added

    load = _add_source_arguments(command(_load))
    tables = load.add_mutually_exclusive_group(required=True)
    tables.add_argument("--group", choices=LOAD_GROUPS)
    tables.add_argument(
        "--specs", type=Path, help="a JSON file with a list of load specs"
    )
    load.add_argument("--full-refresh", action="store_true")
    silver = command(_silver)
    command(_gold).add_argument("--tables", nargs="+", choices=KPIS, default=list(KPIS))
    refresh = _add_source_arguments(command(_refresh))
    for loading in (load, refresh):
        loading.add_argument(
            "--run-no", type=int, help="lets a retry skip tables that finished"
        )
    for rebuilding in (silver, refresh):
        rebuilding.add_argument(
            "--record-all-losses",
            action="store_true",
            help="also quarantine lines of unknown products and other rows lost without a record",
        )
    batch = command(_apply_batch, "folder")
    batch.add_argument("batch_no", type=int, help="counted from 1")
    batch.add_argument(
        "--deleted",
        nargs="+",
        default=[],
        choices=ENTITIES,
        help="entities whose deleted keys the folder holds, as deleted_<entity>.parquet",
    )
    _add_source_arguments(command(_deletes)).add_argument(
        "--remove", action="store_true"
    )
    command(_serve)

    history = command(_history)
    history.add_argument("entity", choices=HISTORY_SPECS)
    history.add_argument("--archive")
    command(_changes).add_argument("since", type=int)
    command(_apply_orders, "batch")
    report = command(_report)
    report.add_argument("name", choices=LAKE_REPORTS)
    sql = command(_sql, "query")
    sql.add_argument("--into", help="the table of the reports layer to replace")
    for shown in (report, sql):
        shown.add_argument("--rows", type=int, default=20, help="how many rows to show")
    train = command(_train)
    train.add_argument("model", choices=ORDER_MODELS)
    train.add_argument("cutoff", type=utc)
    command(_cluster).add_argument("--clusters", type=int, default=4)

    for staged in (
        command(_load_files, "folder", "target"),
        command(_load_purchases, "folder"),
    ):
        staged.add_argument("--format", choices=FILE_FORMAT_OPTIONS, default="parquet")
        _add_reader_arguments(staged)
    command(_load_vendors, "folder")
    command(_load_catalogue, "folder")

    clicks = _add_stream_arguments(command(_clicks), ["ingest", *CLICK_STREAMS])
    clicks.add_argument(
        "topic", help="the topic; without --servers, a folder of its messages"
    )
    clicks.add_argument("--servers", help="the Kafka bootstrap servers")
    clicks.add_argument(
        "--options", type=Path, help="a JSON file of further connector options"
    )
    clicks.add_argument(
        "--from-now", action="store_true", help="skip what a folder holds already"
    )
    clicks.add_argument(
        "--state-partitions", type=int, help="about one per core; fixed for life"
    )
    clicks.add_argument(
        "--drift-minutes",
        type=float,
        default=clickstream.DEFAULT_DEDUP_CONFIG.drift / timedelta(minutes=1),
        help="how far the topic's partitions usually drift apart while they are read",
    )
    _add_stream_arguments(command(_stream), list(ENTITY_STREAMS)).add_argument("folder")

    command(_compact, "layer", "table")
    command(_unused, "layer", "table")
    command(_drop_column, "table", "column")
    return parser


def _add_source_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("source", help="a JDBC URL, or a folder of tables")
    parser.add_argument(
        "--format", choices=("parquet", "csv", "archive"), default="parquet"
    )
    parser.add_argument("--schema", help="the database schema that holds the tables")
    parser.add_argument(
        "--pieces", type=int, default=8, help="database connections per table"
    )
    return _add_reader_arguments(parser)


def _add_reader_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--options", type=Path, help="a JSON file of options for Spark's reader"
    )
    parser.add_argument(
        "--split-files",
        action="store_true",
        help="read each CSV file in parallel; its text must hold no line breaks",
    )
    return parser


def _add_stream_arguments(
    parser: ArgumentParser, jobs: Sequence[str]
) -> ArgumentParser:
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "30 seconds"'
    )
    parser.add_argument("--files-per-batch", type=int)
    return parser
