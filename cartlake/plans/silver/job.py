"""The silver job: publish the silver and quarantine tables and report on every quality rule."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.entities import ENTITIES
from cartlake.operators.joins import split_by_bloom_filter
from cartlake.operators.quality import RuleCount, count_rule_results, observe_rules
from cartlake.operators.rows import create_literal_df
from cartlake.plans.audits.row_flow import publish_silent_drops
from cartlake.plans.silver.checks import (
    FOREIGN_KEYS,
    OPTIONAL_QUARANTINE_CHECKS,
    QUARANTINE_CHECKS,
    ForeignKey,
    OrphanCheck,
)
from cartlake.plans.silver.cleaning import CLEANING_SPECS
from cartlake.plans.silver.references import get_parent_ids, split_by_references
from cartlake.plans.silver.tables import (
    SILVER_TABLES,
    DerivedTables,
    Tables,
    get_clean_table_name,
)
from cartlake.storage.lake import AUDIT, BRONZE, QUARANTINE, SILVER, Lake
from cartlake.storage.scratch import landed

log = logging.getLogger(__name__)

RULE_METRICS_TABLE = "expectation_metrics"
RULE_METRICS_SCHEMA = (
    "entity string, rule_name string, action string, passed_rows bigint, failed_rows bigint, "
    "run_time timestamp"
)

# Tables in each step depend only on bronze and on tables written by earlier steps.
PUBLISH_STEPS = (
    (
        (SILVER, "orders_clean"),
        (SILVER, "order_items_clean"),
        (SILVER, "payments_clean"),
        (SILVER, "support_tickets_clean"),
        (SILVER, "customers"),
        (SILVER, "products"),
    ),
    (
        (SILVER, "orders"),
        (QUARANTINE, "orders_invalid_fk"),
        (QUARANTINE, "orders_null_id"),
        (QUARANTINE, "order_items_invalid_values"),
        (QUARANTINE, "customers"),
        (QUARANTINE, "products"),
    ),
    (
        (SILVER, "order_items"),
        (SILVER, "payments"),
        (SILVER, "support_tickets"),
        (QUARANTINE, "order_items_invalid_fk"),
        (QUARANTINE, "payments_invalid_fk"),
        (QUARANTINE, "support_tickets_invalid_order_fk"),
        (QUARANTINE, "support_tickets_invalid_customer_fk"),
    ),
)

RuleReport = dict[str, list[RuleCount]]


def refresh_silver(
    lake: Lake, tables: DerivedTables | None = None, record_all_losses: bool = False
) -> RuleReport:
    """Rebuild all 19 tables, by default from the lake's bronze layer.

    All six bronze tables are opened before any write, and child rows are validated against the
    parent tables written by this run, so concurrent loads cannot affect validation. Returns each
    entity's rule counts, which are also written to the audit layer.

    With ``record_all_losses``, also quarantine order items of unpublished products, and write a
    table of all dropped rows that the nine standard quarantine tables do not capture.
    """
    tables = tables or DerivedTables(lambda name: lake.read(BRONZE, name))
    run_concurrently(lake.spark, tables.bronze, list(ENTITIES))
    report = publish_tables(lake, tables, *PUBLISH_STEPS)
    if record_all_losses:
        publish_tables(
            lake, tables, [(QUARANTINE, name) for name in OPTIONAL_QUARANTINE_CHECKS]
        )
        publish_silent_drops(lake, tables, tables.run_time)
    return report


def publish_tables(
    lake: Lake, tables: DerivedTables, *steps: Sequence[tuple[str, str]]
) -> RuleReport:
    """Overwrite each step's ``(layer, name)`` tables concurrently, then store the rule counts."""
    report: RuleReport = {}
    published: set[tuple[str, str]] = set()
    for step in steps:
        jobs, targets_by_entity = [], defaultdict(list)
        for target in step:
            if entity := _get_entity_ready_for_fk_check(target, published):
                targets_by_entity[entity].append(target)
            else:
                jobs.append(partial(_publish, lake, tables, *target))
        jobs += [
            partial(_validate_and_publish, lake, tables, *group)
            for group in targets_by_entity.items()
        ]
        for counts in run_concurrently(lake.spark, lambda job: job(), jobs):
            report |= counts
        published.update(step)
    if report:
        _store_rule_counts(lake, report, tables.run_time)
    return report


def measure_rules(lake: Lake, tables: Tables, run_time: datetime) -> RuleReport:
    """Compute and store pass and fail counts for every rule, without publishing silver."""

    def evaluate_rules(entity: str) -> tuple[str, list[RuleCount]]:
        spec = CLEANING_SPECS[entity]
        return entity, count_rule_results(
            spec.choose(tables.bronze(entity)), spec.rules
        )

    report = dict(run_concurrently(lake.spark, evaluate_rules, list(CLEANING_SPECS)))
    _store_rule_counts(lake, report, run_time)
    return report


def read_rule_counts(lake: Lake) -> DataFrame:
    """Read the rule counts of all runs."""
    return lake.read(AUDIT, RULE_METRICS_TABLE)


def _publish(lake: Lake, tables: DerivedTables, layer: str, name: str) -> RuleReport:
    table = lake.table(layer, name)
    if layer == SILVER and name not in FOREIGN_KEYS:
        entity = SILVER_TABLES[name]
        spec = CLEANING_SPECS[entity]
        deduplicated_df, get_counts = observe_rules(
            spec.choose(tables.bronze(entity)), spec.rules
        )
        table.replace(tables.checked(spec, deduplicated_df))
        report = {entity: get_counts()}
    else:
        table.replace(tables.get(layer, name))
        report = {}
    tables.use(layer, name, table.read())
    return report


def _get_entity_ready_for_fk_check(
    target: tuple[str, str], published: set[tuple[str, str]]
) -> str | None:
    """Return an FK-validated target's entity if its clean and parent tables are published."""
    layer, name = target
    if layer == QUARANTINE and isinstance(QUARANTINE_CHECKS.get(name), OrphanCheck):
        entity = QUARANTINE_CHECKS[name].entity
    elif layer == SILVER and name in FOREIGN_KEYS:
        entity = name
    else:
        return None
    dependencies = [
        get_clean_table_name(entity),
        *(parent for _, parent in FOREIGN_KEYS[entity]),
    ]
    return (
        entity if all((SILVER, table) in published for table in dependencies) else None
    )


def _validate_and_publish(
    lake: Lake, tables: DerivedTables, entity: str, targets: Sequence[tuple[str, str]]
) -> RuleReport:
    """Publish an entity's silver and orphan tables, joining only unverified rows to parents."""

    def read_parent_ids(foreign_key: ForeignKey) -> DataFrame:
        return get_parent_ids(tables.silver(foreign_key.parent), foreign_key)

    clean_df = tables.silver(get_clean_table_name(entity))
    quarantine_fks = {
        QUARANTINE_CHECKS[name].foreign_key
        for layer, name in targets
        if layer == QUARANTINE
    }
    with split_by_references(clean_df, entity, read_parent_ids) as (
        matched_df,
        unverified_df,
    ), ExitStack() as stack:
        validation_tables = DerivedTables(tables.bronze, tables.run_time)
        validation_tables.use(SILVER, get_clean_table_name(entity), unverified_df)
        for column, parent in FOREIGN_KEYS[entity]:
            fk_df = unverified_df.select(
                F.col(column).alias(ENTITIES[parent].id_column)
            )
            parent_ids_df, _ = split_by_bloom_filter(
                tables.silver(parent).select(*fk_df.columns), fk_df, fk_df.columns
            )
            if (column, parent) in quarantine_fks:
                # Materialise the ids so the silver and quarantine joins share one parent scan.
                parent_ids_df = stack.enter_context(landed(lake.spark, parent_ids_df))
            validation_tables.use(SILVER, parent, parent_ids_df)
        validation_tables.use(
            SILVER, entity, matched_df.unionByName(validation_tables.silver(entity))
        )
        run_concurrently(
            lake.spark,
            lambda target: _publish(lake, validation_tables, *target),
            targets,
        )
    for target in targets:
        tables.use(*target, validation_tables.get(*target))
    return {}


def _store_rule_counts(
    lake: Lake, report: Mapping[str, list[RuleCount]], run_time: datetime
) -> None:
    rows = [
        (entity, *count, run_time)
        for entity, counts in report.items()
        for count in counts
    ]
    for row in rows:
        log.info("%s: rule %s (%s) passed %d rows and failed %d", *row[:-1])
    lake.table(AUDIT, RULE_METRICS_TABLE).append(
        create_literal_df(lake.spark, rows, RULE_METRICS_SCHEMA)
    )
