"""Named data-quality rules and helpers to quarantine rows with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

REJECTION_REASON = "rejection_reason"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows must meet. Only true passes; false and null both fail."""

    name: str
    condition: str
    action: Literal["drop", "warn"] = "drop"

    def __post_init__(self) -> None:
        if self.action not in ("drop", "warn"):
            raise ValueError(f"Rule {self.name} has the unknown action {self.action!r}")


class RuleCount(NamedTuple):
    """The number of rows that passed and failed one rule."""

    rule_name: str
    action: str
    passed_rows: int
    failed_rows: int


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every ``drop`` rule. ``warn`` rules do not filter rows."""
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(rule.condition)
    return df


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate that is true for the rows :func:`enforce_rules` keeps."""
    conditions = [
        f"({rule.condition}) IS TRUE" for rule in rules if rule.action == "drop"
    ]
    return F.expr(" AND ".join(conditions) or "TRUE")


def count_rule_results(df: DataFrame, rules: Sequence[Rule]) -> list[RuleCount]:
    """Count passed and failed rows for each rule independently, in a single pass."""
    return _to_rule_counts(
        rules, df.agg(*_build_rule_aggregates(rules)).first().asDict()
    )


def observe_rules(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Callable[[], list[RuleCount]]]:
    """Like :func:`count_rule_results`, but collect the counts as observed metrics during a write.

    Returns the DataFrame to write and a function that returns the counts after the write.
    """
    if not rules:
        return df, list
    observation = Observation()
    return df.observe(
        observation, *_build_rule_aggregates(rules)
    ), lambda: _to_rule_counts(rules, observation.get)


def first_matching_reason(reasons: Mapping[str, Column]) -> Column:
    """Return the first reason whose condition is true, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in reasons.items())
    )


def rejected(df: DataFrame, reasons: Mapping[str, Column]) -> DataFrame:
    """Return the rows that meet any rejection condition, tagged with the first matching reason."""
    return df.filter(reduce(or_, reasons.values())).withColumn(
        REJECTION_REASON, first_matching_reason(reasons)
    )


def _build_rule_aggregates(rules: Sequence[Rule]) -> list[Column]:
    pass_counts = [
        F.count_if(F.expr(rule.condition)).alias(rule.name) for rule in rules
    ]
    return [F.count("*").alias("_rows"), *pass_counts]


def _to_rule_counts(
    rules: Sequence[Rule], metrics: Mapping[str, int]
) -> list[RuleCount]:
    return [
        RuleCount(
            rule.name,
            rule.action,
            metrics[rule.name],
            metrics["_rows"] - metrics[rule.name],
        )
        for rule in rules
    ]
