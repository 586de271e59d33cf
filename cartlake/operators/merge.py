"""Idempotently merge a batch of rows into a stored table by key.

Keys are compared with exact, null-safe equality. A batch is read more than once, so it must be
stable across reads: pass a file-backed DataFrame, a micro-batch or the result of ``landed``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartlake.operators.dedupe import latest
from cartlake.operators.evolution import evolve_schema
from cartlake.operators.joins import skew_safe_join, split_by_bloom_filter
from cartlake.operators.projection import align_to_schema
from cartlake.session import STREAMED_WRITE_DEFAULTS, job_settings
from cartlake.storage.layout import TimePartitioning
from cartlake.storage.table import Table

# Takes the existing rows of the affected keys and a batch, and returns the replacement rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Broadcast threshold for a batch's keys. The size estimate includes a fixed overhead per row.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


class BatchKeys:
    """The keys of a batch, used to look up matching rows in a much larger table."""

    def __init__(self, batch: DataFrame, keys: Sequence[str]) -> None:
        self._batch = batch
        self._keys = keys

    @property
    def is_empty(self) -> bool:
        return self._span.key_bytes is None

    @property
    def is_small(self) -> bool:
        return (self._span.key_bytes or 0) <= MAX_BROADCAST_BYTES

    def within(self, existing: DataFrame, screen: bool = False) -> DataFrame:
        """Return the existing rows that match a batch key.

        IDs mostly increase over time, so filtering on the batch's key range skips older files.
        When few rows will match a large batch, set ``screen`` to prefilter with a Bloom filter
        and avoid shuffling most unmatched rows.
        """
        candidates = existing.filter(self._in_range)
        if screen and not self.is_small:
            candidates, _ = split_by_bloom_filter(candidates, self._batch, self._keys)
        return self._join(candidates, "left_semi")

    def split(
        self, existing: DataFrame, periods: TimePartitioning | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into matched and unmatched; the latter stay partitioned by period."""
        if self.is_empty:
            return existing.limit(0), existing
        if self.is_small:
            return self.within(existing), self._join(existing, "left_anti")
        candidates, unmatched = split_by_bloom_filter(existing, self._batch, self._keys)
        false_positives = self._join(candidates, "left_anti")
        false_positives = (
            periods.gathered(false_positives, self._keys)
            if periods
            else false_positives.hint("rebalance")
        )
        return self.within(existing, screen=True), unmatched.unionByName(
            false_positives
        )

    def not_yet_in(self, rows: DataFrame, table: Table) -> DataFrame:
        """Return the batch ``rows`` whose key is not in ``table``, which must have unique keys."""
        if not table.exists:
            return rows
        existing_keys = table.read().select(*self._keys)
        candidate_keys = (
            self.within(existing_keys)
            if self.is_small
            else existing_keys.filter(self._in_range)
        )
        return skew_safe_join(
            rows, candidate_keys, self._keys, "left_anti", null_matches=True
        )

    def _join(self, existing: DataFrame, how: str) -> DataFrame:
        """Join to the batch keys, broadcasting them if small to avoid shuffling ``existing``."""
        distinct_keys = self._batch.select(*self._keys).distinct()
        keys = F.broadcast(distinct_keys) if self.is_small else distinct_keys
        return skew_safe_join(existing, keys, self._keys, how, null_matches=True)

    @cached_property
    def _span(self) -> Row:
        """The estimated size of the keys, and the first key column's min, max and null count.

        The bounds are collected as bytes so time zone and encoding conversions cannot alter them.
        """
        first_key = f"`{self._keys[0]}`"
        string_casts = ", ".join(f"string(`{key}`)" for key in self._keys)
        return self._batch.selectExpr(
            f"binary(string(min({first_key}))) AS low",
            f"binary(string(max({first_key}))) AS high",
            f"count_if({first_key} IS NULL) AS nulls",
            f"sum(octet_length(concat_ws('', {string_casts})) + {ROW_OVERHEAD_BYTES}) AS key_bytes",
        ).first()

    @cached_property
    def _in_range(self) -> Column:
        first_key = F.col(self._keys[0])
        key_type = self._batch.schema[self._keys[0]].dataType
        low, high = (
            F.lit(bound).cast("string").cast(key_type) for bound in self._span[:2]
        )
        return first_key.between(low, high) | (
            first_key.isNull() & F.lit(self._span.nulls > 0)
        )


def merge(
    table: Table,
    batch: DataFrame,
    affected_keys: BatchKeys,
    combine: Combine,
    state: Mapping[str, Any] | None = None,
) -> None:
    """Replace the rows matching ``affected_keys`` with ``combine(matched, batch)``.

    For a partitioned table, only partitions that hold those keys before or after the merge are
    rewritten. Unmatched rows are copied without a shuffle, except for a few if the batch is large.
    """
    if not table.exists:
        table.replace(combine(batch.limit(0), batch), state)
    elif affected_keys.is_empty:
        table.record(batch.schema, state)
    elif (periods := table.periods) is None:
        matched, unmatched = affected_keys.split(
            align_to_schema(table.read(), batch.schema)
        )
        table.replace(unmatched.unionByName(combine(matched, batch)), state)
    else:
        affected_periods = periods.found_in(
            affected_keys.within(table.read(), screen=True), batch
        )
        matched, unmatched = affected_keys.split(
            align_to_schema(table.read(affected_periods), batch.schema), periods
        )
        rows = periods.tagged(unmatched).unionByName(
            periods.arranged(combine(matched, batch))
        )
        table.replace_periods(rows, affected_periods, state)


def replace_rows(
    table: Table, delete_keys: BatchKeys, rows: DataFrame, state: Mapping[str, Any]
) -> None:
    """Delete the rows matching ``delete_keys`` from a partitioned table and insert ``rows``.

    ``rows`` must already be partitioned by period. Only partitions with deletes are rewritten,
    and rows are copied without a sort. Inserts are not checked against existing keys, so the
    caller must use the committed ``state`` to tell whether they have already been applied.
    """
    periods = table.periods
    with job_settings(rows.sparkSession, STREAMED_WRITE_DEFAULTS):
        if not table.exists:
            table.replace(periods.tagged(rows), state)
        elif delete_keys.is_empty:
            table.append(periods.tagged(rows), state)
        else:
            affected_periods = periods.found_in(
                delete_keys.within(table.read(), screen=True)
            )
            _, unmatched = delete_keys.split(
                align_to_schema(table.read(affected_periods), rows.schema), periods
            )
            table.replace_periods(
                periods.tagged(unmatched.unionByName(rows)), affected_periods, state
            )


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str],
    state: Mapping[str, Any] | None = None,
    batch_wins_ties: bool = True,
) -> None:
    """Upsert a batch, keeping the latest row per key according to the ``sequence`` columns.

    An older version never overwrites a newer one. If ``batch_wins_ties`` is false, ties are broken
    only by the remaining columns, descending, so the result does not depend on batch boundaries.
    """

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        rows = existing.withColumn("_preferred", F.lit(False)).unionByName(
            incoming.withColumn("_preferred", F.lit(batch_wins_ties))
        )
        return latest(rows, keys, *sequence, "_preferred").drop("_preferred")

    batch, schema_state = evolve_schema(table, batch)
    merge(
        table,
        batch,
        BatchKeys(batch, keys),
        keep_latest,
        {**schema_state, **(state or {})},
    )


def append_unseen(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str] = (),
    state: Mapping[str, Any] | None = None,
) -> None:
    """Append the batch's latest row for each new key. Existing rows are never updated."""
    batch, schema_state = evolve_schema(table, batch)
    state = {**schema_state, **(state or {})}
    batch_keys = BatchKeys(batch, keys)
    if table.exists and batch_keys.is_empty:
        table.record(batch.schema, state)
    else:
        table.append(
            batch_keys.not_yet_in(latest(batch, keys, *sequence), table), state
        )
