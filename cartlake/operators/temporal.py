"""SCD Type 2 version histories and point-in-time joins.

A validity interval runs from ``valid_from``, inclusive, to ``valid_to``, exclusive, which is null
for the current version. Both joins avoid a per-key cross product of events and versions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.dedupe import first_per_key, tiebreak_order
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.sequence import with_preceding_aggregates
from cartlake.storage.scratch import checkpoint_reliably

VERSION = "version"

# Keys with up to this many versions use an array lookup; the rest are joined on time blocks.
MAX_LISTED_VERSIONS = 64

# A tick is an epoch second followed by 20 bits of microseconds; 59 bits reach past the year 9999.
FRACTION_BITS = 20
TICK_BITS = 59


def build_version_history(
    changes: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[Column] | None = None,
    hot: Collection[Any] | None = None,
) -> DataFrame:
    """Build one version per key and timestamp, with ``valid_from``, ``valid_to``, ``is_current``.

    Rows with a null key or timestamp are dropped. Duplicates are resolved by keeping the first
    row in ``tiebreakers`` order, which defaults to the remaining columns, descending.
    """
    valid_changes = changes.dropna(subset=[key, time_col]).withColumnRenamed(
        time_col, "valid_from"
    )
    order_by = [
        F.desc("valid_from"),
        *(tiebreakers or tiebreak_order(valid_changes, [key, "valid_from"])),
    ]
    # Sorted newest first, the preceding row is either the next version or a higher-ranked duplicate.
    intervals = with_preceding_aggregates(
        valid_changes, key, order_by, last={"valid_to": F.col("valid_from")}, hot=hot
    )
    deduplicated = intervals.filter("valid_to IS DISTINCT FROM valid_from")
    return deduplicated.withColumn("is_current", F.col("valid_to").isNull())


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    hot: Collection[Any] | None = None,
) -> DataFrame:
    """Add a ``version`` struct with ``columns`` of the key's last version at or before ``time_col``.

    The struct is null if no version matches. Events are never dropped or duplicated. Events and
    versions are sorted into one timeline per key, so the history's intervals must not overlap.
    """
    versions = history.dropna(subset=[key, "valid_from"]).select(
        key, F.col("valid_from").alias(time_col), F.struct(*columns).alias("_stated")
    )
    timeline = events.unionByName(versions, allowMissingColumns=True)
    is_event = F.col("_stated").isNull()
    forward_filled = with_preceding_aggregates(
        timeline, key, [time_col, is_event], last={VERSION: F.col("_stated")}, hot=hot
    )
    return forward_filled.filter(is_event).drop("_stated")


def interval_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    priority_col: str,
    columns: Sequence[str],
    max_list_size: int = MAX_LISTED_VERSIONS,
) -> DataFrame:
    """Like :func:`as_of_join`, but a key's intervals may overlap or have gaps.

    Among the versions valid at ``time_col``, the one with the highest ``priority_col`` is selected.
    ``version`` holds its priority, ``valid_from``, ``valid_to`` and ``columns``.
    """
    versions = history.dropna(subset=[key, "valid_from"]).select(
        key, F.struct(priority_col, "valid_from", "valid_to", *columns).alias(VERSION)
    )
    # Collect one extra version to detect keys over the limit; all their versions use time blocks.
    capped_versions = first_per_key(
        versions, [key], [F.col(VERSION).valid_from], max_list_size + 1
    )
    version_lists = checkpoint_reliably(
        capped_versions.groupBy(key).agg(F.collect_list(VERSION).alias(VERSION))
    )
    overflow_keys = version_lists.filter(F.size(VERSION) > max_list_size).select(key)
    if overflow_keys.isEmpty():
        return _match_versions_by_list(events, version_lists, key, time_col)
    list_result = _match_versions_by_list(
        skew_safe_join(events, overflow_keys, key, "left_anti"),
        version_lists,
        key,
        time_col,
    )
    overflow_inputs = [
        skew_safe_join(df, overflow_keys, key, "left_semi") for df in (events, versions)
    ]
    return list_result.unionByName(
        _match_versions_by_block(*overflow_inputs, key, time_col)
    )


def _match_versions_by_list(
    events: DataFrame, version_lists: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Look up each event's version in the small array of versions for its key."""

    def contains_event(version: Column) -> Column:
        ends_after_event = version.valid_to.isNull() | (
            version.valid_to > F.col(time_col)
        )
        return (version.valid_from <= F.col(time_col)) & ends_after_event

    joined = skew_safe_join(events, version_lists, key, "left")
    return joined.withColumn(VERSION, F.array_max(F.filter(VERSION, contains_event)))


def _match_versions_by_block(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Look up each event's version using aligned power-of-two time blocks (dyadic intervals).

    An interval decomposes into at most two blocks per level, a timestamp falls in one block per
    level, and only a block's highest-priority version is needed. This turns the range lookup into
    an equi-join that runs across all tasks, however many events and versions share a key.
    """
    block_keys = [key, "_level", "_block"]
    priority_order = [F.desc(F.col(VERSION))]
    blocks = checkpoint_reliably(
        first_per_key(_explode_time_blocks(versions), block_keys, priority_order)
    )
    event_times = (
        events.select(key, time_col)
        .dropna()
        .distinct()
        .withColumn("_tick", _tick(F.col(time_col)))
    )
    probes = skew_safe_join(event_times, blocks.select(key, "_level").distinct(), key)
    matches = skew_safe_join(
        probes.withColumn("_block", F.expr("_tick >> _level")), blocks, block_keys
    )
    best_matches = first_per_key(
        matches.select(key, time_col, VERSION), [key, time_col], priority_order
    )
    return skew_safe_join(events, best_matches, [key, time_col], "left")


def _explode_time_blocks(versions: DataFrame) -> DataFrame:
    """Explode each version into one row per maximal block fully contained in its interval."""
    version = F.col(VERSION)
    levels = versions.select(
        "*",
        _tick(version.valid_from).alias("_start"),
        F.coalesce(_tick(version.valid_to), F.lit(1 << TICK_BITS)).alias("_end"),
    ).withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(TICK_BITS))))
    start_block = F.expr("-((-_start) >> _level)")
    end_block = F.expr("_end >> _level")
    # Block pairs merge into the next level, except one at an odd start and one before an odd end.
    unpaired = F.array(
        F.when(start_block % 2 != 0, start_block),
        F.when(end_block % 2 != 0, end_block - 1),
    )
    blocks = levels.filter(start_block < end_block).withColumn(
        "_block", F.explode(unpaired)
    )
    return blocks.dropna(subset="_block").drop("_start", "_end")


def _tick(timestamp: Column) -> Column:
    """Encode a timestamp as an order-preserving integer.

    Whole seconds have trailing zero bits, so intervals aligned to seconds need fewer blocks.
    """
    return F.shiftleft(F.unix_seconds(timestamp), FRACTION_BITS) + F.pmod(
        F.unix_micros(timestamp), 1_000_000
    )
