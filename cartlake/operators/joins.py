"""Skew-safe joins and the foreign-key checks built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.quality import REJECTION_REASON

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SCREEN_WORDS = 1 << 20


def skew_safe_join(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    null_matches: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, which may be skewed, to ``other`` on columns of the same name.

    Adaptive query execution (AQE) broadcasts a side if its runtime size is small enough.
    Otherwise it splits skewed partitions across tasks, but only if both sides come directly from
    a shuffle. A side just grouped or deduplicated by the join key would skip its shuffle, so its
    key is wrapped in an identity expression that hides this partitioning from the planner.

    Only an inner join can also split ``other``; for other join types its keys should be unique.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_other_{key}" for key in keys}
    aliased = other.withColumns(
        {alias: F.greatest(key, key) for key, alias in aliases.items()}
    )
    equality_op = "<=>" if null_matches else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    return rows.join(aliased.drop(*keys), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_bloom_filter_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key may be in ``other``, without shuffling ``rows``.

    Uses a broadcast Bloom filter of bounded size. There are no false negatives, even for null
    keys, but false positives are possible, so flagged rows still need an exact join. Mismatched
    key types hash differently, so in that case every row is flagged.
    """
    if any(rows.schema[key].dataType != other.schema[key].dataType for key in keys):
        return rows.withColumn(flag_col, F.lit(True))
    hash_sql = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    word_index = F.expr(f"{hash_sql} & {SCREEN_WORDS - 1}")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (32, 40, 48)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``other`` and those whose key definitely is not."""
    flagged = with_bloom_filter_flag(rows, other, keys, "_maybe")
    return flagged.filter("_maybe").drop("_maybe"), flagged.filter("NOT _maybe").drop(
        "_maybe"
    )


def semi_join_parent(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return child rows whose foreign key is in ``parent``, without fan-out. Nulls never match."""
    return skew_safe_join(
        child, _keys(parent, key, parent_key).distinct(), key, "left_semi"
    )


def inner_join_parent(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Like :func:`semi_join_parent`, but duplicate parent keys produce duplicate child rows."""
    return skew_safe_join(child, _keys(parent, key, parent_key), key, "inner")


def find_orphans(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    reason: str,
    parent_key: str | None = None,
) -> DataFrame:
    """Return child rows whose foreign key is null or not in ``parent``, tagged with ``reason``."""
    orphans = skew_safe_join(
        child, _keys(parent, key, parent_key).distinct(), key, "left_anti"
    )
    return orphans.withColumn(REJECTION_REASON, F.lit(reason))


def with_parent_count(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    name: str,
    parent_key: str | None = None,
) -> DataFrame:
    """Add each child row's number of matching parent rows as column ``name``, without fan-out."""
    counts = _keys(parent, key, parent_key).groupBy(key).agg(F.count("*").alias(name))
    return skew_safe_join(child, counts, key, "left").fillna({name: 0})


def _keys(parent: DataFrame, key: str, parent_key: str | None) -> DataFrame:
    return parent.select(F.col(parent_key or key).alias(key))
