"""Exact deduplication of long substrings using a distributed suffix array.

Suffixes are ranked by prefix doubling with discarding (Dementiev et al., 2008): Spark sorts and
re-ranks pairs of ranks at increasing offsets, until a suffix is unique or another doubling would
exceed the length threshold. One row per byte would shuffle hundreds of times the corpus size, so
the array is made sparse in three ways, none of which misses a duplicate:

1. Regions in which every window has a unique minimizer are pruned.
2. The remaining fragments are deduplicated: identical ones are repeated in full, so only one copy
   is sorted.
3. Only suffixes that start at content-defined positions are sorted. After a final sort by rank and
   the remaining bytes up to the threshold, the windows between those positions are resolved by
   comparing adjacent suffixes.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import AliasedColumns, let, total, utf8_bytes
from cartlake.llm.recurring import find_duplicate_fingerprints
from cartlake.llm.suffix_windows import Windows
from cartlake.llm.tasks import batch_udf, map_batches
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

MIN_MATCH_BYTES = 16
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, max_rank_rows: int = 1000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including overlapping ones and repeats within one document. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (maximal, half-open) and ``kept_bytes``. ``text`` is replaced
    by the remaining bytes, with any partial characters dropped.

    A rank shared by more than ``max_rank_rows`` suffixes is a hot key: its windows are counted with
    a distributed aggregation instead of in one task. This affects the query plan, not the result.

    A null text has zero bytes and stays null. Each row is a separate document regardless of
    ``doc_id``, so identical rows count as duplicates of each other.
    """
    if min_bytes < MIN_MATCH_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_MATCH_BYTES}")
    windows = Windows(min_bytes)
    aliased = AliasedColumns(documents)
    data = utf8_bytes(aliased["text"])
    keyed_df = aliased.rows.withColumn("digest", F.unhex(F.sha2(data, 256)))
    texts = keyed_df.select(
        "digest", F.xxhash64(data).alias("owner"), data.alias("data")
    )
    with Workspace() as workspace:
        occurrences = workspace.store(_extract_candidate_fragments(texts, windows))
        fragments = workspace.store(
            occurrences.groupBy("data")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct("digest", "offset")).alias("place"),
            )
            .select(
                F.monotonically_increasing_id().alias("fragment"),
                "data",
                "copies",
                "place.*",
            )
        )
        duplicate_ranges = workspace.store(
            _find_duplicate_fragment_windows(occurrences, fragments, windows)
        )
        workspace.drop(occurrences)
        suffixes = _rank_suffixes(fragments, windows, workspace)
        ranges = workspace.store(
            _find_repeated_windows(suffixes, fragments, windows, max_rank_rows)
        )
        spans = materialize(
            _collect_spans_by_text(ranges, fragments, duplicate_ranges, windows)
        )

    removed_spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    slices = let(
        data, lambda text_bytes: _slices_outside_spans(text_bytes, removed_spans)
    )
    valid_slices = F.transform(
        slices, lambda x: F.btrim(F.make_valid_utf8(x), F.lit("�"))
    )
    return aliased.restore(
        shuffle_hash_join(keyed_df, spans, "digest", "left"),
        text=F.when(F.col("spans").isNull(), aliased["text"]).otherwise(
            F.concat_ws("", valid_slices)
        ),
        n_bytes=F.length(data).cast("long"),
        n_removed=total(
            F.transform(removed_spans, lambda span: span["end"] - span["start"])
        ),
        removed_spans=removed_spans,
        kept_bytes=F.concat_ws("", slices).cast("binary"),
    )


def _extract_candidate_fragments(texts: DataFrame, windows: Windows) -> DataFrame:
    duplicates = find_duplicate_fingerprints(
        texts, windows.minimizers, per_byte=4 / windows.samples_per_window
    )
    positions = duplicates.groupBy("owner").agg(F.collect_set("tag").alias("positions"))
    fragments_udf = batch_udf(
        texts.sparkSession,
        windows.fragments,
        "array<struct<offset: long, data: binary>>",
    )
    candidates = shuffle_hash_join(texts, positions, "owner").withColumn(
        "cut", fragments_udf("data", "positions")
    )
    return candidates.select("digest", F.inline("cut"))


def _find_duplicate_fragment_windows(
    occurrences: DataFrame, fragments: DataFrame, windows: Windows
) -> DataFrame:
    """Return, for each text, the window ranges of fragments that occur more than once."""
    duplicates = skew_safe_join(
        occurrences, fragments.filter("copies > 1").select("data"), "data", "left_semi"
    )
    end = (F.col("offset") + F.length("data") - windows.length + 1).alias("end")
    return duplicates.select("digest", F.col("offset").alias("first"), end).distinct()


def _rank_suffixes(
    fragments: DataFrame, windows: Windows, workspace: Workspace
) -> DataFrame:
    """Rank suffixes by prefix doubling and return those still tied after their last step."""
    suffixes = map_batches(
        fragments.select("fragment", "data"),
        windows.suffixes,
        "fragment long, start int, prefix binary, jumps array<int>, ranked_bytes int, "
        "first_window int, end_window int",
    )
    ranked_df = workspace.store(_rerank_suffixes(suffixes, ["prefix"], step=0))
    finished_dfs = []
    for step in count():
        jump = F.get("jumps", step)
        finished_dfs.append(ranked_df.filter(jump.isNull()))
        active_df = (
            ranked_df.filter(jump.isNotNull())
            .withColumn("jump", jump)
            .drop("rank_rows")
        )
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs).filter(
                "first_window < end_window"
            )
        rank_lookup = ranked_df.select("fragment", "start", "rank").toDF(
            "fragment", "ahead", "rank_ahead"
        )
        pairs = active_df.withColumn("ahead", F.col("start") + jump)
        pairs = workspace.store(
            skew_safe_join(pairs, rank_lookup, ["fragment", "ahead"]).drop("ahead")
        )
        ranked_df = workspace.store(
            _rerank_suffixes(pairs, ["rank", "jump", "rank_ahead"], step + 1)
        )
        workspace.drop(pairs)


def _rerank_suffixes(suffixes: DataFrame, keys: list[str], step: int) -> DataFrame:
    """Replace the key columns with their rank in sort order and drop unique suffixes.

    Keys are aggregated before sorting, so a hot key is sorted as a single row. The low bits of each
    rank encode the step, which prevents collisions between ranks from different steps.
    """
    duplicate_keys = (
        suffixes.groupBy(*keys)
        .agg(F.count("*").alias("rank_rows"))
        .filter("rank_rows > 1")
    )
    new_rank = F.shiftleft(F.monotonically_increasing_id(), 5) + step
    ranks = duplicate_keys.orderBy(*keys).withColumn("new_rank", new_rank)
    return (
        skew_safe_join(suffixes, ranks, keys)
        .drop(*keys)
        .withColumnRenamed("new_rank", "rank")
    )


def _find_repeated_windows(
    suffixes: DataFrame, fragments: DataFrame, windows: Windows, max_rank_rows: int
) -> DataFrame:
    """Return weighted ranges of window starts per fragment. Weights sum to 1 for repeats."""
    start = F.col("start")
    first = F.col("first_window")
    end = F.col("end_window")
    prefix_end = start + F.col("ranked_bytes")

    def add_context(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, fragments.select("fragment", "data"), "fragment"
        ).select(
            "rank",
            "fragment",
            "start",
            "ranked_bytes",
            F.substring("data", first + 1, start - first).alias("before"),
            F.substring(
                "data", prefix_end + 1, end - 1 + windows.length - prefix_end
            ).alias("after"),
        )

    is_hot = F.col("rank_rows") > max_rank_rows
    suffix_array = add_context(suffixes.filter(~is_hot)).repartition("rank")
    matches = map_batches(
        suffix_array.sortWithinPartitions("rank", "after"),
        windows.compare_neighbours,
        "fragment long, first_window int, end_window int",
        whole_runs_of="rank",
    )
    hot_suffixes = suffixes.filter(is_hot)
    candidates = matches.union(hot_suffixes.select(matches.columns)).withColumn(
        "weight", F.lit(1)
    )
    unique_windows = _find_unique_windows(add_context(hot_suffixes), windows)
    return candidates.union(
        unique_windows.select("fragment", start, start + 1, F.lit(-1))
    )


def _find_unique_windows(suffixes: DataFrame, windows: Windows) -> DataFrame:
    """Return the fragment and start offset of each window that occurs exactly once.

    Suffixes with the same rank and surrounding bytes are grouped so they are exploded only once.
    """
    location_aggs = [F.min(name).alias(name) for name in ("fragment", "start")]
    distinct_contexts = suffixes.groupBy("rank", "ranked_bytes", "before", "after").agg(
        F.count("*").alias("copies"), *location_aggs
    )
    shift = F.col("shift")
    context_len = windows.length - F.col("ranked_bytes")
    shifts = F.sequence(context_len - F.length("after"), F.length("before"))
    context = F.substring(
        F.concat("before", "after"), F.length("before") - shift + 1, context_len
    )
    return (
        distinct_contexts.withColumn("shift", F.explode(shifts))
        .withColumns({"start": F.col("start") - shift, "flanks": context})
        .groupBy("rank", "shift", "flanks")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )


def _collect_spans_by_text(
    ranges: DataFrame,
    fragments: DataFrame,
    duplicate_ranges: DataFrame,
    windows: Windows,
) -> DataFrame:
    offset = F.col("offset")
    unique_fragments = fragments.filter("copies = 1").select(
        "fragment", "digest", "offset"
    )
    partial_ranges = skew_safe_join(ranges, unique_fragments, "fragment").select(
        "digest", offset + F.col("first_window"), offset + F.col("end_window"), "weight"
    )
    spans_udf = batch_udf(ranges.sparkSession, windows.covered_spans, SPANS_SCHEMA)
    return (
        duplicate_ranges.withColumn("weight", F.lit(1))
        .union(partial_ranges)
        .groupBy("digest")
        .agg(F.collect_list(F.struct("first", "end", "weight")).alias("ranges"))
        .select("digest", spans_udf("ranges").alias("spans"))
        .filter(F.size("spans") > 0)
    )


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte slices outside ``spans`` as strings, which may start or end mid-character."""
    return F.zip_with(
        F.array_prepend(spans["end"].cast("array<int>"), 0),
        F.array_append(spans["start"].cast("array<int>"), F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
