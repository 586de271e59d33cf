"""Candidate pair generation from each set's inverted index probes and postings.

Only connected components are needed, so posting lists are never self-joined. Probing sets are first
paired with high-centrality members, which connects most of them. The remaining candidates are then
checked exhaustively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.shingles import Partitioning
from cartlake.llm.stars import with_root
from cartlake.llm.tasks import batch_udf
from cartlake.llm.workspace import Workspace, shuffle_hash_join
from cartlake.operators.dedupe import first_per_key
from cartlake.operators.joins import skew_safe_join

# Performance tuning only: both shift work between exact steps without changing the result.
MAX_CANDIDATE_CENTRES = 2
LONG_POSTING_LIST_THRESHOLD = 16


def find_centre_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probing set ``a`` with its lists' most frequent and most central centres ``b``."""
    centre = F.max(F.struct("centrality", "node")).alias("centre")
    probe_centres = skew_safe_join(probes, postings.groupBy("list").agg(centre), "list")
    centre_counts = (
        probe_centres.filter("node != centre.node").groupBy("node", "centre").count()
    )
    is_best = F.col("centre") == F.max("centre").over(Window.partitionBy("node"))
    order = [F.desc("is_best"), F.desc("count"), F.desc("centre")]
    top_centres = first_per_key(
        centre_counts.withColumn("is_best", is_best),
        ["node"],
        order,
        1 + MAX_CANDIDATE_CENTRES,
    )
    return top_centres.select("node", "centre.node").toDF("a", "b")


def find_cross_group_pairs(
    probes: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    partitioning: Partitioning,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` and their roots, covering all edges between known groups.

    A large group shares long posting lists with variants just below the similarity threshold, so a
    direct join would produce their cross product. Sets in those lists are prefix filtered instead.
    """
    probes, postings = (
        with_root(df, roots, "node", "root") for df in (probes, postings)
    )
    only_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root")
    list_stats = postings.groupBy("list").agg(
        (F.count("*") > LONG_POSTING_LIST_THRESHOLD).alias("crowded"), only_root
    )
    cross_group_probes = workspace.store(
        skew_safe_join(probes, list_stats, "list").filter("NOT root <=> only_root")
    )
    long_list_probes = cross_group_probes.filter("crowded")
    short_list_probes = cross_group_probes.filter("NOT crowded")
    short_list_pairs = skew_safe_join(
        _rename_for_pair_side(short_list_probes, "a"),
        _rename_for_pair_side(postings, "b"),
        "list",
    )

    long_list_postings = skew_safe_join(
        postings, long_list_probes.select("list").distinct(), "list", "left_semi"
    )
    long_list_nodes = (
        long_list_probes.select("node", "root")
        .union(long_list_postings.select("node", "root"))
        .distinct()
    )
    long_list_pairs = _find_prefix_filter_pairs(
        shuffle_hash_join(sets, long_list_nodes, "node"), partitioning, workspace
    )
    return (
        short_list_pairs.unionByName(long_list_pairs, allowMissingColumns=True)
        .filter("root_a != root_b AND (size_b < size_a OR size_b = size_a AND b < a)")
        .filter(
            _meets_jaccard_threshold(
                F.col("size_b"), F.col("size_a"), F.col("size_b"), partitioning
            )
        )
        .select("a", "b", "root_a", "root_b")
        .distinct()
    )


def _find_prefix_filter_pairs(
    sets: DataFrame, partitioning: Partitioning, workspace: Workspace
) -> DataFrame:
    """Find candidate pairs by prefix filtering (pigeonhole principle, one shingle per segment).

    The overlap of two sets is bounded by ``room``, the number of shingles from their rarest shared
    one onward. A variant below the threshold is pruned because this bound is already too low at the
    first shingle it shares with the large group.
    """
    hash_udf = batch_udf(sets.sparkSession, partitioning.signed_hashes, "array<long>")
    hashed = sets.select("node", "root", "size", hash_udf("data").alias("list"))
    shingles = workspace.store(hashed).withColumn("list", F.explode("list"))
    shared_shingles = skew_safe_join(
        shingles, shingles.groupBy("list").count().filter("count > 1"), "list"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "list")
    overlap_bound, size = F.col("room"), F.col("size")
    ranked = shared_shingles.withColumn(
        "room", F.row_number().over(frequency_window).cast("long")
    )
    probes = workspace.store(
        ranked.filter(
            _meets_jaccard_threshold(overlap_bound, size, overlap_bound, partitioning)
        ).drop("count")
    )
    postings = probes.filter(
        _meets_jaccard_threshold(overlap_bound, size, size, partitioning)
    )

    # Join to each shingle's groups before expanding to members to avoid self-joining a group.
    groups = postings.groupBy("list", "root").agg(
        F.min(size).alias("size"), F.max(overlap_bound).alias("room")
    )
    max_overlap = F.least("room_a", "room_b")
    is_candidate = _meets_jaccard_threshold(
        max_overlap, F.col("size_a"), F.col("size_b"), partitioning
    )
    group_matches = skew_safe_join(
        _rename_for_pair_side(probes, "a"), _rename_for_pair_side(groups, "b"), "list"
    ).filter("root_a != root_b")
    candidate_groups = group_matches.filter(is_candidate).drop("size_b", "room_b")
    return skew_safe_join(
        candidate_groups, _rename_for_pair_side(postings, "b"), ["list", "root_b"]
    ).filter(is_candidate)


def _rename_for_pair_side(df: DataFrame, side: str) -> DataFrame:
    renames = {name: f"{name}_{side}" for name in ("root", "size", "room")}
    return df.withColumnsRenamed({"node": side, **renames})


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, partitioning: Partitioning
) -> Column:
    return (
        overlap * partitioning.of_all
        >= (size_a + size_b - overlap) * partitioning.shared
    )
