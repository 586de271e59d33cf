"""Near-duplicate grouping using an exact, partition-based Jaccard join on word shingles.

1. Count segment signatures across all texts and prune texts that share too few to have a match.
2. Deduplicate the remaining texts and index each by its segments and their one-deletion
   neighbourhoods. Each text probes the cheapest posting lists guaranteed to hold all its matches.
3. Compare each text with a few central texts from those lists, which connects most of each group.
4. Compare each text with every candidate it is not yet connected to, so that no connection is
   missed and no pair within a known group is verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import AliasedColumns, utf8_bytes
from cartlake.llm.jaccard_candidates import find_cross_group_pairs, find_centre_pairs
from cartlake.llm.recurring import find_duplicate_fingerprints
from cartlake.llm.shingles import FIRST_SEGMENT_TAG, Partitioning
from cartlake.llm.stars import find_component_roots, with_root
from cartlake.llm.tasks import batch_udf
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

# Estimates for words of about six bytes, used only to size the shuffles.
SEGMENTS_PER_BYTE = 0.17
INDEX_ENTRIES_PER_BYTE = 0.5


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it has
    fewer. Two texts are linked if the Jaccard similarity of their sets is at least ``threshold``.

    Null texts and texts without words are never linked. Each row counts as a document, so duplicate
    rows are linked like any other duplicates. A null ``doc_id`` is ignored when taking the minimum.
    """
    partitioning = Partitioning(shingle_words, threshold)
    aliased = AliasedColumns(documents)
    keyed, groups = _compute_groups(aliased, partitioning)
    size_udf = batch_udf(documents.sparkSession, partitioning.sizes, "long")
    with_sizes = keyed.withColumn("size", size_udf(utf8_bytes(aliased["text"])))
    return aliased.restore(
        shuffle_hash_join(with_sizes, groups, "digest", "left"),
        n_shingles=F.col("size"),
        component_id=F.coalesce("least_id", aliased["doc_id"]),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per :func:`find_near_duplicate_groups` group."""
    aliased = AliasedColumns(documents)
    keyed, groups = _compute_groups(aliased, Partitioning(shingle_words, threshold))
    unmatched = shuffle_hash_join(keyed, groups, "digest", "left_anti")
    min_id_rows = shuffle_hash_join(keyed, groups, "digest").filter(
        aliased["doc_id"].eqNullSafe(F.col("least_id"))
    )
    return aliased.restore(unmatched).union(
        aliased.restore(materialize(min_id_rows.dropDuplicates(["group"])))
    )


def _compute_groups(
    aliased: AliasedColumns, partitioning: Partitioning
) -> tuple[DataFrame, DataFrame]:
    """Return rows keyed by text ``digest``, and each linked digest's ``group`` and ``least_id``."""
    data = utf8_bytes(aliased["text"])
    keyed = aliased.rows.withColumn("digest", F.unhex(F.sha2(data, 256)))
    texts = keyed.select(
        aliased["doc_id"].alias("id"),
        "digest",
        F.xxhash64(data).alias("owner"),
        data.alias("data"),
    )
    with Workspace() as workspace:
        candidates = workspace.store(_find_candidate_documents(texts, partitioning))
        sets = workspace.store(_build_distinct_sets(texts, candidates, partitioning))
        sets_by_owner = sets.withColumnRenamed("node", "owner")
        entries = find_duplicate_fingerprints(
            sets_by_owner, partitioning.index_entries, INDEX_ENTRIES_PER_BYTE
        )
        entries = workspace.store(entries.withColumnRenamed("owner", "node"))
        plans = workspace.store(_plan_probe_allocations(sets, entries, partitioning))
        probes = plans.select("node", "size", F.explode("lists").alias("list"))
        postings = workspace.store(_get_probed_postings(entries, probes, plans))
        workspace.drop(candidates, entries)

        checked_pairs = workspace.store(
            _verified(find_centre_pairs(probes, postings), sets, partitioning)
        )
        initial_roots = find_component_roots(checked_pairs.filter("linked"), workspace)
        unchecked_pairs = find_cross_group_pairs(
            probes, postings, sets, initial_roots, partitioning, workspace
        )
        unchecked_pairs = unchecked_pairs.join(checked_pairs, ["a", "b"], "left_anti")
        cross_group_edges = _verified(unchecked_pairs, sets, partitioning).filter(
            "linked"
        )
        merged_roots = find_component_roots(
            cross_group_edges.select("root_a", "root_b").toDF("a", "b"), workspace
        )

        members = with_root(
            sets.select("digest", "id", "node"), initial_roots, "node", "group"
        )
        members = workspace.store(with_root(members, merged_roots, "group", "group"))
        min_ids = members.groupBy("group").agg(F.min("id").alias("least_id"))
        return keyed, materialize(
            skew_safe_join(members, min_ids, "group").select(
                "digest", "group", "least_id"
            )
        )


def _find_candidate_documents(
    texts: DataFrame, partitioning: Partitioning
) -> DataFrame:
    shared_signatures = find_duplicate_fingerprints(
        texts, partitioning.screening_entries, SEGMENTS_PER_BYTE
    )
    counts = shared_signatures.groupBy("owner", "tag").count()
    return counts.filter(F.col("count") >= F.shiftright("tag", 1)).select("owner")


def _build_distinct_sets(
    texts: DataFrame, candidates: DataFrame, partitioning: Partitioning
) -> DataFrame:
    size_udf = batch_udf(texts.sparkSession, partitioning.sizes, "long")
    return (
        shuffle_hash_join(texts, candidates, "owner", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("data").alias("data"))
        .withColumn("size", size_udf("data"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _plan_probe_allocations(
    sets: DataFrame, entries: DataFrame, partitioning: Partitioning
) -> DataFrame:
    tag = F.col("tag")
    list_lengths = entries.groupBy("fingerprint").agg(
        F.count_if(tag > 0).alias("segments"), F.count_if(tag < 0).alias("deletions")
    )
    costs = (
        skew_safe_join(
            entries.filter(F.abs(tag) >= FIRST_SEGMENT_TAG), list_lengths, "fingerprint"
        )
        .filter("segments > 0")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("fingerprint", tag, "segments", "deletions")).alias(
                "costs"
            )
        )
    )
    allocate_udf = batch_udf(
        sets.sparkSession,
        partitioning.allocate,
        "struct<centrality: double, lists: array<long>>",
    )
    with_costs = skew_safe_join(sets.select("node", "size"), costs, "node", "left")
    return with_costs.withColumn("plan", allocate_udf("size", "costs")).select(
        "node", "size", "plan.*"
    )


def _get_probed_postings(
    entries: DataFrame, probes: DataFrame, plans: DataFrame
) -> DataFrame:
    signature = F.col("fingerprint")
    list_key = F.when(F.col("tag") > 0, signature).otherwise(F.bitwise_not(signature))
    postings = entries.select(list_key.alias("list"), "node")
    probed = skew_safe_join(
        postings, probes.select("list").distinct(), "list", "left_semi"
    )
    return skew_safe_join(probed, plans.drop("lists"), "node")


def _verified(
    pairs: DataFrame, sets: DataFrame, partitioning: Partitioning
) -> DataFrame:
    with_texts = pairs
    for side in "ab":
        with_texts = skew_safe_join(
            with_texts, sets.select("node", "data").toDF(side, f"data_{side}"), side
        )
    verify_udf = batch_udf(sets.sparkSession, partitioning.verify, "boolean")
    return with_texts.select(
        *pairs.columns, verify_udf("data_a", "data_b").alias("linked")
    )
