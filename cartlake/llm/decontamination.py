"""Detect benchmark contamination, even when an item's sentences are reordered or scattered.

The corpus and benchmark are joined on hashed word n-grams (*seeds*). Candidate pairs that share
enough seeds are verified with greedy string tiling and scored by the fraction of the item covered.
The benchmark can be any size: only a Bloom filter of its seeds, at most 16 MB, is broadcast.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import AliasedColumns, utf8_bytes
from cartlake.llm.hashing import split_normalized_words, hash_ngrams, hash_words
from cartlake.llm.tasks import batch_udf
from cartlake.llm.tiling import Passage, greedy_string_tiling
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

MAX_FILTER_BITS = 1 << 27
FILTER_BITS_PER_SEED = 1024
# A seed that occurs in more items than this is treated as template boilerplate.
TEMPLATE_ITEMS = 16
ITEMS_PER_ROW = 256


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Flag documents that contain items from ``benchmark_df`` (item_id, text).

    Adds the ``contaminated``, ``coverage`` and ``matches`` columns. Words are case-insensitive runs
    of letters and digits. An item matches if tiles of at least ``min_match`` words cover at least
    ``min_coverage`` of its words. Each match contains ``item_id``, ``coverage`` and ``tiles``, with
    zero-based word offsets. A document's ``coverage`` is the maximum over its matches, or 0.

    Texts and items that are null or shorter than ``min_match`` words never match, and benchmark
    items are deduplicated. Each row's result depends only on its text.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "Tiles need a word or more, and a coverage above 0 and up to 1"
        )
    spark = documents_df.sparkSession
    aliased = AliasedColumns(documents_df)
    keyed_df = aliased.rows.withColumn("document", aliased.key())
    texts_df = keyed_df.select("document", utf8_bytes(aliased["text"]).alias("data"))
    seeds_udf = batch_udf(
        spark, partial(_compute_seed_hashes, min_match), "array<long>"
    )
    tiles_type = "array<struct<item_start: int, text_start: int, words: int>>"
    item_id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    matches_udf = batch_udf(
        spark,
        partial(_matches, min_match, min_coverage),
        f"array<struct<item_id: {item_id_type}, coverage: double, tiles: {tiles_type}>>",
    )
    with Workspace() as workspace:
        items_df = benchmark_df.select(
            "item_id", utf8_bytes(F.col("text")).alias("data")
        ).distinct()
        items_df = workspace.store(
            items_df.withColumn("seeds", seeds_udf("data")).withColumn(
                "item", F.monotonically_increasing_id()
            )
        )
        index_df = workspace.store(_build_seed_index(items_df, min_match, min_coverage))
        candidates_df = (
            skew_safe_join(
                _find_candidate_pairs(texts_df, index_df, min_match), items_df, "item"
            )
            .groupBy("document", F.expr(f"item DIV {ITEMS_PER_ROW}"))
            .agg(F.collect_list(F.struct("item_id", "data")).alias("items"))
        )
        matches_df = materialize(
            shuffle_hash_join(texts_df, candidates_df, "document")
            .select("document", matches_udf("data", "items").alias("matches"))
            .select("document", F.explode("matches").alias("match"))
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("match")).alias("matches"))
        )
    return aliased.restore(
        shuffle_hash_join(keyed_df, matches_df, "document", "left"),
        contaminated=F.col("matches").isNotNull(),
        coverage=F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)),
        matches=F.coalesce("matches", F.array()),
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``.

    ``needed`` is the number of words that an item's seed hits must cover. Template seeds would join
    a text to every item that shares the template, so they are excluded and assumed to occur in
    every text, unless they alone could produce a match.
    """
    word_count = F.size("seeds") + min_match - 1
    seeds_df = items.select(
        "item",
        F.greatest(F.floor(word_count * min_coverage), F.lit(1)).alias("needed"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    template_flags_df = seeds_df.groupBy("seed").agg(
        (F.count_distinct("item") > TEMPLATE_ITEMS).alias("is_template")
    )
    seeds_df = skew_safe_join(seeds_df, template_flags_df, "seed")
    word_position = F.explode(F.sequence("start", F.col("start") + min_match - 1))
    template_counts_df = (
        seeds_df.filter("is_template")
        .select("item", word_position)
        .distinct()
        .groupBy("item")
        .count()
    )
    skipped_word_count = F.when(
        F.col("count") < F.col("needed"), F.col("count")
    ).otherwise(0)
    return (
        skew_safe_join(seeds_df, template_counts_df, "item", "left")
        .filter(~F.col("is_template") | (skipped_word_count == 0))
        .select("seed", "item", (F.col("needed") - skipped_word_count).alias("needed"))
    )


def _find_candidate_pairs(
    texts_df: DataFrame, index_df: DataFrame, min_match: int
) -> DataFrame:
    """Return (``document``, ``item``) pairs whose shared seeds could reach the minimum coverage."""
    filter_bc = texts_df.sparkSession.sparkContext.broadcast(
        _build_bit_filter(index_df)
    )

    def prefilter_seeds(data: pa.Array) -> list[np.ndarray]:
        bitset = filter_bc.value
        return [
            np.unique(
                seeds[bitset[(seeds >> 6) % len(bitset)] >> (seeds & 63) & 1 == 1]
            )
            for seeds in _compute_seed_hashes(min_match, data)
        ]

    prefilter_udf = batch_udf(texts_df.sparkSession, prefilter_seeds, "array<long>")
    seeds_df = texts_df.select("document", prefilter_udf("data").alias("seeds"))
    hits_df = skew_safe_join(
        seeds_df.select("document", F.explode("seeds").alias("seed")), index_df, "seed"
    )
    hit_counts_df = hits_df.groupBy("document", "item", "needed").count()
    return hit_counts_df.filter(F.col("count") * min_match >= F.col("needed")).select(
        "document", "item"
    )


def _build_bit_filter(index_df: DataFrame) -> np.ndarray:
    num_cells = (
        min(MAX_FILTER_BITS, FILTER_BITS_PER_SEED * max(1, index_df.count())) // 64
    )
    nonzero_cells = (
        index_df.groupBy(
            F.pmod(F.shiftright("seed", 6), F.lit(num_cells)).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_cells, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _compute_seed_hashes(min_match: int, data: pa.Array) -> list[np.ndarray]:
    hashes_per_text = (
        hash_words(split_normalized_words(text)) for text in data.to_pylist()
    )
    return [
        hash_ngrams(word_hashes, min_match).view(np.int64)
        for word_hashes in hashes_per_text
    ]


def _matches(
    min_match: int, min_coverage: float, data: pa.Array, items: pa.Array
) -> list[list]:
    def match_candidates(text: Passage, candidates: list[dict]) -> list[tuple]:
        matches = []
        for item in candidates:
            pattern = Passage(split_normalized_words(item["data"]))
            tiles = greedy_string_tiling(pattern, text, min_match)
            coverage = sum(length for _, _, length in tiles) / len(pattern.words)
            if coverage >= min_coverage:
                matches.append((item["item_id"], coverage, tiles))
        return matches

    texts = (Passage(split_normalized_words(text)) for text in data.to_pylist())
    return [
        match_candidates(text, candidates)
        for text, candidates in zip(texts, items.to_pylist())
    ]
