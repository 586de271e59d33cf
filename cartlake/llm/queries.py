"""Queries that run each text operator with its default settings on a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.bpe import Tokenizer, decode, encode
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.jaccard_join import find_near_duplicate_groups
from cartlake.llm.language import fit_languages, identify_language
from cartlake.llm.line_chunks import remove_repeated_chunks
from cartlake.llm.piece_lattice import Vocabulary
from cartlake.llm.quality_model import fit_quality, score_quality
from cartlake.llm.quality_rules import STATISTICS, apply_quality_rules
from cartlake.llm.suffix_dedup import remove_repeated_substrings
from cartlake.llm.surrogates import replace_personal_data
from cartlake.llm.toxicity import fit_toxicity, score_toxicity
from cartlake.llm.training import held_out

# For demos only: this key is public, so anyone can test guessed values against the surrogates.
DEMO_HMAC_KEY = b"cartlake trial key"

BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: bytes = DEMO_HMAC_KEY
) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    pseudonymised_df = replace_personal_data(read_table(spark, data_dir), key)
    return pseudonymised_df.select("doc_id", "text", "n_entities", "entity_kinds")


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    deduplicated_df = remove_repeated_chunks(read_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "text", "n_chunks_removed", "n_lines_removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    quality_df = apply_quality_rules(read_table(spark, data_dir))
    result_columns = ("base_failed", "kept", "n_lines_removed", "depleted")
    return quality_df.select("doc_id", *STATISTICS, *result_columns)


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication metrics and a hash of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component ID."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    tokenizer = Tokenizer(vocabulary_path(BPE_FILE, tokenizer_dir))
    return decode(encode(read_table(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item coverage and matched item IDs."""
    documents = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "coverage", F.col("matches.item_id").alias("item_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    documents = read_table(spark, data_dir)
    is_held_out = held_out(F.col("doc_id"), folds=3, fold=1)
    model = fit_toxicity(
        documents, _labels(read_table(spark, data_dir, "labels"), "toxic", is_held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), F.col("toxicity"), is_held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    documents = read_table(spark, data_dir)
    is_held_out = held_out(F.col("doc_id"), folds=4, fold=2)
    labels = _labels(read_table(spark, data_dir, "labels"), "quality", is_held_out)
    model = fit_quality(documents, labels, metadata=["n_chars"])
    return _select_predictions(
        score_quality(documents, model), F.col("quality"), is_held_out
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    documents = read_table(spark, data_dir)
    is_held_out = held_out(F.col("doc_id"), folds=4, fold=2)
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path(MULTILINGUAL_PIECES_FILE, tokenizer_dir)
    )
    model = fit_languages(
        documents, _labels(documents, "lang", is_held_out), vocabulary
    )
    return identify_language(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def _labels(df: DataFrame, label_column: str, is_held_out: Column) -> DataFrame:
    return df.filter(~is_held_out).select("doc_id", F.col(label_column).alias("label"))


def _select_predictions(df: DataFrame, score: Column, is_held_out: Column) -> DataFrame:
    prediction = (score >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score"), prediction
    )
