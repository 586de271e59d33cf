"""Filter, deduplicate, decontaminate and tokenize raw documents for training.

Cheap filters run first to reduce the input to the joins. Each stage consumes the previous stage's
output and keeps only the ``documents`` columns; the last adds the tokens. Each stage's operator
defines how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.bpe import Tokenizer, decode, encode
from cartlake.llm.columns import WORD, empty_if_null
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.jaccard_join import drop_near_duplicates
from cartlake.llm.line_chunks import remove_repeated_chunks
from cartlake.llm.quality_rules import apply_quality_rules
from cartlake.llm.queries import BPE_FILE, read_table, vocabulary_path
from cartlake.llm.workspace import Workspace, materialize
from cartlake.session import start_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that fail quality rules or have null text."""
    return _recompute_char_counts(
        apply_quality_rules(docs.select(COLUMNS)).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line chunks, and drop documents left without words as a result."""
    cleaned = remove_repeated_chunks(docs.select(COLUMNS))
    return _recompute_char_counts(
        cleaned.filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, and all documents without words."""
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    flagged = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a decode round-trip flag, treating null text as empty."""
    tokenizer = Tokenizer(vocabulary_path(BPE_FILE))
    tokenized = decode(encode(docs.select(COLUMNS), tokenizer), tokenizer)
    round_trips = F.col("decoded") == empty_if_null(F.col("text"))
    return tokenized.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir)
    *filters, (_, final_stage) = STAGES
    with Workspace() as workspace:
        previous_outputs = []
        for _, stage in filters:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.drop(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.corpus).write.parquet(args.output)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


if __name__ == "__main__":
    main()
