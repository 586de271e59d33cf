"""Rule-based quality filtering: repetition within a text, and boilerplate across a host.

Only built-in functions run, and only line hashes are shuffled to find the boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import (
    WORD,
    AliasedColumns,
    index_range,
    let,
    empty_if_null,
    total,
    remove_lines,
)
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails on its own, when a line is boilerplate, and when too little is left.

    A line is boilerplate once it is in more than ``line_documents`` of a host's documents and also
    in more than ``line_percent`` of them. The first limit protects small hosts, and the second
    protects ordinary quotations on large ones. The share is not asked of a line in more than
    ``template_documents``, since each of a large host's templates may cover only a little of it.
    """

    min_words: int = 10
    repeat_percent: int = 20
    line_documents: int = 4
    line_percent: float = 1.0
    min_chars_left: int = 40
    min_percent_left: int = 30
    template_documents: int = 10


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and judge every document.

    Lines are compared by their letters in lower case, so dates, counters and punctuation do not
    hide a template. Exact copies of a text count as one document, so that copying does not make
    its lines boilerplate. Blank lines always stay. Added are:

    - ``n_words``, ``word_chars`` and ``n_symbols``, of the text as it came;
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    - ``n_repeat_words``: words in five-word windows that the text holds more than once;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``n_lines_removed``, and ``depleted``: lines were removed and too little is left;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    A null text stays null, has no words and fails. Null hosts form one host. Repeated rows get the
    same result, and rows with a null or shared ``doc_id`` are each judged by their own text.
    """
    carried = AliasedColumns(documents)
    text = carried["text"]
    keyed = carried.rows.withColumn("document", carried.key(host))
    with Workspace() as workspace:
        lines = workspace.store(_hash_lines(keyed, text, carried[host]))
        boilerplate = skew_safe_join(
            lines, _find_boilerplate_lines(lines, limits), ["line", "host"], "left_semi"
        )
        removals = materialize(
            boilerplate.groupBy("document").agg(
                F.collect_set(F.struct("number", "chars")).alias("removed")
            )
        )
    # As a generator, the statistics are computed once even if a later filter names several.
    measured = keyed.select(
        "*", F.inline(F.array(text_statistics(empty_if_null(text))))
    )
    judged = shuffle_hash_join(
        measured.withColumn("chars", F.length(text)), removals, "document", "left"
    )

    n_words = F.col("n_words")
    removed = F.col("removed")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    )
    chars = F.col("chars").cast("long")
    left = chars - total(removed["chars"])
    depleted = removed.isNotNull() & (
        (left < limits.min_chars_left) | (100 * left < limits.min_percent_left * chars)
    )
    return carried.restore(
        judged,
        text=remove_lines(text, removed["number"]),
        **{name: F.col(name) for name in STATISTICS},
        base_failed=base_failed,
        n_lines_removed=F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def text_statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL)),
            let(lines, _count_duplicates),
            let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        )
        return F.struct(
            *(v.cast("long").alias(name) for name, v in zip(STATISTICS, values))
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), of_words)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _word_ngrams(words: Column) -> Column:
    return F.transform(
        index_range(F.size(words) - WINDOW_WORDS + 1),
        lambda start: F.concat_ws(
            " ", *(words[start + step] for step in range(WINDOW_WORDS))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["words"] for step in (-1, 1))
            return (entry["words"] == before) | (entry["words"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return F.least(F.get(starts, place + 1) - start, F.lit(WINDOW_WORDS))

        return total(F.transform(starts, until_next))

    numbered = F.transform(
        windows,
        lambda words, start: F.struct(words.alias("words"), start.alias("start")),
    )
    count = let(let(F.sort_array(numbered), repeated_starts), covered)
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)


def _hash_lines(keyed: DataFrame, text: Column, host: Column) -> DataFrame:
    raw = F.col("raw")
    letters = F.lower(F.regexp_replace(raw, r"\P{L}+", ""))
    normalised = F.when(raw.rlike(r"\p{L}"), letters).otherwise(
        F.regexp_replace(raw, r"\s+", "")
    )
    texts = keyed.select(
        "document",
        F.xxhash64(host).alias("host"),
        F.xxhash64(text).alias("content"),
        F.split(text, "\n").alias("lines"),
    )
    lines = texts.select("*", F.posexplode("lines").alias("number", "raw")).filter(
        raw.rlike(WORD)
    )
    hashed = lines.withColumns(
        {"line": F.xxhash64(normalised), "chars": F.length(raw) + 1}
    )
    return hashed.drop("lines", "raw")


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    def documents_per(*keys: str) -> DataFrame:
        return lines.select(*keys, "content").distinct().groupBy(*keys).count()

    count = F.col("count")
    common = documents_per("line", "host").filter(count > limits.line_documents)
    sized = skew_safe_join(
        common, documents_per("host").toDF("host", "of_host"), "host"
    )
    has_share = 100 * count > limits.line_percent * F.col("of_host")
    return sized.filter(has_share | (count > limits.template_documents)).select(
        "line", "host"
    )
