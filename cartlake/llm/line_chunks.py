"""Removal of repeated runs of lines, cut where their own content says so.

A rolling hash runs over the hashes of a text's lines, and a chunk ends wherever that hash is lower
than at the lines around it. A cut thus depends only on a few nearby lines: a passage is cut in the
same places wherever it stands, and an edit disturbs only the chunks next to it. Short passages and
the ends of long ones need not fill a chunk, so the window that starts at each line is compared as
well. Only built-in functions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import WORD, AliasedColumns, index_range, let, remove_lines
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

HASH_BITS = 64
RUN_FIELDS = ("first", "last", "is_chunk", "hash")


def remove_repeated_chunks(
    documents: DataFrame,
    min_lines: int = 2,
    window_lines: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` worded lines or more that the corpus repeats.

    Cuts are at least ``min_lines`` apart, and their rolling hash spans ``window_lines``. Hashes
    only nominate. A chunk goes if its bytes equal another's and it has ``min_lines`` lines with a
    word. Wherever the cuts fall, a window of that many worded lines goes if their bytes equal
    another's, and takes their blank lines along. With ``keep_first``, the earliest occurrence in
    the least ``doc_id`` stays, but for lines that are also part of another repeat. Adds
    ``n_chunks_removed``, the chunks that were repeated whole, and ``n_lines_removed``, all lines.

    Null, empty and one-line texts stay as they are. A null ``doc_id`` comes before all others.
    Rows equal in id and text are one document and get the same result; different texts under one
    id are different documents.
    """
    if min_lines < 2 or not 0 < window_lines < HASH_BITS:
        raise ValueError("A chunk needs two lines or more, and the window 1 to 63")
    carried = AliasedColumns(documents)
    text = carried["text"]
    keyed = carried.rows.withColumn("document", carried.key())
    hashed = keyed.select(
        "document", F.inline(_hash_line_runs(text, min_lines, window_lines))
    )
    with Workspace() as workspace:
        nominated = workspace.store(_find_candidate_runs(workspace.store(hashed)))
        candidates = workspace.store(
            _with_run_bytes(shuffle_hash_join(keyed, nominated, "document"), text)
        )
        removals = materialize(
            _collect_lines_to_remove(_find_repeated_runs(candidates, keep_first))
        )
    return carried.restore(
        shuffle_hash_join(keyed, removals, "document", "left"),
        text=remove_lines(text, F.col("removed")),
        n_chunks_removed=F.coalesce("n_chunks", F.lit(0)).cast("long"),
        n_lines_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


def split_line_chunks(
    text: Column, min_lines: int = 2, window_lines: int = 2
) -> Column:
    """A text's chunks in order: ``first`` and ``last`` line, ``worded_lines`` and ``bytes``.

    Only lines with a word decide the cuts. A blank line belongs to the worded line before it, or
    to the first one if it opens the text. A text without words has no chunks.
    """

    def of_lines(lines: Column) -> Column:
        def chunk(first: Column, last: Column) -> Column:
            return let(
                F.transform(F.sequence(first, last), lambda number: lines[number]),
                lambda own: F.struct(
                    first.alias("first"),
                    last.alias("last"),
                    F.size(F.filter(own, lambda line: line.rlike(WORD))).alias(
                        "worded_lines"
                    ),
                    F.concat_ws("\n", own).cast("binary").alias("bytes"),
                ),
            )

        def between(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda last, n: chunk(
                    F.coalesce(F.get(ends, n - 1) + 1, F.lit(0)), last
                ),
            )

        def last_lines(worded: Column) -> Column:
            rolling = _rolling_line_hashes(lines, worded, window_lines)
            ends = let(rolling, lambda values: _find_chunk_ends(values, min_lines))
            return F.transform(
                ends, lambda place: _last_attached_line_number(lines, worded, place)
            )

        return let(let(_nonblank_line_numbers(lines), last_lines), between)

    return let(F.split(text, "\n"), of_lines)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """A cyclic polynomial: each hash in the window is rotated by its age."""

    def at(newest: Column, number: Column) -> Column:
        for age in range(1, window_lines):
            older = F.coalesce(F.get(hashes, number - age), F.lit(0))
            wrapped = F.shiftrightunsigned(older, HASH_BITS - age)
            newest = newest.bitwiseXOR(F.shiftleft(older, age).bitwiseOR(wrapped))
        return newest

    return F.transform(hashes, at)


def _find_chunk_ends(rolling: Column, min_lines: int) -> Column:
    count = F.size(rolling)

    def ends_chunk(number: Column) -> Column:
        near = [step for step in range(1 - min_lines, min_lines) if step]
        lower = [rolling[number] < F.get(rolling, number + step) for step in near]
        is_cut = reduce(lambda a, b: a & b, lower, number < count - min_lines)
        return is_cut | (number == count - 1)

    return F.filter(index_range(count), ends_chunk)


def _nonblank_line_numbers(lines: Column) -> Column:
    return F.filter(
        index_range(F.size(lines)), lambda number: lines[number].rlike(WORD)
    )


def _rolling_line_hashes(lines: Column, worded: Column, width: int) -> Column:
    hashes = F.transform(worded, lambda number: F.xxhash64(lines[number]))
    return let(hashes, lambda values: _rolling_hashes(values, width))


def _last_attached_line_number(lines: Column, worded: Column, place: Column) -> Column:
    """The number of the last line before the worded line that follows the one at ``place``."""
    return F.coalesce(F.get(worded, place + 1), F.size(lines)) - 1


def _hash_line_runs(text: Column, min_lines: int, window_lines: int) -> Column:
    """The ``RUN`` of each chunk that may go, and of each window of ``min_lines`` worded lines."""

    def run(*values: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in zip(RUN_FIELDS, values)))

    def of_chunk(chunk: Column) -> Column:
        return run(
            chunk["first"], chunk["last"], F.lit(True), F.xxhash64(chunk["bytes"])
        )

    def windows(lines: Column) -> Column:
        def of_worded(worded: Column) -> Column:
            def window(rolling: Column, start: Column) -> Column:
                first = F.when(start > 0, worded[start]).otherwise(0)
                end = start + min_lines - 1
                return run(
                    first,
                    _last_attached_line_number(lines, worded, end),
                    F.lit(False),
                    rolling[end],
                )

            starts = index_range(F.size(worded) - min_lines + 1)
            return let(
                _rolling_line_hashes(lines, worded, min_lines),
                lambda rolling: F.transform(
                    starts, lambda start: window(rolling, start)
                ),
            )

        return let(_nonblank_line_numbers(lines), of_worded)

    chunks = split_line_chunks(text, min_lines, window_lines)
    removable = F.filter(chunks, lambda chunk: chunk["worded_lines"] >= min_lines)
    return F.concat(F.transform(removable, of_chunk), let(F.split(text, "\n"), windows))


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    shared = runs.groupBy("hash").count().filter("count > 1").select("hash")
    suspects = shuffle_hash_join(runs, shared, "hash", "left_semi")
    return suspects.groupBy("document").agg(
        F.collect_set(F.struct(*RUN_FIELDS)).alias("runs")
    )


def _with_run_bytes(texts: DataFrame, text: Column) -> DataFrame:
    """Windows overlap, so bytes are fetched for the nominated runs only."""

    def of_lines(lines: Column) -> Column:
        def filled(run: Column) -> Column:
            own = F.transform(
                F.sequence(run["first"], run["last"]), lambda number: lines[number]
            )
            compared = F.filter(own, lambda line: run["is_chunk"] | line.rlike(WORD))
            data = F.concat_ws("\n", compared).cast("binary")
            return F.struct(
                *(run[name].alias(name) for name in RUN_FIELDS), data.alias("bytes")
            )

        return F.transform("runs", filled)

    runs = texts.select("document", F.inline(let(F.split(text, "\n"), of_lines)))
    place = F.struct("document", "first", "last").alias("place")
    return runs.select(place, "hash", "is_chunk", "bytes")


def _find_repeated_runs(candidates: DataFrame, keep_first: bool) -> DataFrame:
    content = ["hash", "is_chunk", "bytes"]
    extremes = candidates.groupBy(*content).agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    repeated = skew_safe_join(
        candidates, extremes.filter("earliest != latest"), content
    )
    place = F.col("place")
    earliest = F.col("earliest")
    first = place["first"]
    if keep_first:
        repeated = repeated.filter(place != earliest)
        # Among equal lines a window overlaps its own earliest occurrence, which has to stay.
        same_text = place["document"] == earliest["document"]
        first = F.greatest(first, F.when(same_text, earliest["last"] + 1))
    return repeated.select(
        "place.document", first.alias("first"), "place.last", "is_chunk"
    )


def _collect_lines_to_remove(repeated: DataFrame) -> DataFrame:
    runs = F.collect_set(F.struct("first", "last", "is_chunk")).alias("runs")
    numbers = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["first"], run["last"]))
    )
    n_chunks = F.size(F.filter("runs", lambda run: run["is_chunk"]))
    return (
        repeated.groupBy("document")
        .agg(runs)
        .select(
            "document",
            F.array_distinct(numbers).alias("removed"),
            n_chunks.alias("n_chunks"),
        )
    )
