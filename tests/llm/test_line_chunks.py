import random

import pytest
from pyspark.sql import functions as F

from cartlake.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import documents, generate_text, check_passthrough_and_collect
from tests.support import rows

PASSAGE = generate_text(0, 200, 5)


def collect_chunks(spark, texts, min_lines=2):
    chunks_df = documents(spark, texts).select(
        "doc_id", split_line_chunks(F.col("text"), min_lines)["bytes"]
    )
    return [[chunk.decode() for chunk in chunks] for _, chunks in rows(chunks_df)]


def find_lines_in_repeated_pairs(texts, keep_first):
    occurrences = {}
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        starts = [0, *nonblank_indices[1:], len(lines)]
        for n, (line_idx, next_idx) in enumerate(
            zip(nonblank_indices, nonblank_indices[1:])
        ):
            span = {(doc_id, i) for i in range(starts[n], starts[n + 2])}
            occurrences.setdefault((lines[line_idx], lines[next_idx]), []).append(span)
    removed_lines = set()
    for first_span, *later_spans in occurrences.values():
        for span in later_spans:
            removed_lines |= span - first_span if keep_first else span | first_span
    return removed_lines


@pytest.mark.parametrize("min_lines", [2, 3])
def test_chunk_boundaries_are_shift_resistant(spark, min_lines):
    texts = [
        f"{generate_text(n, 5 * n, 5)}\n{PASSAGE}\n{generate_text(-n, 10, 5)}"
        for n in range(1, 6)
    ]
    chunks_by_doc = collect_chunks(spark, texts, min_lines)
    assert ["\n".join(chunks) for chunks in chunks_by_doc] == texts
    assert all(
        chunk.count("\n") + 1 >= min_lines
        for chunks in chunks_by_doc
        for chunk in chunks
    )
    assert sum(map(len, set.intersection(*map(set, chunks_by_doc)))) > 0.6 * len(
        PASSAGE
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_chunk_and_window_removal_matches_brute_force(spark, keep_first):
    rng = random.Random(0)
    lines = ["", " ", *(generate_text(n, 3) for n in range(6))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(50)]
    texts += [
        PASSAGE,
        f"{PASSAGE}\n{PASSAGE}",
        PASSAGE.upper(),
        generate_text(1, 60_000, 3),
    ]
    chunks_by_doc = collect_chunks(spark, texts)
    occurrences = {}
    for doc_id, chunks in enumerate(chunks_by_doc):
        for chunk_idx, chunk in enumerate(chunks):
            if sum(bool(line.strip()) for line in chunk.split("\n")) >= 2:
                occurrences.setdefault(chunk, []).append((doc_id, chunk_idx))
    removed_chunks = {
        key
        for keys in occurrences.values()
        if len(keys) > 1
        for key in keys[keep_first:]
    }
    repeated_pair_lines = find_lines_in_repeated_pairs(texts, keep_first)
    expected = []
    for doc_id, chunks in enumerate(chunks_by_doc):
        line_to_chunk = [
            (doc_id, n) for n, chunk in enumerate(chunks) for _ in chunk.split("\n")
        ]
        repeated_chunk_lines = {
            i for i, key in enumerate(line_to_chunk) if key in removed_chunks
        }
        lines = texts[doc_id].split("\n")
        remaining = [
            x
            for n, x in enumerate(lines)
            if n not in repeated_chunk_lines and (doc_id, n) not in repeated_pair_lines
        ]
        expected.append(
            (
                doc_id,
                "\n".join(remaining),
                len(removed_chunks & set(line_to_chunk)),
                len(lines) - len(remaining),
            )
        )
    cleaned_df = remove_repeated_chunks(documents(spark, texts), keep_first=keep_first)
    actual = check_passthrough_and_collect(
        cleaned_df, "doc_id", "text", "n_chunks_removed", "n_lines_removed"
    )
    assert len(removed_chunks) > 30 and actual == expected


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_repeated_passage_regardless_of_chunk_boundaries(
    spark, min_lines
):
    texts, expected = [], []
    for n, num_lines in enumerate([1, 2, 3, 4, 5, 6, 8] * 4):
        passage = generate_text(f"passage {n}", 5 * num_lines, 5)
        for is_repeat in (False, True):
            prefix, suffix = (
                generate_text(f"{side} {n} {is_repeat}", 20, 5) for side in "ab"
            )
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(
                f"{prefix}\n{suffix}"
                if is_repeat and num_lines >= min_lines
                else texts[-1]
            )
    cleaned_df = remove_repeated_chunks(documents(spark, texts), min_lines)
    assert check_passthrough_and_collect(cleaned_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_overlapping_window_preserves_first_occurrence(spark):
    assert check_passthrough_and_collect(
        remove_repeated_chunks(documents(spark, ["a\na\na"])), "text"
    ) == [("a\na",)]


def test_blank_lines_do_not_shift_boundaries_and_are_removed_with_duplicates(spark):
    spaced_text = "\n" + PASSAGE.replace("\n", "\n\n") + "\n \n"
    original_chunks, spaced_chunks = collect_chunks(spark, [PASSAGE, spaced_text])
    assert "\n".join(spaced_chunks) == spaced_text
    assert [chunk.split() for chunk in spaced_chunks] == [
        chunk.split() for chunk in original_chunks
    ]
    cleaned_df = remove_repeated_chunks(documents(spark, [spaced_text, spaced_text]))
    actual = check_passthrough_and_collect(
        cleaned_df, "doc_id", "text", "n_chunks_removed"
    )
    assert actual == [(0, spaced_text, 0), (1, "", len(original_chunks))]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    cleaned_df = remove_repeated_chunks(documents(spark, ["a\nb", "a\nc", "a\nb"]))
    assert check_passthrough_and_collect(cleaned_df, "doc_id", "text") == [
        (0, "a\nb"),
        (1, "a\nc"),
        (2, ""),
    ]


def test_handles_edge_case_rows(spark):
    edge_cases = [(1, None), (2, ""), (3, "one"), (4, "one"), (5, "a\nb"), (5, "a\nb")]
    cleaned_df = remove_repeated_chunks(
        documents(spark, [*edge_cases, (6, "c\nd"), (None, "c\nd")])
    )
    unchanged = [(*row, 0) for row in [(None, "c\nd"), *edge_cases]]
    assert check_passthrough_and_collect(
        cleaned_df, "doc_id", "text", "n_lines_removed"
    ) == [*unchanged, (6, "", 2)]


def test_empty_input(spark):
    assert (
        check_passthrough_and_collect(
            remove_repeated_chunks(documents(spark, [])), "text"
        )
        == []
    )
