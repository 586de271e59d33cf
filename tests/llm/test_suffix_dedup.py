import random

import pytest

from cartlake.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, check_passthrough_and_collect


def make_edge_case_texts(length):
    """Build texts with near-threshold repeats, periodic runs, NUL bytes and mid-character cuts."""
    rng = random.Random(length)
    source = generate_text(0, length).replace("ñ", "y")
    excerpts = [source[n : n + length - 2 + n % 5] for n in range(25)]
    texts = [
        f"{generate_text(n, 9)}<{excerpt}>{generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        source,
        source[: length - 1],
        source[1 : length + 1],
        f"{generate_text(50, length)}|" * 2,
    ]
    for pattern in ("x", "ab", "of of "):
        texts += [pattern * (length // len(pattern) + extra) for extra in (0, 3)]
    texts += [f"{char}{generate_text(51, length)}{char}" for char in "éèũ"]
    for alphabet in ("\0a", "ab é"):
        base = rng.choices(alphabet, k=6 * length)
        for _ in range(12):
            base[rng.randrange(len(base))] = rng.choice([*alphabet, "", "zz"])
            texts.append("".join(base[rng.randrange(length) :]))
    return texts


@pytest.mark.parametrize(
    ("length", "max_rank_rows"), [(200, 1000), (200, 2), (23, 4), (700, 6)]
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, max_rank_rows):
    long_text = generate_text(60, 8000)
    texts = [
        *make_edge_case_texts(length),
        None,
        "",
        long_text,
        long_text[:20_000] + "!" + long_text[20_000:],
    ]
    id_edge_cases = [
        (None, generate_text(61, 200)),
        (900, generate_text(62, 200)),
        (900, generate_text(62, 200)),
    ]
    records = [id_edge_cases[0], *enumerate(texts), *id_edge_cases[1:]]
    spans_per_doc = brute_force.find_repeated_spans(
        [text for _, text in records], length
    )
    deduplicated_df = remove_repeated_substrings(
        documents(spark, records), length, max_rank_rows
    )
    columns = ("doc_id", "n_bytes", "n_removed", "kept_bytes", "text", "removed_spans")
    actual = check_passthrough_and_collect(deduplicated_df, *columns)
    for (doc_id, text), expected_spans, (*row, removed_spans) in zip(
        records, spans_per_doc, actual, strict=True
    ):
        n_bytes = len((text or "").encode())
        kept_bytes = brute_force.without_spans(text, expected_spans)
        assert [
            (span["start"], span["end"]) for span in removed_spans
        ] == expected_spans
        expected_text = text and brute_force.without_spans(
            text, expected_spans, b"\xff"
        ).decode(errors="ignore")
        assert row == [
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            kept_bytes,
            expected_text,
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        check_passthrough_and_collect(
            remove_repeated_substrings(documents(spark, [])), "text"
        )
        == []
    )
