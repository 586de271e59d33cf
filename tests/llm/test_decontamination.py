import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import decontamination
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.hashing import split_normalized_words
from cartlake.llm.tiling import Passage, greedy_string_tiling
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    generate_text,
    check_passthrough_and_collect,
)
from tests.support import make_df

WORD_LISTS = st.lists(st.sampled_from([b"a", b"a", b"a", b"b", b"c"]), max_size=45)


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 5))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(Passage(pattern), Passage(text), min_match)
    assert actual == brute_force.tiles(pattern, text, min_match)


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_contamination_matches_all_pairs_tiling(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    item = generate_text(0, 40, 5)
    template = generate_text(1, 8)
    items = [
        item,
        None,
        "too short",
        *(f"{template} {generate_text(n, 12)}" for n in range(10, 30)),
    ]
    items += [f"{generate_text(2, 12)} {generate_text(n, 3)}" for n in range(30, 50)]
    texts = [
        None,
        "",
        "too short",
        template,
        generate_text(2, 12),
        f"{template} and {generate_text(10, 4)}",
    ]
    texts += [
        f"“{'.” — '.join(reversed(item.upper().splitlines()))}",
        generate_text(0, 20),
        generate_text(0, 19),
    ]
    texts += [
        f"{generate_text(0, 10)} " * 9,
        f"{generate_text(3, 30_000)} {item}",
        f"{template} {generate_text(11, 2)}",
    ]
    docs = [(None, item), *enumerate(texts), (99, items[5]), (99, items[5])]

    def to_passage(text):
        return Passage(split_normalized_words((text or "").encode()))

    def find_matching_item_ids(passage):
        return [
            item_id
            for item_id, pattern in enumerate(map(to_passage, items))
            if 2 * sum(tile[2] for tile in greedy_string_tiling(pattern, passage, 4))
            >= len(pattern.words)
            > 0
        ]

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items), (0, item)])
    result_df = find_contamination(documents(spark, docs), benchmark_df)
    actual = check_passthrough_and_collect(
        result_df, "doc_id", "matches.item_id", "contaminated", "coverage"
    )
    expected = [
        (doc_id, find_matching_item_ids(to_passage(text))) for doc_id, text in docs
    ]
    assert [row[:2] for row in actual] == expected
    assert [row[2:] for row in actual[7:11]] == [
        (True, 1),
        (True, 0.5),
        (False, 0),
        (False, 0),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(0, generate_text(0))]), ([generate_text(0)], [])]
)
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert check_passthrough_and_collect(result_df, "contaminated") == [(False,)] * len(
        texts
    )
