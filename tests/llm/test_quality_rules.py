import random
import re

from cartlake.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, check_passthrough_and_collect
from tests.support import get_query_plan


def test_statistics_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<|>",
        " ",
        "\x1c",
        *" " * 5,
        *"\n\n\t\r\x0b\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(1, 30)]
    texts += [
        None,
        "",
        " \n ",
        generate_text(1, 50_000, 7),
        "again\n" * 30_000,
        generate_text(2, 10),
        generate_text(2, 9),
    ]
    result_df = apply_quality_rules(
        documents(spark, texts), limits=QualityThresholds(line_documents=1000)
    )
    assert not re.search("Python|Pandas|ArrowEval", get_query_plan(result_df))
    for (_, *actual, is_kept), text in zip(
        check_passthrough_and_collect(result_df, "doc_id", *STATISTICS, "kept"), texts
    ):
        num_words, *_, num_repeated_words = expected = (
            brute_force.compute_text_statistics(text)
        )
        assert tuple(actual) == expected
        assert is_kept == (
            num_words >= 10 and 100 * num_repeated_words <= 20 * num_words
        )


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    def make_footer(index):
        return f"{'Copyright' if index % 2 else 'COPYRIGHT'} {2000 + index}, {generate_text(99, 12)}"

    pages = [f"{generate_text(n)}\n\n{make_footer(n)}" for n in range(4)] + [
        f"Hello\n{make_footer(4)}"
    ]
    pages += [
        (1, pages[1]),
        (None, f"{make_footer(5)}\n{generate_text(5)}"),
        (3, generate_text(6)),
    ]
    duplicates = [(10 + n, generate_text(7)) for n in range(9)]
    other_host_df = documents(spark, [(20, pages[0])], source="other")
    result_df = apply_quality_rules(
        documents(spark, pages + duplicates, source=None).union(other_host_df)
    )
    actual = check_passthrough_and_collect(
        result_df, "doc_id", "n_lines_removed", "text", "depleted", "kept"
    )
    assert actual == [
        (None, 1, generate_text(5), False, True),
        *((n, 1, f"{generate_text(n)}\n", False, True) for n in (0, 1, 1, 2)),
        (3, 0, generate_text(6), False, True),
        (3, 1, f"{generate_text(3)}\n", False, True),
        (4, 1, "Hello", True, False),
        *(
            (doc_id, 0, text, False, True)
            for doc_id, text in [*duplicates, (20, pages[0])]
        ),
    ]


def test_keeps_low_frequency_line_on_large_host(spark):
    texts = [generate_text(n, 12) + "\nA quotation." * (n < 5) for n in range(500)]
    assert (
        apply_quality_rules(documents(spark, texts))
        .where("n_lines_removed > 0")
        .isEmpty()
    )


def test_removes_boilerplate_below_one_percent_frequency_on_large_host(spark):
    footer = generate_text("footer", 30)
    quotation = generate_text("quotation", 8)
    texts = [
        f"Hello\n{footer}",
        *(f"{generate_text(n)}\n{footer}" for n in range(1, 11)),
    ]
    texts += [
        generate_text(n, 12) + f"\n{quotation}" * (n < 21) for n in range(11, 2000)
    ]
    result_df = apply_quality_rules(documents(spark, texts)).where(
        "n_lines_removed > 0"
    )
    actual = check_passthrough_and_collect(result_df, "doc_id", "depleted", "kept")
    assert actual == [(0, True, False), *((n, False, True) for n in range(1, 11))]


def test_empty_input(spark):
    assert (
        check_passthrough_and_collect(apply_quality_rules(documents(spark, [])), "kept")
        == []
    )
