import random

import pytest

from cartlake.llm import jaccard_join
from cartlake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from cartlake.llm.stars import find_component_roots
from cartlake.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, check_passthrough_and_collect
from tests.support import make_df, rows


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [str(rng.random())] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(("length", "percent"), [(5, 75), (1, 50), (2, 90)])
def test_near_duplicate_groups_match_brute_force(spark, length, percent):
    rng = random.Random(percent)
    texts = [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 40,
    ]
    for num_words in range(1, 90):
        base_text = generate_text(num_words, num_words)
        texts += [
            apply_random_edits(
                base_text, rng, num_words * (100 - percent) // (90 * length)
            )
            for _ in range(3)
        ]
    for num_shingles in (4, 20, 40, 100, 400):
        for num_missing in (0, 1):
            words = [
                f"{num_shingles}.{num_missing}.{n}"
                for n in range(num_shingles + length - 1)
            ]
            prefix_length = num_shingles * percent // 100 + length - 1 - num_missing
            texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [
        f"{generate_text(200, 80)} {generate_text(200 + n, n)}" for n in range(5, 40)
    ]
    texts += [
        generate_text(300, 20_000),
        apply_random_edits(generate_text(300, 20_000), rng, 200),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), length, percent / 100
    )
    shingle_counts = [len(brute_force.get_shingles(text, length)) for text in texts]
    expected = zip(
        range(len(texts)),
        shingle_counts,
        brute_force.find_connected_components(texts, length, percent),
    )
    assert check_passthrough_and_collect(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == list(expected)


@pytest.mark.parametrize(("drifts", "per_member"), [(True, 5), (False, 25)])
def test_large_group_has_bounded_comparisons_per_member(
    spark, monkeypatch, drifts, per_member
):
    rng = random.Random(0)
    texts = [generate_text(0, 150)]
    for _ in range(600):
        base_text, num_edits = (
            (rng.choice(texts), 2) if drifts else (texts[0], rng.randrange(12))
        )
        texts.append(apply_random_edits(base_text, rng, num_edits))
    pair_counts = []
    original_verified = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    groups = check_passthrough_and_collect(
        find_near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert groups == list(enumerate(brute_force.find_connected_components(texts)))
    assert sum(pair_counts) < per_member * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed) for seed in range(3))
    edge_cases = [
        (None, a),
        (7, a),
        (5, a + " more"),
        (2, b),
        (2, b),
        (2, c),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*edge_cases, (None, "lone"), (None, "lone")])
    )
    expected = [
        (None, "lone"),
        *sorted([(2, b), (2, c)]),
        (5, a + " more"),
        (8, None),
        (9, ""),
    ]
    assert check_passthrough_and_collect(deduplicated_df, "doc_id", "text") == expected


def test_shuffled_chain_resolves_to_single_root(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges_df = make_df(
        spark, "a bigint, b bigint", [*zip(chain, chain[1:]), (71, 70), (80, 80)]
    )
    with Workspace() as workspace:
        assert rows(find_component_roots(edges_df, workspace)) == [
            *((n, 0) for n in range(1, 60)),
            (71, 70),
        ]


def test_empty_input(spark):
    assert (
        check_passthrough_and_collect(
            find_near_duplicate_groups(documents(spark, [])), "component_id"
        )
        == []
    )
