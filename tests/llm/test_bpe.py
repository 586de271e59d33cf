import random

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.bpe import Tokenizer, decode, encode
from cartlake.llm.queries import BPE_FILE, vocabulary_path
from cartlake.llm.token_automaton import TokenAutomaton
from tests.llm.corpus import documents, generate_text, check_passthrough_and_collect
from tests.support import make_df, get_query_plan, values


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_path(BPE_FILE))


@settings(max_examples=200, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_automaton_matches_sequential_merges(rng):
    vocabulary = {bytes([b]): b for b in range(256)}
    merges = []
    tokens = [b"a", b"b"]
    for _ in range(14):
        left, right = rng.choices(tokens[:4] + tokens, k=2)
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton(vocabulary, merges)
    for _ in range(20):
        word = b"".join(rng.choices(tokens, k=rng.randrange(6)))
        parts = [bytes([byte]) for byte in word]
        for pair in merges:
            for i in range(len(parts)):
                if tuple(parts[i : i + 2]) == pair:
                    parts[i : i + 2] = [b"".join(pair)]
        assert automaton.encode(word) == [vocabulary[part] for part in parts]


def test_token_ids_match_huggingface_and_round_trip(spark, tokenizer, library):
    rng = random.Random(0)
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    texts = [
        None,
        "",
        "a<|endoftext|> b <|endoftext|><|endof",
        "It's  3.14\r\n\n\tI'LL\x1c\x85 ",
    ]
    texts += [
        "x" * 50_000,
        "=" * 999,
        " " * 500,
        "ab" * 999,
        "😀🇵🇪中文\0",
        generate_text(0, 30_000, 9),
    ]
    texts += [
        "".join(rng.choice(" a1!'") + chr(cp) for cp in rng.sample(code_points, 30_000))
    ]
    docs = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    round_trip_df = decode(encode(documents(spark, docs), tokenizer), tokenizer)
    assert "Exchange" not in get_query_plan(round_trip_df)
    actual = check_passthrough_and_collect(
        round_trip_df, "doc_id", "token_ids", "n_tokens", "decoded"
    )
    for (doc_id, text), row in zip(docs, actual, strict=True):
        expected_ids = library.encode(text or "", add_special_tokens=False).ids
        assert row == (doc_id, expected_ids, len(expected_ids), text or "")


def test_decoding_arbitrary_ids_matches_huggingface(spark, tokenizer, library):
    rng = random.Random(0)
    sequences = [rng.choices([*range(300), 50256, 60000], k=20) for _ in range(50)]
    encoded_df = make_df(
        spark, "token_ids array<int>", zip([*sequences, None, [], [None, -1]])
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        ""
    ] * 3
    assert values(decode(encoded_df, tokenizer), "decoded") == sorted(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(vocabulary_path("word_bpe_49k.json"))


def test_empty_input(spark, tokenizer):
    assert (
        check_passthrough_and_collect(
            decode(encode(documents(spark, []), tokenizer), tokenizer), "decoded"
        )
        == []
    )
