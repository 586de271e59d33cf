"""Byte-level BPE encoding and decoding, with token IDs matching the ``tokenizers`` library.

The merge rules are compiled once into an automaton and broadcast. Its size depends only on the
vocabulary. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import cache
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from cartlake.llm.columns import AliasedColumns, utf8_bytes
from cartlake.llm.tasks import batch_udf
from cartlake.llm.token_automaton import TokenAutomaton

# Byte-level pre-tokenization splits text into words. Merges never cross these word boundaries.
PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_CACHE_SIZE = 400_000
ID_BYTES = 4


class Tokenizer:
    """A byte-level BPE tokenizer, compiled from the ``tokenizer.json`` file at ``path``."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        char_to_byte = _byte_alphabet()

        def to_bytes(token_text: str) -> bytes:
            return bytes(map(char_to_byte.__getitem__, token_text))

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab_entries = spec["model"]["vocab"].items()
        vocab = {
            to_bytes(text): token_id
            for text, token_id in vocab_entries
            if text not in self.added
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self.automaton = TokenAutomaton(
            vocab, [(to_bytes(left), to_bytes(right)) for left, right in merges]
        )

        id_to_bytes = {token_id: token_bytes for token_bytes, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self.added.items()
        }
        # All unknown token IDs map to the extra empty entry at the end.
        self._labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._too_new = _build_unicode_mismatch_pattern()

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into words, keeping added tokens such as ``<|endoftext|>`` intact."""
        words = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                words.append(part)
            elif part.isascii() or not self._too_new.search(part):
                words += PRETOKENIZER_PATTERN.findall(part)
            else:
                lengths = map(
                    len, PRETOKENIZER_PATTERN.findall(self._too_new.sub("�", part))
                )
                words += [
                    part[start:end]
                    for start, end in pairwise(accumulate(lengths, initial=0))
                ]
        return words

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to a string by concatenating the tokens' bytes."""
        unknown_id = len(self._labels) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._labels.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [data.decode(errors="replace") for data in text_bytes.to_pylist()]


def encode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full text, adding ``token_ids`` and ``n_tokens``. Null text is treated as empty.

    No special tokens, truncation or padding are applied. Each row is encoded independently,
    regardless of its ``doc_id``.
    """
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(tokenizer)
    encode_udf = batch_udf(
        documents_df.sparkSession, _CachingEncoder(tokenizer_bc).encode, "array<int>"
    )
    aliased = AliasedColumns(documents_df)
    encoded_df = aliased.rows.withColumn("ids", encode_udf(utf8_bytes(aliased["text"])))
    return aliased.restore(
        encoded_df, token_ids=F.col("ids"), n_tokens=F.size("ids").cast("long")
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = batch_udf(
        encoded_df.sparkSession, lambda ids: tokenizer_bc.value.decode(ids), "string"
    )
    aliased = AliasedColumns(encoded_df)
    return aliased.restore(aliased.rows, decoded=decode_udf(aliased["token_ids"]))


class _CachingEncoder(dict):
    """Encoder with a per-task cache of packed token IDs by word. Cache misses use the automaton."""

    def __init__(self, tokenizer_bc) -> None:
        self._shared = tokenizer_bc

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        tokenizer = self._shared.value
        added_token_id = tokenizer.added.get(word)
        ids = (
            tokenizer.automaton.encode(word.encode())
            if added_token_id is None
            else [added_token_id]
        )
        self[word] = packed_ids = array("i", ids).tobytes()
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = self._shared.value.split
        packed_ids = [
            b"".join(map(self.__getitem__, pretokenize(text.decode(errors="replace"))))
            for text in texts.to_pylist()
        ]
        offsets = (np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Return the mapping from vocabulary characters to byte values.

    Printable bytes use their own code point. The rest are assigned code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


@cache
def _build_unicode_mismatch_pattern() -> re.Pattern:
    """Build a pattern for characters that ``regex`` and ``tokenizers`` classify differently.

    They are letters or digits in ``regex``, but symbols in the older Unicode tables that
    ``tokenizers`` uses.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    code_points = [
        ord(character)
        for character in regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
        if unicodedata.category(character) == "Cn"
        and len(pre_tokenizer.pre_tokenize_str(f"!{character}")) == 1
    ]
    runs = [
        list(run)
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ]
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    return re.compile(rf"[^\x00-\xff](?<=[{ranges}])" if ranges else "(?!)")
