"""Replacing personal data by keyed stand-ins that read like the real thing.

Unlike a mask, a surrogate leaves the text natural and keeps apart who is who. Only built-in
functions run.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import AliasedColumns, index_range, let, total
from cartlake.llm.personal_data import (
    ALL_GIVEN_NAMES,
    NUMERIC_PII_TYPES,
    GIVEN_NAMES,
    normalize_entity_value,
    mention_pattern,
    parse_mention,
)
from cartlake.llm.workspace import Workspace, shuffle_hash_join, materialize
from cartlake.operators.joins import skew_safe_join

# What may replace a character of each class; the first class that fits applies.
ALPHABETS = {
    r"\p{N}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHan}": "一二三四五六七八九十山川日月天地木水火土",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
HEX_DIGITS = "0123456789abcdef"

# Consonants and vowels of made-up surnames. They cannot spell one of the gendered endings.
SURNAME_LETTERS = {
    r"^\p{IsCyrillic}": ("бгдзлмпрстфх", "аеиоу"),
    r"^\p{IsGreek}": ("βγδζκλμνπρτφ", "αειοω"),
    r"^\p{IsLatin}": ("bcdfghklmnprstvz", "aeiou"),
}

# After this many collisions a format counts as crowded, and each further candidate is longer.
ATTEMPTS_AT_SAME_LENGTH = 6
MAX_ATTEMPTS = 64
SHA256_BLOCK_BYTES = 64


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Give every name, email, phone, card, national id, IP address and secret a surrogate.

    An entity gets one surrogate throughout the corpus, however it is spaced or capitalised, and
    different entities get different ones; see :func:`assign_surrogates`. Adds ``n_entities``, the
    number of mentions replaced in ``text``, and ``entity_kinds``. Query plans hold material
    derived from ``key``, so protect event logs like the key itself.

    A text without personal data, null or empty included, stays as it is. The result of a row does
    not depend on its ``doc_id``, so null ids and repeated rows need no care.
    """
    carried = AliasedColumns(documents)
    text = carried["text"]
    keyed = carried.rows.withColumn("document", carried.key())
    found = F.regexp_extract_all(text, mention_pattern(text), 0)
    mentions = (
        keyed.select("document", F.posexplode(found).alias("number", "mention"))
        .select(
            "document", "number", F.inline(F.array(parse_mention(F.col("mention"))))
        )
        .withColumn("value", normalize_entity_value(F.col("kind"), F.col("body")))
    )
    with Workspace() as workspace:
        mentions = workspace.store(mentions)
        surrogates = assign_surrogates(mentions.select("kind", "value"), key, workspace)
        body = _apply_mention_format(F.col("body"), F.col("surrogate"), F.col("kind"))
        edit = F.struct(
            "number", "kind", F.concat("lead", body, "tail").alias("replacement")
        )
        edits = materialize(
            skew_safe_join(mentions, surrogates, ["value", "kind"])
            .groupBy("document")
            .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        )
    pieces = F.zip_with(
        F.split(text, mention_pattern(text)),
        F.col("edits.replacement"),
        lambda between, replacement: F.concat_ws("", between, replacement),
    )
    return carried.restore(
        shuffle_hash_join(keyed, edits, "document", "left"),
        text=F.when(F.col("edits").isNull(), text).otherwise(F.concat_ws("", pieces)),
        n_entities=F.coalesce(F.array_size("edits"), F.lit(0)).cast("long"),
        entity_kinds=F.coalesce(
            F.sort_array(F.array_distinct("edits.kind")), F.array()
        ),
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, workspace: Workspace
) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``, readable while the workspace is.

    A candidate is drawn from the HMAC of the entity. It is refused if it is a real value of the
    corpus or another entity's surrogate; of several entities that draw it at once, the least wins.
    The others draw again. Given names are few, so they are instead permuted within their script
    and gender, with none left in its place.
    """
    kind, value = F.col("kind"), F.col("value")
    entities = workspace.store(entities.distinct())
    given = entities.filter(kind == "given_name")
    assigned = [
        given.select(
            kind, _build_given_name_mapping(key)[value].alias("surrogate"), value
        )
    ]
    taken = entities.select(kind, value.alias("surrogate"))
    waiting = entities.filter(kind != "given_name")
    for attempt in range(MAX_ATTEMPTS):
        drawn = waiting.select(
            "*",
            F.explode(F.array(_generate_candidate(key, attempt))).alias("surrogate"),
        )
        drawn = drawn.filter(~F.col("surrogate").isin(ALL_GIVEN_NAMES))
        free = skew_safe_join(drawn, taken, ["surrogate", "kind"], "left_anti")
        won = workspace.store(
            free.groupBy(kind, "surrogate").agg(F.min(value).alias("value"))
        )
        assigned.append(won)
        taken = taken.union(won.drop("value"))
        waiting = workspace.store(
            skew_safe_join(waiting, won, ["value", "kind"], "left_anti")
        )
        if waiting.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        "The corpus holds nearly every IP address, which leaves none to stand in"
    )


def _build_given_name_mapping(key: bytes) -> Column:
    names, successors = [], []
    for alike in GIVEN_NAMES.values():
        cycle = sorted(
            alike, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.map_from_arrays(F.lit(names), F.lit(successors))


def hmac_sha256(key: bytes, message: Column) -> Column:
    """The HMAC of RFC 2104, as bytes."""
    block = hashlib.sha256(key).digest() if len(key) > SHA256_BLOCK_BYTES else key
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded = bytes(byte ^ pad for byte in block.ljust(SHA256_BLOCK_BYTES, b"\0"))
        digest = F.unhex(F.sha2(F.concat(F.lit(padded), digest), 256))
    return digest


def _generate_candidate(key: bytes, attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    last = F.regexp_extract(value, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    filler = F.when(last == "", "a").otherwise(last)
    shape = F.concat(
        value, F.repeat(filler, max(0, attempt + 1 - ATTEMPTS_AT_SAME_LENGTH))
    )

    def from_seed(seed: Column) -> Column:
        return (
            F.when(kind == "ip_address", _generate_ip_address(seed))
            .when(kind == "surname", _generate_surname(shape, seed))
            .when(kind == "card", _generate_card_number(shape, seed))
            .otherwise(_substitute_characters(shape, seed))
        )

    return let(
        hmac_sha256(key, F.concat_ws(":", kind, F.lit(str(attempt)), value)), from_seed
    )


def _pick_character(alphabet: str, seed: Column, place: Column) -> Column:
    choice = F.pmod(F.xxhash64(seed, place), F.lit(len(alphabet))).cast("int")
    return F.substring(F.lit(alphabet), choice + 1, 1)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _substitute_characters(shape: Column, seed: Column) -> Column:
    """Digits for digits and letters of the same script for letters; hexadecimal stays so."""

    def alike(character: Column, place: Column) -> Column:
        choices = [
            F.when(character.rlike(pattern), _pick_character(alphabet, seed, place))
            for pattern, alphabet in ALPHABETS.items()
        ]
        return F.coalesce(*choices, character)

    as_hex = F.transform(
        index_range(F.length(shape)),
        lambda place: _pick_character(HEX_DIGITS, seed, place),
    )
    is_hex = shape.rlike(r"^\d*+[a-f][0-9a-f]*+$")
    return F.concat_ws(
        "",
        F.when(is_hex, as_hex).otherwise(F.transform(_split_characters(shape), alike)),
    )


def _generate_card_number(shape: Column, seed: Column) -> Column:
    """A number of the same length and first digit that passes the Luhn check."""

    def weighted(digit: Column, from_right: Column) -> Column:
        product = digit.cast("int") * (2 - from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def with_check_digit(digits: Column) -> Column:
        weight = total(F.transform(_split_characters(F.reverse(digits)), weighted))
        return F.concat(digits, F.pmod(-weight, F.lit(10)).cast("string"))

    middle = _substitute_characters(F.substring(shape, 2, F.length(shape) - 2), seed)
    return let(F.concat(F.substring(shape, 1, 1), middle), with_check_digit)


def _generate_ip_address(seed: Column) -> Column:
    counts = (223, 254, 254, 254)
    octets = [
        F.pmod(F.xxhash64(seed, F.lit(n)), F.lit(top)) + 1
        for n, top in enumerate(counts)
    ]
    return F.concat_ws(".", *(octet.cast("string") for octet in octets))


def _generate_surname(shape: Column, seed: Column) -> Column:
    def spelt(consonants: str, vowels: str) -> Column:
        return F.transform(
            index_range(F.length(shape)),
            lambda place: F.when(
                place % 2 == 0, _pick_character(consonants, seed, place)
            ).otherwise(_pick_character(vowels, seed, place)),
        )

    scripts = [
        F.when(shape.rlike(script), spelt(*own))
        for script, own in SURNAME_LETTERS.items()
    ]
    return F.initcap(F.concat_ws("", F.coalesce(*scripts)))


def _apply_mention_format(body: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate with the separators or the capitals that this mention has."""

    def digits_in(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\d"))

    def separated(character: Column, place: Column) -> Column:
        digit = F.substring(surrogate, digits_in(F.left(body, place + 1)), 1)
        return F.when(character.rlike(r"\d"), digit).otherwise(character)

    def capitalised(character: Column, place: Column) -> Column:
        was_capital = F.substring(body, place + 1, 1).rlike(r"\p{Lu}")
        return F.when(was_capital, F.upper(character)).otherwise(character)

    surplus = F.substr(surrogate, digits_in(body) + 1)
    number = F.concat_ws("", F.transform(_split_characters(body), separated), surplus)
    address = F.concat_ws("", F.transform(_split_characters(surrogate), capitalised))
    return (
        F.when(kind.isin(*NUMERIC_PII_TYPES), number)
        .when(kind == "email", address)
        .otherwise(surrogate)
    )
