"""Finding personal data in text with built-in regular expression functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.llm.columns import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Ana Anna Camille Carmen Claudia Elizabeth Emily Emma Isabel Jane Jennifer Julia "
        "Laura Linda Lucía Maria Marie María Mary Olivia Patricia Sarah Sofía Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andrés Antonio Carlos Charles Daniel David Diego François Hans James Javier John José "
        "Joseph Juan Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Елена Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Forms of address that announce a surname.
TITLES = "Dr Dra Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()

EMPTY_MATCH_PATTERN = "^"
WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
CAPITALISED = r"(?=[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}])\p{Lu}\p{Ll}{1,40}"
GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
FULL_NAME = (
    rf"(?=\p{{Lu}}){WORD_START}(?:{GIVEN_NAME} |(?:{'|'.join(TITLES)})\.? ){{1,3}}"
    rf"{CAPITALISED}(?:-{CAPITALISED})?{WORD_END}"
)
# An assignment to a credential, the prefix of a well-known kind of key, or a quote before long hex.
SECRET_PREFIX = (
    r"""(?:(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?"""
    r"""|AKIA|ghp_|["'](?=\p{XDigit}{32}))"""
)


@dataclass(frozen=True)
class PiiType:
    """A kind of entity. The ``lead`` and ``tail`` of a mention identify nobody and stay."""

    name: str
    pattern: str
    lead: str = EMPTY_MATCH_PATTERN
    tail: str = EMPTY_MATCH_PATTERN


# Kinds that are known by their form alone, in order of precedence.
FORMATTED_PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}_.%+-]{1,256}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+$",
    ),
    PiiType(
        "secret",
        SECRET_PREFIX + r"[A-Za-z0-9][A-Za-z0-9_+/-]{15,}+",
        lead=f"^{SECRET_PREFIX}",
    ),
    PiiType("ip_address", rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)"),
    PiiType("card", r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    PiiType("national_id", r"\d{3}-\d{2}-\d{4}"),
    PiiType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,13}",
        lead=r"^\+(?:\d{1,3}(?!\d)|\d)",
    ),
)
NAME_PII_TYPES = (
    PiiType("given_name", GIVEN_NAME),
    # The tail is an ending that shows the bearer's gender in Russian or Greek.
    PiiType(
        "surname",
        CAPITALISED,
        tail=r"(?<=...)(?:ова?|ева?|ина?|ская|ский|ας|ης|ος|ου)$",
    ),
)
NUMERIC_PII_TYPES = ("card", "national_id", "phone")


def mention_pattern(text: Column) -> Column:
    """The regular expression that finds every mention in this text.

    A person is recognised by a listed given name or a title before a capitalised word. Each part
    of such a name then counts wherever the text has it, so later mentions by surname are found.
    """

    def with_names(parts: Column) -> Column:
        names = F.concat(F.lit(r"|(?=\p{Lu})(?:"), F.array_join(parts, "|"), F.lit(")"))
        formatted = "|".join(kind.pattern for kind in FORMATTED_PII_TYPES)
        return F.concat_ws(
            "",
            F.lit(f"{WORD_START}(?:{formatted}"),
            F.when(F.size(parts) > 0, names),
            F.lit(f"){WORD_END}"),
        )

    people = F.array_join(F.regexp_extract_all(text, F.lit(FULL_NAME), 0), " ")
    words = F.regexp_extract_all(people, F.lit(r"\p{L}+"), 0)
    return let(F.array_except(words, F.lit(TITLES)), with_names)


def parse_mention(mention: Column) -> Column:
    """A mention as a struct of ``kind``, ``lead``, ``body`` and ``tail``."""

    def as_kind(kind: PiiType) -> Column:
        lead, tail = (
            F.regexp_extract(mention, end, 0) for end in (kind.lead, kind.tail)
        )
        length = F.length(mention) - F.length(lead) - F.length(tail)
        parts = F.struct(
            F.lit(kind.name).alias("kind"),
            lead.alias("lead"),
            F.substring(mention, F.length(lead) + 1, length).alias("body"),
            tail.alias("tail"),
        )
        return F.when(mention.rlike(f"^(?:{kind.pattern})$"), parts)

    return F.coalesce(*map(as_kind, FORMATTED_PII_TYPES + NAME_PII_TYPES))


def normalize_entity_value(kind: Column, body: Column) -> Column:
    """What all spellings of an entity share: a number's digits, an address in lower case."""
    return (
        F.when(kind.isin(*NUMERIC_PII_TYPES), F.regexp_replace(body, r"\D", ""))
        .when(kind == "email", F.lower(body))
        .otherwise(body)
    )
