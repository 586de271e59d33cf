"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

import random

from tests.support import make_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouñ"]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "document digest data hash count size removed edits spans ids best carried_0 a.b".split()


def generate_text(seed, num_words=60, words_per_line=10**9):
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, num_words, words_per_line))
    return "\n".join(map(" ".join, lines))


def documents(spark, texts, source="site"):
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS``.

    Each entry is either a (doc_id, text) tuple or a text, whose index becomes its ID.
    """
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    records = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text in pairs
    ]
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, records)
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def check_passthrough_and_collect(df, *columns):
    """Assert that the passthrough columns are unchanged and return the rows of ``columns``."""
    collected = rows(df, *columns, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    assert all(list(row[len(columns) :]) == CONFLICTING_COLUMNS for row in collected)
    return [row[: len(columns)] for row in collected]
