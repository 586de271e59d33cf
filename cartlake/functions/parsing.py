"""Strict parsing of raw text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so long lines cannot overflow the stack.
CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted formats for each data type. Spark's built-in casts are much more permissive.
VALUE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "decimal": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# ISO 8601 timestamps: the format Spark can cast directly, and any calendar-date format.
RFC3339_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text since the previous match (group 1) and the next unquoted number (group 2).
NEXT_JSON_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line, keeping quotes. Return null unless it is exactly ``num_fields`` valid fields."""
    terminated = F.concat(line, F.lit(","))
    is_valid = terminated.rlike(rf"\A(?:(?:{CSV_FIELD}),){{{num_fields}}}\z")
    return F.when(
        is_valid, F.regexp_extract_all(terminated, F.lit(f"({CSV_FIELD}),"), 1)
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    pattern = VALUE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in Z or a UTC offset."""
    extended = F.regexp_replace(
        text, ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    zero_filled = F.regexp_replace(extended, ":(?=[:.])", ":00")
    normalized = F.when(text.rlike(RFC3339_TIMESTAMP_PATTERN), text).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), zero_filled
    )
    return normalized.try_cast("timestamp")


def with_json_fields(
    df: DataFrame, payload_column: str, field_names: Sequence[str]
) -> DataFrame:
    """Extract the given JSON fields as string columns and prepend them to the existing columns.

    The fields are null unless the payload is a single, complete UTF-8 JSON object with a nesting
    depth below 1,000.

    On its own, ``from_json`` returns partial results for malformed objects and reformats numbers.
    Both are prevented with a sentinel that cannot occur in the payload: its own hash. The sentinel
    must parse as the array element directly after the payload, and numbers pass through as strings
    wrapped in sentinel markers.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in (*field_names, "_seal"))
    text = F.try_validate_utf8(F.col(payload_column).cast("string"))
    sentinel = F.col("_seal")
    start_marker = F.concat(sentinel, F.lit("<"))
    end_marker = F.concat(F.lit(">"), sentinel)
    quote = F.lit('"')
    number_replacement = F.concat(
        F.lit('$1"'), start_marker, F.lit("$2"), end_marker, quote
    )
    escaped_json = F.regexp_replace(text, NEXT_JSON_NUMBER, number_replacement)
    json_array = F.concat(
        F.lit("["), escaped_json, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    objects = F.from_json(
        json_array, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS
    )

    def extract_field(name: str) -> Column:
        value = stripped = F.col("_json")[name]
        for marker in (
            F.concat(quote, start_marker),
            F.concat(end_marker, quote),
            start_marker,
            end_marker,
        ):
            stripped = F.replace(stripped, marker, F.lit(""))
        return F.when(value.contains(sentinel), stripped).otherwise(value).alias(name)

    with_sentinel_df = df.withColumn("_seal", F.sha1(payload_column))
    # The generator blocks predicate pushdown, which would reparse the payload for each filter.
    parsed_df = with_sentinel_df.withColumn("_json", F.explode(F.array(objects)))
    is_valid_sql = "size(_json) = 2 AND get(_json, 1)._seal = _seal"
    validated_df = parsed_df.withColumn(
        "_json", F.expr(f"if({is_valid_sql}, get(_json, 0), NULL)")
    )
    return validated_df.select(
        F.inline(F.array(F.struct(*map(extract_field, field_names)))), *df.columns
    )
