"""Normalization of categorical values and email format validation."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each canonical country name to its trimmed, uppercase aliases.
COUNTRY_ALIASES = {
    "Colombia": ("COLOMBIA", "COL"),
    "México": ("MEXICO", "MX", "MÉXICO"),
    "Perú": ("PERU", "PE", "PERÚ"),
    "Chile": ("CHILE", "CL"),
    "Argentina": ("ARGENTINA", "ARG"),
    "Ecuador": ("ECUADOR", "ECU"),
}

# Maps each canonical sales channel to its trimmed, uppercase aliases.
CHANNEL_ALIASES = {
    "web": ("WEB", "WEBB"),
    "app": ("APP", "AAP"),
    "store": ("STORE", "STOREE"),
}

# Matches x@y.z, where each part is non-empty and contains no @ or whitespace.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def normalized(value: Column | str) -> Column:
    """Trim and lowercase a categorical value, such as a status or segment."""
    return F.lower(F.trim(value))


def resolve_alias(value: Column | str, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Return an alias's canonical name, or null if unknown. Ignores case and surrounding spaces."""
    lookup = {
        variant: canonical
        for canonical, variants in aliases.items()
        for variant in variants
    }
    constant_map = F.from_json(F.lit(json.dumps(lookup)), "map<string,string>")
    return F.try_element_at(constant_map, F.upper(F.trim(value)))


def standard_country(country: Column | str) -> Column:
    """Return the canonical country name. Unknown countries are left unchanged."""
    return F.coalesce(resolve_alias(country, COUNTRY_ALIASES), country)


def standard_channel(channel: Column | str) -> Column:
    """Return the canonical channel name. Unknown channels are trimmed and lowercased."""
    return F.coalesce(resolve_alias(channel, CHANNEL_ALIASES), normalized(channel))


def is_valid_email(email: Column | str) -> Column:
    """Return whether the email address is well formed, or null for null input."""
    return F.rlike(email, F.lit(EMAIL_PATTERN))
