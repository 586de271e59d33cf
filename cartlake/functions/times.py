"""Reporting periods, durations and processing times, all in UTC."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def utc(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current UTC time. A job calls this once so all its tables share a timestamp."""
    return datetime.now(timezone.utc)


def week_of(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00)."""
    return F.date_trunc("week", time)


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.date_trunc("month", time)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with each truncated to whole epoch seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in hours, to six decimal places."""
    return elapsed_seconds(start, end) / F.lit(Decimal("3600.0"))
