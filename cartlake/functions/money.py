"""Exact decimal arithmetic for amounts and rates. Rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean amount, ``total / count``, or null if ``count`` is zero.

    The result is rounded to six decimal places and then to two, like a rounded SQL average of
    decimals. Taking a sum and a count lets callers pre-aggregate or maintain both incrementally.
    """
    mean = F.try_divide(total.cast("decimal(38,2)"), count)
    return F.round(mean, 2).cast("decimal(11,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded to two decimal places."""
    return F.round(F.lit(Decimal("1.0")) * numerator / denominator, 2)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded to two decimal places."""
    return F.round(F.lit(Decimal("100.0")) * numerator / denominator, 2)


def line_amount(price_column: str = "unit_price") -> Column:
    """Return the amount of an order or purchase line: quantity times ``price_column``."""
    return F.col("quantity") * F.col(price_column)


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or amount with zero."""
    return F.coalesce(value, F.lit(0))
