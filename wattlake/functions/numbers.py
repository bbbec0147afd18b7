"""Numeric parsing and rounding helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike, as_column

# A cast alone would also accept "12d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def round_half_even(number: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation, so they give different results
    for values like 1.015.
    """
    scale = 10.0**decimals
    return F.rint(number * scale) / scale


def percent(numerator: ColumnLike, denominator: ColumnLike, decimals: int) -> Column:
    """Return the ratio as a rounded percentage, or null if ``denominator`` is 0."""
    return round_half_even(F.try_divide(numerator, denominator) * 100, decimals)


def sum_or_zero(number: ColumnLike, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    filtered_value = number if where is None else F.when(where, as_column(number))
    return F.coalesce(F.sum(filtered_value), F.lit(0))
