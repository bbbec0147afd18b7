"""Text normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fold(text: ColumnLike) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return F.lower(empty_to_null(F.trim(text)))
