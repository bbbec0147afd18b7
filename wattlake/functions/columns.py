"""Helpers for handling columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null.

    Unlike ``dropna``, this supports predicate pushdown. Applied before joining a DataFrame to its
    own aggregate, it also keeps the subplan identical in both branches so that Spark can reuse it.
    """
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, evaluating an expensive expression (such as parsing) only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, and codegen defers
    it into the loop of a later ``explode``. Generator output is exempt from both, hence the
    single-element ``explode``. Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
