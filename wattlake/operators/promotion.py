"""Counts of the rows kept and dropped during promotion from Bronze to Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import percent, sum_or_zero

COUNT_COLUMNS = (
    "records_in",
    "null_after_cast",
    "duplicates_removed",
    "invalid_dropped",
    "records_out",
)


def aggregate_by_key(
    typed_df: DataFrame, key: Sequence[str], precedence: Sequence[Column], measure: str
) -> DataFrame:
    """Return one row per key, with the ``measure`` of the row with the highest ``precedence``.

    Also computes the key's row count (``_rows``) and the count (``_values``) and sum (``_total``)
    of its non-null measures.
    """
    return typed_df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        F.count(measure).alias("_values"),
        F.sum(measure).alias("_total"),
        F.max_by(measure, F.struct(*precedence)).alias(measure),
    )


def row_count_aggregates(is_valid: Column) -> list[Column]:
    """Return the aggregates that compute ``COUNT_COLUMNS`` from :func:`aggregate_by_key` output."""
    return [
        F.expr("sum(_rows) AS records_in"),
        F.expr("sum(_rows - _values) AS null_after_cast"),
        F.expr("sum(_rows - 1) AS duplicates_removed"),
        (F.count("*") - F.count_if(is_valid)).alias("invalid_dropped"),
        F.count_if(is_valid).alias("records_out"),
    ]


def compute_promotion_totals(report: DataFrame) -> DataFrame:
    """Sum a promotion report into a single row and add ``retention_pct``."""
    totals = report.agg(
        *[sum_or_zero(column).alias(column) for column in COUNT_COLUMNS]
    )
    return totals.withColumn("retention_pct", percent("records_out", "records_in", 1))
