"""Skew-tolerant top-N selection, deduplication, ranking and percentiles within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike
from wattlake.operators.joins import null_safe_join
from wattlake.operators.skew import hot_keys

_BANDS_PER_DOUBLING = 128


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    position_col: str = "row_position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1. Null keys compare equal.

    Spark applies a filter on ``row_number`` within each task before the shuffle (a partial
    ``WindowGroupLimit``), so even a key with a third of all rows shuffles ``limit`` rows per task.
    That holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= limit)


def deduplicate(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key, filtering before the shuffle as in :func:`top_n_per_key`."""
    return top_n_per_key(df, key, order_by, 1, "_position").drop("_position")


def deduplicate_hot_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Apply :func:`deduplicate` only to keys too large for one task, keeping all other rows.

    Call this before an explicit repartition, since Spark does not push deduplication below one.
    """
    is_hot = hot_keys(df, key)
    if is_hot is None:
        return df
    return df.filter(~is_hot).union(deduplicate(df.filter(is_hot), key, order_by))


def compute_value_ranks(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Count the rows ``below``, ``at`` and ``above`` each distinct value within each key.

    A window over the key would sort a whole group in one task. Instead, values are counted and
    bucketed into narrow bands, then cumulative counts are taken within and across the bands.
    """
    band = F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)
    value_counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*key, value)
        .agg(F.count("*").alias("at"))
        .withColumn("_band", band)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    bands = value_counts.groupBy(*key, "_band").agg(F.sum("at").alias("_rows"))
    bands = bands.withColumns(
        {
            "_below_band": F.sum("_rows").over(
                preceding.partitionBy(*key).orderBy("_band")
            ),
            "_total": F.sum("_rows").over(Window.partitionBy(*key)),
        }
    )
    below_in_band = F.sum("at").over(
        preceding.partitionBy(*key, "_band").orderBy(value)
    )
    return (
        null_safe_join(
            value_counts.withColumn("_below_in_band", below_in_band),
            bands,
            [*key, "_band"],
        )
        .withColumn(
            "below", F.zeroifnull("_below_band") + F.zeroifnull("_below_in_band")
        )
        .select(*key, value, "below", "at", F.expr("_total - below - at AS above"))
    )


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with non-null values, and one percentile column per named fraction.

    Percentiles are interpolated at position ``fraction * (n - 1)`` of the sorted values, like the
    ``percentile`` aggregate, but without collecting a group's values into a single buffer.
    """

    def interpolate_percentile(fraction: float) -> Column:
        position = F.expr("below + at + above - 1") * fraction
        lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value)))
        upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    columns = [
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return compute_value_ranks(df, key, value).groupBy(*key).agg(*columns)
