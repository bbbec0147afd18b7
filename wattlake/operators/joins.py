"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.times import hour_start, hours

_NUM_SALTS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key. ``how`` is inner, left, semi or anti.

    Dimensions grow over time, so one is broadcast only if it fits the threshold. Otherwise the
    join is salted, which distributes a hot key across partitions that adaptive query execution
    (AQE) can split further. The salt is derived from ``spread_by``, a column that varies within a
    key. If omitted, the partition id is used instead, which also distributes exact duplicates but
    prevents predicate pushdown through the join.
    """
    if fits_broadcast(dim_df):
        joined_df = fact_df.join(F.broadcast(dim_df), key, how)
    else:
        salt = F.hash(spread_by) if spread_by else F.spark_partition_id()
        salted_df = fact_df.withColumn("_salt", F.pmod(salt, _NUM_SALTS))
        replicated_df = dim_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        joined_df = salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
    fact_cols = fact_df.columns
    return joined_df.select(
        *fact_cols, *[column for column in joined_df.columns if column not in fact_cols]
    )


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key lookup table, such as its own aggregate, with null-safe equality.

    The lookup may be nearly as large as ``df``, so no broadcast hint or salt is applied; AQE splits
    the skewed partitions instead. That requires each side to come directly from its own shuffle.
    A plain equi-join would reuse the aggregate's partitioning and leave a hot key in a single
    task, whereas a null-safe join never does.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    join_condition = F.expr(
        " AND ".join(f"`{column}` <=> `{key_aliases[column]}`" for column in key)
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    is_hot_key: Column | None,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`null_safe_join`, but salt keys matching ``is_hot_key``, a predicate on the key.

    Hot-key rows are salted by ``spread_by``, and only their ``lookup_df`` rows are replicated.
    """
    if is_hot_key is None:
        return null_safe_join(df, lookup_df, key, how)
    salted_df, replicated_df = add_salt(df, lookup_df, is_hot_key, spread_by)
    return null_safe_join(salted_df, replicated_df, [*key, "_salt"], how).drop("_salt")


def add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    is_hot_key: Column | None,
    spread_by: Column | str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, salting hot-key rows and replicating their lookup rows."""
    num_salts = (
        F.lit(1) if is_hot_key is None else F.when(is_hot_key, _NUM_SALTS).otherwise(1)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    return salted_df, lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a large table with one row per key, salting hot keys across all partitions.

    Rows are salted by ``spread_by``, a value that varies within a key. Each ``lookup_df`` row is
    replicated only for the salts that occur with its key, so rare keys add no overhead. Null keys
    never match.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_df = (
        salted_df.select(*key, "_salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance_hours: int,
    tie_breaker: str,
) -> DataFrame:
    """Join each left row to the latest right row for its key, at most ``tolerance_hours`` earlier.

    Timestamp ties are resolved by the lowest ``tie_breaker``. Unmatched left rows are retained.
    Timestamps are wall-clock values.

    A range join would compare every pair of rows within a key. Instead, the distinct left
    timestamps are unioned with the right rows, sorted per key and hour bucket, and forward-filled.
    The last right row of each hour is also replicated to later buckets within the tolerance.
    """
    tolerance = hours(tolerance_hours)
    right_cols = [column for column in right.columns if column != key]
    hour_bucket = hour_start(right_time)
    order_by = F.desc(right_time), F.asc_nulls_last(tie_breaker)
    rank_window = Window.partitionBy(key, hour_bucket).orderBy(*order_by)
    max_hours_ahead = F.when(
        F.row_number().over(rank_window) == 1, tolerance_hours
    ).otherwise(0)
    candidates_df = (
        right.withColumn("_reach", max_hours_ahead)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), "_reach")))
        .select(
            key,
            (hour_bucket + hours(F.col("_ahead"))).alias("_hour"),
            F.col(right_time).alias(left_time),
            F.struct(*right_cols).alias("_offer"),
        )
    )
    left_times_df = (
        left.select(key, left_time)
        .distinct()
        .withColumn("_hour", hour_start(left_time))
    )
    fill_window = (
        Window.partitionBy(key, "_hour")
        .orderBy(
            left_time, F.isnull("_offer"), F.desc_nulls_first(f"_offer.{tie_breaker}")
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_tolerance = F.col(f"_match.{right_time}") >= F.col(left_time) - tolerance
    matches_df = (
        candidates_df.unionByName(left_times_df, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(fill_window))
        .filter(F.isnull("_offer") & is_within_tolerance)
        .select(key, left_time, "_match.*")
    )
    return left.join(matches_df, [key, left_time], "left").select(
        *left.columns, *right_cols
    )
