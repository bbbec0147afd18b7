"""Build SCD Type 2 version history from timestamped observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.skew import MAX_ROWS_PER_KEY, hot_keys
from wattlake.scratch import materialize


def build_version_history(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Collapse each key's consecutive equal values, in time order, into one row per version.

    ``df`` must have one value per key and timestamp, and no nulls. The result has the key, the
    value, ``version_number`` (from 1), ``valid_from``, ``valid_to`` (null for the current version)
    and ``previous_value``. Hot keys, with far more than ``max_rows`` rows, are partitioned by day.
    """
    df = materialize(df.select(*key_cols, time_col, value_col))
    is_hot_key = hot_keys(df, key_cols, max_rows)
    if is_hot_key is None:
        return _runs(df, key_cols, time_col, value_col)
    non_skewed_runs = _runs(df.filter(~is_hot_key), key_cols, time_col, value_col)
    return non_skewed_runs.unionByName(
        _runs_by_day(df.filter(is_hot_key), key_cols, time_col, value_col)
    )


def _runs(
    df: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    key_window = Window.partitionBy(*key_cols).orderBy(time_col)
    return (
        df.withColumn("previous_value", F.lag(value_col).over(key_window))
        .filter(~F.equal_null("previous_value", value_col))
        .select(
            *key_cols,
            value_col,
            F.row_number().over(key_window).alias("version_number"),
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(key_window).alias("valid_to"),
            "previous_value",
        )
    )


def _runs_by_day(
    df: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Find runs of equal values per day, then merge them across days using daily summary rows."""
    daily_key_cols = [*key_cols, "_day"]
    runs = _runs(
        df.withColumn("_day", F.to_date(time_col)), daily_key_cols, time_col, value_col
    )
    return (
        runs.join(_link_runs_across_days(runs, key_cols, value_col), daily_key_cols)
        .filter("version_number > 1 OR NOT _continues")
        .select(
            *key_cols,
            value_col,
            F.expr("int(_number_base + version_number) AS version_number"),
            "valid_from",
            F.coalesce("valid_to", "_next_change").alias("valid_to"),
            F.coalesce("previous_value", "_carried").alias("previous_value"),
        )
    )


def _link_runs_across_days(
    runs: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return, per key and day, the prior value, version offset and first change on a later day."""
    day_window = Window.partitionBy(*key_cols).orderBy("_day")
    later_days_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_count = F.expr("_runs - IF(_continues, 1, 0)")
    first_change_at = F.expr("IF(_continues, _second_run_at, _first_run_at)")
    return (
        runs.groupBy(*key_cols, "_day")
        .agg(
            F.min_by(value_col, "valid_from").alias("_opening"),
            F.max_by(value_col, "valid_from").alias("_closing"),
            F.count("*").alias("_runs"),
            F.min("valid_from").alias("_first_run_at"),
            F.min("valid_to").alias("_second_run_at"),
        )
        .withColumn("_carried", F.lag("_closing").over(day_window))
        .withColumn("_continues", F.equal_null("_carried", "_opening"))
        .select(
            *key_cols,
            "_day",
            "_carried",
            "_continues",
            (F.sum(change_count).over(day_window) - F.col("_runs")).alias(
                "_number_base"
            ),
            F.min(first_change_at).over(later_days_window).alias("_next_change"),
        )
    )
