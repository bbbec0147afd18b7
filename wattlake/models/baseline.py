"""Robust demand baselines computed by iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import bind
from wattlake.functions.numbers import finite
from wattlake.functions.times import hour_start
from wattlake.operators.joins import join_dimension
from wattlake.operators.silver_energy import SERIES_KEY
from wattlake.operators.unions import union_all
from wattlake.scratch import materialize

GROUP_KEY = (*SERIES_KEY, "is_weekend", "is_peak_hour")

_STAT_COLUMNS = ("readings", "kept", "rounds", "baseline_mwh", "baseline_std_mwh")


def compute_robust_baselines(
    readings: DataFrame, max_deviations: float = 3.0
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation of demand per ``GROUP_KEY``.

    An hourly series has at most one reading per calendar hour, so its values fit in one array and
    all iterations run in a single pass over the data. Groups with off-the-hour readings are
    unbounded in size, so they are never collected in full. They use one distributed aggregation
    per iteration instead, with the same result.
    """
    timestamp = F.col("measurement_timestamp")
    values = readings.select(
        F.struct(*GROUP_KEY).alias("key"),
        F.col("energy_demand_mwh").alias("mwh"),
        (hour_start(timestamp) == timestamp).alias("on_the_hour"),
    )
    groups = values.groupBy("key").agg(
        F.count("*").alias("readings"),
        F.every("on_the_hour").alias("is_hourly"),
        F.expr("collect_list(IF(on_the_hour, mwh, NULL)) AS hourly"),
    )
    groups = materialize(
        groups.select(
            "key",
            "is_hourly",
            "readings",
            F.inline(F.array(_sigma_clip_array("hourly", max_deviations))),
        )
    )
    results = [groups.filter("is_hourly")]
    results += _sigma_clip_distributed(
        values, groups.filter("NOT is_hourly"), max_deviations
    )
    return union_all(df.select("key.*", *_STAT_COLUMNS) for df in results)


def _sigma_clip_array(values_col: str, max_deviations: float) -> Column:
    """Return an array's sigma-clipped statistics. Its length bounds the number of iterations."""

    def compute_stats(remaining: Column, iterations: Column) -> Column:
        count = F.size(remaining)

        def build_state(mean: Column) -> Column:
            sum_squares = F.aggregate(
                remaining, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            return F.struct(
                remaining.alias("remaining"),
                iterations.alias("rounds"),
                mean.alias("baseline_mwh"),
                F.sqrt(F.try_divide(sum_squares, count - 1)).alias("baseline_std_mwh"),
            )

        total = F.aggregate(remaining, F.lit(0.0), lambda acc, x: acc + x)
        return bind(F.try_divide(total, count), build_state)

    def remove_outliers(state: Column, _: Column) -> Column:
        def is_outlier(value: Column) -> Column:
            return (
                F.abs(value - state.baseline_mwh)
                > state.baseline_std_mwh * max_deviations
            )

        min_value, max_value = (
            F.try_element_at(state.remaining, F.lit(i)) for i in (1, -1)
        )
        inliers = F.filter(state.remaining, lambda value: ~is_outlier(value))
        return F.when(
            is_outlier(min_value) | is_outlier(max_value),
            bind(inliers, lambda remaining: compute_stats(remaining, state.rounds + 1)),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        inlier_count = F.size(state.remaining).cast("bigint")
        return state.withField("kept", inlier_count).dropFields("remaining")

    initial_state = bind(
        F.sort_array(values_col), lambda values: compute_stats(values, F.lit(0))
    )
    return F.aggregate(values_col, initial_state, remove_outliers, finish)


def _sigma_clip_distributed(
    values: DataFrame, groups: DataFrame, max_deviations: float
) -> list[DataFrame]:
    """Sigma-clip groups of any size, narrowing the inlier bounds on each iteration."""
    bounds = groups.selectExpr(
        "key", "readings", "double('-inf') AS low", "double('inf') AS high"
    )
    mean = F.col("baseline_mwh")
    threshold = F.col("baseline_std_mwh") * max_deviations
    min_value = F.col("lowest")
    max_value = F.col("highest")
    low = finite(mean - threshold)
    high = finite(mean + threshold)
    # Floating-point error in the mean must not cause identical values to be flagged as outliers.
    has_outliers = (
        (min_value < max_value) & ((min_value < low) | (max_value > high))
    ).eqNullSafe(True)
    converged: list[DataFrame] = []
    while not bounds.isEmpty():
        inliers = join_dimension(values, bounds, "key", "inner").filter(
            "mwh BETWEEN low AND high"
        )
        inliers = materialize(inliers.select("key", "readings", "mwh"))
        stats = materialize(
            inliers.groupBy("key", "readings").agg(
                F.count("*").alias("kept"),
                F.lit(len(converged)).alias("rounds"),
                F.avg("mwh").alias("baseline_mwh"),
                F.stddev_samp("mwh").alias("baseline_std_mwh"),
                F.min("mwh").alias("lowest"),
                F.max("mwh").alias("highest"),
            )
        )
        converged.append(stats.filter(~has_outliers))
        values = inliers.drop("readings")
        bounds = stats.filter(has_outliers).select(
            "key", "readings", low.alias("low"), high.alias("high")
        )
    return converged
