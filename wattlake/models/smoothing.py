"""Hourly demand forecasts by simple exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.silver_energy import SERIES_KEY

ALPHAS = [step / 10 for step in range(1, 10)]

# Relative tolerance within which sums of squared errors are treated as equal.
_TIE_TOLERANCE = 1e-9


def forecast_hourly_demand(readings: DataFrame) -> DataFrame:
    """Forecast the next demand per series and hour of day, tuning one alpha per series.

    The recurrence runs over one series' readings for one hour of the day. Silver is deduplicated,
    so that is one value per day (3,600 for per-second readings) regardless of facility size. This
    is small enough to aggregate as an array inside the JVM.
    """
    history = F.sort_array(
        F.collect_list(F.struct("measurement_timestamp", "energy_demand_mwh"))
    )
    candidates = (
        readings.filter("source_region IS NOT NULL")
        .groupBy(*SERIES_KEY, "measurement_hour")
        .agg(
            F.count("*").alias("observations"),
            history["energy_demand_mwh"].alias("demands"),
        )
        .withColumn("alpha", F.explode(F.lit(ALPHAS)))
        .select("*", F.inline(F.array(_smooth(F.col("demands"), F.col("alpha")))))
        .drop("demands")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    alpha_window = series_window.orderBy("alpha").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_best = F.col("series_squares") <= F.min("series_squares").over(series_window) * (
        1 + _TIE_TOLERANCE
    )
    return (
        candidates.withColumn("series_squares", F.sum("squares").over(alpha_window))
        .withColumn("errors", F.sum(F.col("observations") - 1).over(alpha_window))
        .withColumn("is_best", is_best)
        .withColumn(
            "best_alpha", F.min(F.expr("IF(is_best, alpha, NULL)")).over(series_window)
        )
        .filter("alpha = best_alpha")
        .selectExpr(
            *SERIES_KEY,
            "measurement_hour",
            "observations",
            "alpha",
            "level AS forecast_mwh",
            "sqrt(try_divide(series_squares, errors)) AS series_rmse_mwh",
        )
    )


def _smooth(demands: Column, alpha: Column) -> Column:
    """Return the final ``level`` and the sum of squared one-step-ahead errors (``squares``)."""

    def update_state(state: Column, demand: Column) -> Column:
        error = demand - state.level
        return F.struct(
            (state.level + alpha * error).alias("level"),
            (state.squares + error * error).alias("squares"),
        )

    initial_state = F.struct(demands[0].alias("level"), F.lit(0.0).alias("squares"))
    return F.aggregate(demands, initial_state, update_state)
